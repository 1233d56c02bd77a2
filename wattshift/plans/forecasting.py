"""The next-hour price forecasting job.

Features → chronological split → baselines → candidate models → time-series
tuning → leaderboard → residuals → permutation importance → the hour that has
not happened yet. The split feature table, its scaling figures, all scores, linear and
boosted models and the forests' predictions are stored beside the hourly table
(versioned, committed after writing), so the tuned model is kept for later use and a
rerun after a stop repeats only the step that was stopped.
"""

from __future__ import annotations

import math
import random
import threading
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattshift.functions.stats import regression_metrics
from wattshift.models import boosting
from wattshift.models import forecast as fc
from wattshift.models.trees import matrix
from wattshift.operators import features as fe
from wattshift.operators.profiles import describe_measures, equal_width_histogram
from wattshift.plans import hourly_etl, storage

MODEL_NAMES = {
    "linear": "Linear Regression",
    "forest": "Random Forest",
    "boosting": "Gradient Boosting",
    "tuned": "Tuned Gradient Boosting",
}
# Points of the residual density grid, and how far (in bandwidths) it
# reaches beyond the smallest and largest residual.
DENSITY_POINTS = 200
DENSITY_CUT = 3.0

_lock = threading.RLock()


def in_random_order(rows: DataFrame, seed: int) -> tuple[DataFrame, int]:
    """Number all rows (``place``, from 0) in a random order, and count them.

    Rows are dealt into slices by a hash and numbered within each; a slice
    starts where the one before it ends, so no task orders all rows.
    """
    slices = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = F.xxhash64(F.lit(seed), "zone", "timestamp_utc")
    dealt = rows.withColumn("order", order).withColumn("slice", F.pmod("order", F.lit(slices)))
    starts, n = {}, 0
    for row in dealt.groupBy("slice").count().orderBy("slice").collect():
        starts[row["slice"]], n = n, n + row["count"]
    if not n:
        return dealt.withColumn("place", F.lit(0)).drop("order", "slice"), 0
    start = F.create_map(*[F.lit(x) for pair in starts.items() for x in pair])[F.col("slice")]
    within = F.row_number().over(Window.partitionBy("slice").orderBy("order", "zone", "timestamp_utc"))
    return dealt.withColumn("place", start + within - 1).drop("order", "slice"), n


class ForecastRun:
    """All forecasting artefacts of one input folder."""

    def __init__(self, spark: SparkSession, data_dir: str, forest_max_depth: int = fc.FOREST_MAX_DEPTH):
        self.spark = spark
        self.data_dir = data_dir
        self.root = f"{hourly_etl.job_root(spark, data_dir)}/forecast/{hourly_etl.inputs_tag(spark, data_dir)}"
        self.forest_max_depth = forest_max_depth
        self._sets = None
        self._models = {}

    # ------------------------------------------------------------ tables
    def _stored(self, name: str, table: Callable[[], DataFrame]) -> DataFrame:
        """A table that is computed and written once."""
        base = f"{self.root}/{name}"
        path = storage.current_path(self.spark, base)
        if path is None:
            path = storage.commit_new(self.spark, base, lambda p: table().write.parquet(p))
        return self.spark.read.parquet(path)

    def split(self) -> DataFrame:
        """Feature rows with position and split, stored once per input."""
        with _lock:
            hourly, zones = hourly_etl.hourly(self.spark, self.data_dir), hourly_etl.zones(self.spark, self.data_dir)
            return self._stored("split", lambda: fe.chronological_split(fe.feature_table(hourly, zones)))

    def scaling_figures(self) -> DataFrame:
        """What features are imputed and scaled with, stored for rows of later days."""
        with _lock:
            return self._stored("scaling", lambda: fe.feature_scaling(self.split().where(F.col("split") == "train")))

    def sets(self) -> fc.TrainingSets:
        with _lock:
            if self._sets is None:
                self._sets = fc.TrainingSets(self.split(), fc.Scaling.read(self.scaling_figures()))
            return self._sets

    # ------------------------------------------------------------ models
    def linear(self):
        with _lock:
            if "linear" not in self._models:
                base = f"{self.root}/models/linear"
                path = storage.current_path(self.spark, base)
                if path is None:
                    model = fc.linear_model().fit(self.sets().of("train"))
                    path = storage.commit_new(self.spark, base, lambda p: model.write().save(p))
                self._models["linear"] = LinearRegressionModel.load(path)
            return self._models["linear"]

    def _boosted(self, key: str, fit: Callable[[], boosting.BoostedTrees]) -> boosting.BoostedTrees:
        with _lock:
            if key not in self._models:
                table = self._stored(f"models/{key}", lambda: fit().table(self.spark))
                self._models[key] = boosting.BoostedTrees.read(table)
            return self._models[key]

    def boosting(self) -> boosting.BoostedTrees:
        setting = fc.BOOST_TREES, fc.BOOST_RATE, fc.BOOST_DEPTH
        return self._boosted("boosting", lambda: fc.boosting_model(*setting).fit(self.sets().of("train")))

    def tuned(self) -> boosting.BoostedTrees:
        """The grid's best setting, fitted on all training rows."""

        def fit() -> boosting.BoostedTrees:
            s = self.tuned_setting()
            of_setting = (F.col("set") == fe.FOLDS) & (F.col("rate") == s["learning_rate"]) & (F.col("depth") == s["max_depth"])
            return boosting.BoostedTrees.read(self._grid_models().where(of_setting)).first(s["n_trees"])

        return self._boosted("tuned", fit)

    def _forest_predictions(self, name: str, train: DataFrame, test: DataFrame) -> DataFrame:
        """Predictions of a forest for ``test``."""

        def predict() -> DataFrame:
            asked = fc.forest(self.forest_max_depth).predict(train, test)
            return asked.select("zone", "timestamp_utc", "label", "prediction")

        return self._stored(f"forest-depth-{self.forest_max_depth}/{name}", predict)

    # ------------------------------------------------------------ scores
    def _fold_scores(self, name: str, fit: Callable[[int], dict[int, float]]) -> dict[int, float]:
        """Mean RMSE over the folds, for each number of trees that ``fit`` gives one for.

        ``fit(fold)`` runs once for each fold; its scores are stored as soon as it ends.
        """

        def score(fold: int) -> dict[int, float]:
            def table() -> DataFrame:
                return self.spark.createDataFrame(list(fit(fold).items()), "n_trees int, rmse double").coalesce(1)

            return {r["n_trees"]: r["rmse"] for r in self._stored(f"scores/{name}/fold-{fold}", table).collect()}

        with ThreadPoolExecutor(fe.FOLDS) as pool:
            scores = list(pool.map(score, range(fe.FOLDS)))
        return {n: sum(s[n] for s in scores) / len(scores) for n in scores[0]}

    def grid(self) -> DataFrame:
        """Mean expanding-fold RMSE of every grid setting, stored once.

        One fit with the most trees scores all numbers of trees.
        """
        with _lock:
            return self._stored("grid", self._search_grid)

    def _grid_models(self) -> DataFrame:
        """Every tree of the grid, for each fold (``set``) and, as the last set, all training rows."""

        def fit() -> DataFrame:
            sets = self.sets()
            sets.prepare_folds()
            rows = sets.of("train").select(F.lit(fe.FOLDS).alias("set"), "label", "features")
            for fold in range(fe.FOLDS):
                rows = rows.union(sets.of_fold(fold, "train").select(F.lit(fold), "label", "features"))
            settings = [(rate, depth) for rate in fc.GRID_RATES for depth in fc.GRID_DEPTHS]
            models = boosting.fit_together(rows, settings, max(fc.GRID_TREES))
            trees = [(of_set, depth, *tree) for (of_set, (_, depth)), model in models.items() for tree in model.rows()]
            return self.spark.createDataFrame(trees, f"set int, depth int, {boosting.TREE_COLUMNS}").coalesce(1)

        return self._stored("grid-models", fit)

    def _search_grid(self) -> DataFrame:
        settings = [(rate, depth) for rate in fc.GRID_RATES for depth in fc.GRID_DEPTHS]
        models, scores = self._grid_models(), []
        for fold in range(fe.FOLDS):
            of_fold = models.where(F.col("set") == fold)
            fitted = [boosting.BoostedTrees.read(of_fold.where((F.col("rate") == r) & (F.col("depth") == d))) for r, d in settings]
            scores.append(fc.staged_rmse(fitted, self.sets().of_fold(fold, "test"), fc.GRID_TREES))
        found = {
            setting: {n: sum(of_fold[k][n] for of_fold in scores) / len(scores) for n in fc.GRID_TREES}
            for k, setting in enumerate(settings)
        }
        rows = [(n, rate, depth, found[rate, depth][n]) for n, rate, depth in fc.grid()]
        best = min(range(len(rows)), key=lambda k: (round(rows[k][3], 12), k))
        return self.spark.createDataFrame(
            [(*row, k == best) for k, row in enumerate(rows)],
            "n_trees int, learning_rate double, max_depth int, cv_rmse double, chosen boolean",
        ).coalesce(1)

    def tuned_setting(self) -> dict:
        return self.grid().where(F.col("chosen")).first().asDict()

    # --------------------------------------------------------- outputs
    def scored(self, key: str) -> DataFrame:
        """Test rows with their ``label`` and one model's ``prediction``."""
        sets = self.sets()
        if key == "forest":
            with _lock:
                return self._forest_predictions("all", sets.of("train"), sets.of("test"))
        return getattr(self, key)().transform(sets.of("test"))

    def predictions(self, key: str) -> DataFrame:
        """Held-out predictions of one model: zone, timestamp_utc, actual, predicted."""
        return self.scored(key).select(
            "zone", "timestamp_utc", F.col("label").alias("actual"), F.col("prediction").alias("predicted")
        )

    def cv_scores(self) -> dict[str, float]:
        """Mean fold RMSE per model; boosting reuses its grid setting's score."""
        with _lock:
            sets = self.sets()
            sets.prepare_folds()

            def linear(fold: int) -> dict[int, float]:
                model = fc.linear_model().fit(sets.of_fold(fold, "train"))
                return {0: fc.score(model.transform(sets.of_fold(fold, "test")))["rmse"]}

            def forest(fold: int) -> dict[int, float]:
                rows = self._forest_predictions(f"fold-{fold}", sets.of_fold(fold, "train"), sets.of_fold(fold, "test"))
                return {0: fc.score(rows)["rmse"]}

            default = (F.col("n_trees") == fc.BOOST_TREES) & (F.col("max_depth") == fc.BOOST_DEPTH)
            default &= F.col("learning_rate") == fc.BOOST_RATE
            return {
                "linear": self._fold_scores("linear", linear)[0],
                "forest": self._fold_scores(f"forest-depth-{self.forest_max_depth}", forest)[0],
                "boosting": self.grid().where(default).first()["cv_rmse"],
                "tuned": self.tuned_setting()["cv_rmse"],
            }

    def leaderboard(self) -> DataFrame:
        """Both baselines, three candidates and the tuned model, best test RMSE first."""
        cv = self.cv_scores()
        parts = [fe.pooled_baselines(self.split()).withColumn("cv_rmse", F.lit(None).cast("double"))]
        for key, name in MODEL_NAMES.items():
            scored = self.predictions(key).agg(*regression_metrics("actual", "predicted"))
            parts.append(scored.select(F.lit(name).alias("model"), "*", F.lit(cv[key]).alias("cv_rmse")))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out.select("model", "cv_rmse", "rmse", "mae", "r2").orderBy("rmse", "model")

    def residuals(self) -> DataFrame:
        out = self.scored("tuned").select(
            "zone",
            "target_timestamp",
            F.col("label").alias("actual"),
            F.col("prediction").alias("predicted"),
            F.col("price_lag_1").alias("persistence"),
        )
        return out.withColumn("residual", F.col("actual") - F.col("predicted"))

    def latest_hour(self) -> DataFrame:
        """The tuned model's price for the hour after each zone's last one.

        Nothing is fitted on these rows: missing features take the stored medians, and
        all are scaled as the training rows were.
        """
        rows = fe.latest_features(
            hourly_etl.hourly(self.spark, self.data_dir), hourly_etl.zones(self.spark, self.data_dir)
        )
        known = ("zone", "timestamp_utc", "target_timestamp", "missing_features", "price_lag_1")
        scored = self.tuned().transform(fc.assemble(rows, self.sets().scaling, keep=known))
        return scored.select(
            *known[:4], F.col("prediction").alias("predicted"), F.col("price_lag_1").alias("persistence")
        )

    def residual_histogram(self, bins: int = 30) -> DataFrame:
        """Equal-width histogram of each zone's held-out residuals."""
        values = self.residuals().select("zone", F.col("residual").alias("value"))
        return equal_width_histogram(values, ["zone"], F.lit(bins))

    def residual_summary(self) -> DataFrame:
        r = self.residuals().withColumn("timestamp_utc", F.col("target_timestamp"))
        return describe_measures(
            r.withColumn("zone", F.lit("all")), ["actual", "predicted", "residual"]
        ).drop("zone")

    def residual_density(self, points: int = DENSITY_POINTS, cut: float = DENSITY_CUT) -> DataFrame:
        """Gaussian kernel density of the held-out residuals.

        Bandwidth by Scott's rule (sample std × n^(-1/5)). The grid spans the
        residuals' range widened by ``cut`` bandwidths. Each residual adds its
        kernel to every grid point in one exploded aggregate, combined
        map-side, so no residual list is ever gathered.
        """
        r = self.residuals().select("residual")
        stats = r.agg(
            F.count("residual").alias("n"),
            F.stddev_samp("residual").alias("sd"),
            F.min("residual").alias("lo"),
            F.max("residual").alias("hi"),
        ).first()
        n, sd, lo, hi = stats["n"], stats["sd"], stats["lo"], stats["hi"]
        if not n or sd is None or sd == 0 or math.isnan(sd):
            return self.spark.createDataFrame([], "point int, residual double, density double, bandwidth double")
        bw = sd * n ** (-0.2)
        start, stop = lo - cut * bw, hi + cut * bw
        step = (stop - start) / (points - 1)
        grid = F.sequence(F.lit(0), F.lit(points - 1))
        ex = r.select(F.explode(grid).alias("point"), "residual")
        x = F.lit(start) + F.col("point") * F.lit(step)
        kernel = F.exp(-0.5 * F.pow((x - F.col("residual")) / F.lit(bw), 2))
        dens = ex.groupBy("point").agg(F.sum(kernel).alias("k"))
        norm = 1.0 / (n * bw * math.sqrt(2 * math.pi))
        return dens.select(
            F.col("point").cast("int").alias("point"),
            (F.lit(start) + F.col("point") * F.lit(step)).alias("residual"),
            (F.col("k") * F.lit(norm)).alias("density"),
            F.lit(bw).alias("bandwidth"),
        ).orderBy("point")

    def permutation_importance(self, repeats: int = fc.PERMUTATION_REPEATS, seed: int = fc.SEED) -> DataFrame:
        """Rise in held-out RMSE of the tuned model when one feature is shuffled.

        All test rows are numbered once in a random order. Each repeat moves
        every row's values to the row a random number of places further on,
        across the end, which permutes them over the whole test set. The
        features of one repeat share the pairs, so the rows are joined once for
        each repeat, and only trees that ask for a shuffled feature are asked again.
        """
        model = self.tuned()
        base_rmse = fc.score(self.scored("tuned"))["rmse"]
        held_out = self.sets().of("test").select("zone", "timestamp_utc", "label", vector_to_array("features").alias("own"))
        test, n = in_random_order(held_out, seed)
        chosen = random.Random(seed)
        shifts = F.array(
            *[
                F.struct(F.lit(rep).alias("rep"), F.lit(chosen.randrange(1, max(n, 2))).alias("shift"))
                for rep in range(repeats)
            ]
        )
        donors = test.select(F.col("place").alias("donor"), F.col("own").alias("donated"))
        copies = test.select("label", "own", "place", F.explode(shifts).alias("s")).select(
            "label", "own", "s.rep", F.pmod(F.col("place") + F.col("s.shift"), F.lit(n)).alias("donor")
        )

        @F.pandas_udf("array<double>")
        def errors(label: pd.Series, own: pd.Series, donated: pd.Series) -> pd.Series:
            """Squared error of a row for each shuffled feature."""
            if label.empty:
                return pd.Series([], dtype=object)
            x = matrix(own).T
            changed = model.predict(x) + model.changes(x, matrix(donated).T)
            return pd.Series(list(((label.to_numpy() - changed) ** 2).T))

        found = copies.join(donors, "donor").select("rep", errors("label", "own", "donated").alias("errors"))
        rmse = [F.sqrt(F.avg(F.get("errors", F.lit(k)))) for k in range(len(fe.FEATURES))]
        by_feature = F.array(*[F.struct(F.lit(f).alias("feature"), r.alias("rmse")) for f, r in zip(fe.FEATURES, rmse, strict=True)])
        scored = found.groupBy("rep").agg(by_feature.alias("scores")).select("rep", F.inline("scores"))
        imp = scored.groupBy("feature").agg(
            F.avg(F.col("rmse") - F.lit(base_rmse)).alias("importance_mean"),
            F.stddev_pop(F.col("rmse") - F.lit(base_rmse)).alias("importance_std"),
        )
        # 17 rows: ranking them in one partition is bounded by the feature count.
        w = Window.partitionBy(F.lit(1)).orderBy(F.col("importance_mean").desc(), "feature")
        return imp.withColumn("rank", F.row_number().over(w))
