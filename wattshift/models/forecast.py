"""Next-hour price models on pooled training rows, with MLlib.

Features are imputed and standardised with figures fitted on training rows
only, then assembled into a vector. Models are fitted on the training rows of
all zones together; folds and splits are assigned per zone in time order, so
no model ever trains on rows later than the ones it is scored on.

A boosted model is a sum of trees in order, so one with 200 trees holds the one
with 100: the grid fits only the larger and scores both. All folds and settings of
the grid are fitted at the same time.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattshift.functions.stats import regression_metrics
from wattshift.models.boosting import BoostedTrees, Boosting
from wattshift.models.forest import Forest
from wattshift.models.trees import matrix
from wattshift.operators.features import FEATURES, FOLDS, TARGET, expanding_folds

SEED = 42

# Gradient-boosting grid, in the order ties are broken.
GRID_TREES = (100, 200)
GRID_RATES = (0.03, 0.05, 0.10)
GRID_DEPTHS = (2, 3)

# Random forest: depth is unbounded in spirit.
FOREST_TREES = 200
FOREST_MAX_DEPTH = 30

# Gradient boosting defaults: squared loss, 100 trees of depth 3, rate 0.1.
BOOST_TREES = 100
BOOST_DEPTH = 3
BOOST_RATE = 0.1

PERMUTATION_REPEATS = 20

# Rows per partition of the cached training sets, which follow the data instead of
# the shuffle default.
ROWS_PER_PARTITION = 20_000
MOST_PARTITIONS = 2_000


def grid() -> list[tuple[int, float, int]]:
    return [(n, r, d) for n in GRID_TREES for r in GRID_RATES for d in GRID_DEPTHS]


@dataclass
class Scaling:
    """Imputation and standardisation figures per feature (from training rows)."""

    median: dict[str, float]
    mean: dict[str, float]
    std: dict[str, float]

    @classmethod
    def read(cls, figures: DataFrame) -> "Scaling":
        """From a table with the figures of each feature (one row each)."""
        by = {r["feature"]: r for r in figures.collect()}
        return cls(*({f: by[f][figure] for f in FEATURES} for figure in ("median", "mean", "std")))

    def column(self, f: str) -> F.Column:
        """z-score of feature ``f``."""
        c = F.coalesce(F.col(f).cast("double"), F.lit(self.median[f]), F.lit(0.0))
        std = self.std[f]
        if std is None or std == 0 or math.isnan(std):
            return F.lit(0.0)
        return (c - F.lit(self.mean[f])) / F.lit(std)


def assemble(df: DataFrame, scaling: Scaling, keep=()) -> DataFrame:
    """Scaled features as one ``features`` vector, with ``label`` and ``keep`` columns."""
    scaled = [scaling.column(f).alias(f"z_{f}") for f in FEATURES]
    label = F.col(TARGET) if TARGET in df.columns else F.lit(None).cast("double")
    base = df.select(*keep, label.alias("label"), *scaled)
    va = VectorAssembler(inputCols=[f"z_{f}" for f in FEATURES], outputCol="features")
    return va.transform(base).select(*keep, "label", "features")


def linear_model():
    return LinearRegression(regParam=0.0, elasticNetParam=0.0, solver="normal", fitIntercept=True)


def forest(max_depth: int = FOREST_MAX_DEPTH) -> Forest:
    return Forest(FOREST_TREES, max_depth, SEED)


def boosting_model(trees: int, rate: float, depth: int) -> Boosting:
    return Boosting(trees, rate, depth)


def score(predictions: DataFrame) -> dict:
    """RMSE, MAE and R² of ``label`` against ``prediction`` (one aggregate)."""
    r = predictions.agg(*regression_metrics("label", "prediction")).first()
    return {"rmse": r["rmse"], "mae": r["mae"], "r2": r["r2"]}


def staged_rmse(models: list[BoostedTrees], rows: DataFrame, stages: tuple[int, ...]) -> list[dict[int, float]]:
    """RMSE of each boosted model's first trees, for several numbers of trees, in one pass."""

    @F.pandas_udf("array<double>")
    def predict(features: pd.Series) -> pd.Series:
        if features.empty:
            return pd.Series([], dtype=object)
        x = matrix(features).T
        return pd.Series(list(np.concatenate([model.predict(x, stages) for model in models]).T))

    predicted = rows.select("label", predict(vector_to_array("features")).alias("predicted"))
    errors = [F.pow(F.col("label") - F.get("predicted", F.lit(k)), 2) for k in range(len(models) * len(stages))]
    found = iter(predicted.agg(F.array(*[F.sqrt(F.avg(e)) for e in errors])).first()[0])
    return [{n: next(found) for n in stages} for _ in models]


def compact(df: DataFrame) -> DataFrame:
    """``df`` cached in as many partitions as its size needs, always with the same rows."""
    parts = min(max(1, df.count() // ROWS_PER_PARTITION), MOST_PARTITIONS)
    return df.repartition(parts, "zone", "timestamp_utc").sortWithinPartitions("zone", "timestamp_utc").cache()


class TrainingSets:
    """The assembled rows of one split feature table, cached for the passes of every fit."""

    KEEP = ("zone", "timestamp_utc", "target_timestamp", "price_lag_1")

    def __init__(self, split: DataFrame, scaling: Scaling):
        self.split = split
        self.scaling = scaling
        self._sets: dict = {}

    def _set(self, key, rows) -> DataFrame:
        if key not in self._sets:
            self._sets[key] = compact(assemble(rows(), self.scaling, keep=self.KEEP))
        return self._sets[key]

    def of(self, role: str) -> DataFrame:
        """All ``'train'`` or all ``'test'`` rows."""
        return self._set(role, lambda: self.split.where(F.col("split") == role))

    def of_fold(self, fold: int, role: str) -> DataFrame:
        """The training rows that one fold trains on, or is scored on."""
        in_fold = (F.col("fold") == fold) & (F.col("role") == role)
        return self._set((fold, role), lambda: expanding_folds(self.split).where(in_fold))

    def prepare_folds(self) -> None:
        """Set up every fold before fits ask for them in parallel."""
        for fold in range(FOLDS):
            self.of_fold(fold, "train")
            self.of_fold(fold, "test")
