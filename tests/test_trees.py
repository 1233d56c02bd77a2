"""The tree learners on small tables, dealt to one task and to several."""

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from wattshift.models import boosting, forest, trees
from wattshift.models.trees import Levels


@pytest.fixture(scope="module")
def rows(spark):
    random = np.random.default_rng(5)
    x = random.uniform(-1.5, 1.5, size=(600, 3)).round(1)
    label = np.where(x[:, 0] > 0, 3.0, 0.0) + x[:, 1] ** 2 + random.normal(size=600) / 10
    table = spark.createDataFrame(
        [(f"zone {k % 2}", k, *map(float, row), float(y)) for k, (row, y) in enumerate(zip(x, label, strict=True))],
        "zone string, timestamp_utc int, a double, b double, c double, label double",
    )
    return VectorAssembler(inputCols=["a", "b", "c"], outputCol="features").transform(table).cache()


def rmse(predicted):
    return predicted.agg(F.sqrt(F.avg(F.pow(F.col("label") - F.col("prediction"), 2)))).first()[0]


@pytest.mark.parametrize("rows_per_task", [100_000, 150])
def test_models_fitted_together_equal_single_ones(spark, monkeypatch, rows, rows_per_task):
    monkeypatch.setattr(boosting, "ROWS_PER_TASK", rows_per_task)
    monkeypatch.setattr(boosting, "ROUNDS_PER_CHECKPOINT", 3)
    sets = rows.withColumn("set", F.lit(0)).union(rows.where("timestamp_utc < 300").withColumn("set", F.lit(1)))
    spark.sparkContext.setJobGroup(f"together {rows_per_task}", "")
    found = boosting.fit_together(sets, [(0.3, 2), (0.5, 3)], 8)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    # One job for each level of the deepest trees, whatever the number of models; a few prepare them.
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"together {rows_per_task}")) <= 8 * 3 + 15
    assert set(found) == {(s, setting) for s in (0, 1) for setting in [(0.3, 2), (0.5, 3)]}
    alone = boosting.Boosting(8, 0.5, 3).fit(rows.where("timestamp_utc < 300"))
    assert rmse(found[1, (0.5, 3)].transform(rows)) == pytest.approx(rmse(alone.transform(rows)), rel=1e-9)
    assert rmse(found[0, (0.5, 3)].transform(rows)) < 0.4


def test_changes_equal_new_predictions():
    grown = [
        Levels(np.array([0, 1, 0]), np.array([0.5, 0.1, np.inf]), np.array([1.0, 2.0, 3.0, 4.0])),
        Levels(np.array([2]), np.array([0.3]), np.array([-1.0, 1.0])),
    ]
    model = boosting.BoostedTrees(1.0, 0.5, grown)
    x, other = np.random.default_rng(1).random((2, 3, 40))
    for f, change in enumerate(model.changes(x, other)):
        mixed = x.copy()
        mixed[f] = other[f]
        assert np.allclose(model.predict(x)[0] + change, model.predict(mixed)[0])


@pytest.mark.parametrize("rows_per_node", [100_000, 100])
def test_forest_grows_to_the_last_row(monkeypatch, rows, rows_per_node):
    monkeypatch.setattr(forest, "ROWS_PER_NODE", rows_per_node)
    monkeypatch.setattr(forest, "ROWS_PER_TASK", 200)
    train, test = rows.where("timestamp_utc % 4 > 0"), rows.where("timestamp_utc % 4 = 0")
    predicted = forest.Forest(20, 30, 1).predict(train, test)
    assert predicted.count() == test.count() and rmse(predicted) < 0.5
    assert rmse(forest.Forest(20, 30, 1).predict(train, train)) < 0.2


def test_a_single_tree_explains_its_rows():
    random = np.random.default_rng(2)
    x = np.stack([np.arange(200), random.permutation(200)]).astype(np.uint8)
    label = random.normal(size=200)
    assert np.allclose(forest.grow_tree(x, np.ones(200), label, 200).predict(x), label)
    stump = forest.grow_tree(x, np.ones(200), np.where(x[1] > 40, 2.0, 1.0), 1)
    assert stump.feature[0] == 1 and stump.limit[0] == 40 and sorted(stump.value[1:]) == [1, 2]


def test_sums_of_pairs_and_children_equal_histograms():
    random = np.random.default_rng(4)
    bins, total = random.integers(0, trees.BINS, (5, 700)).astype(np.uint8), random.normal(size=700)
    node = random.integers(0, 2, 700) * (bins[0] > 3)
    whole = trees.histogram(bins, np.zeros(700, np.int64), 1, np.ones(700), total)
    chosen = trees.in_pairs(bins)[:, node == 0]
    firsts = np.stack([trees.sums_of_pairs(chosen, 1, 5, weight) for weight in (None, total[node == 0])])
    assert np.allclose(boosting._children(whole, firsts), trees.histogram(bins, node, 2, np.ones(700), total))


def test_small_sets_need_no_job_for_each_tree(spark, monkeypatch, rows):
    sets = rows.withColumn("set", F.lit(0)).union(rows.where("timestamp_utc < 300").withColumn("set", F.lit(1)))
    settings = [(0.3, 2), (0.5, 3)]
    spark.sparkContext.setJobGroup("own tasks", "")
    found = boosting.fit_together(sets, settings, 20)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("own tasks")) <= 15
    monkeypatch.setattr(boosting, "ROWS_PER_TASK", 150)
    monkeypatch.setattr(boosting, "ROUNDS_PER_CHECKPOINT", 6)
    for model, dealt in boosting.fit_together(sets, settings, 20).items():
        for tree, other in zip(found[model].trees, dealt.trees, strict=True):
            assert np.allclose(tree.value, other.value) and (tree.feature == other.feature).all()


def test_rows_are_added_up_by_bin_while_nodes_are_large(monkeypatch):
    random = np.random.default_rng(6)
    x = random.integers(0, trees.BINS, (4, 3000)).astype(np.uint8)
    x[3] = x[0] // 4
    label, asked, levels = x[0] * 0.2 + random.normal(size=3000), random.integers(0, trees.BINS, (4, 500)), []
    monkeypatch.setattr(forest, "histogram", lambda *rows: levels.append(rows) or trees.histogram(*rows))
    found = forest.grow_tree(x, np.ones(3000), label, 4)
    assert len(levels) == 4
    monkeypatch.setattr(forest, "BINS", 10_000)  # now no node is large
    assert np.allclose(found.predict(asked), forest.grow_tree(x, np.ones(3000), label, 4).predict(asked))
    assert len(levels) == 4
