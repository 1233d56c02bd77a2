"""Gradient boosting for squared loss, with all settings and training sets at once.

A boosted model is a long chain of small steps. Where the rows of every training set fit one
task, each model is grown in a task of its own. Larger sets stay in many tasks. As most of the
time would then be the cost of starting jobs, models of all settings and sets grow together: a
job adds a level to the current tree of every one of them.

Only the rows of each node's smaller child are added up; the other child has what is left of
the node's own sums.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshift.models.trees import BINS, Levels, best_splits, bin_edges, in_blocks, in_pairs, matrix, sums_of_pairs, to_bins

ROWS_PER_TASK = 2_000_000  # each takes about 90 bytes in the task of a model
ROWS_PER_BLOCK = 100_000
# Sets that don't fit one task are dealt to more than they need, for the sake of time.
TASKS_FOR_LARGEST = 8
# From so many tasks on, their sums are added on the executors before they reach the driver.
MANY_TASKS = 8
# After so many trees, blocks are computed from the first ones again, so that lineage stays short.
ROUNDS_PER_CHECKPOINT = 50
TREE_COLUMNS = "start double, rate double, number int, feature array<int>, limit array<double>, value array<double>"


@dataclass
class BoostedTrees:
    """A mean, and trees whose values are added to it at a learning rate."""

    start: float
    rate: float
    trees: list[Levels]

    def first(self, n: int) -> BoostedTrees:
        """The model as it was after ``n`` trees."""
        return BoostedTrees(self.start, self.rate, self.trees[:n])

    def predict(self, x: np.ndarray, stages: tuple[int, ...] = ()) -> np.ndarray:
        """Predictions for the columns of ``x``; one line for each number of trees in ``stages``."""
        stages = stages or (len(self.trees),)
        total, found = np.full(x.shape[1], self.start), {0: np.full(x.shape[1], self.start)}
        for number, tree in enumerate(self.trees, 1):
            total += self.rate * tree.value[tree.place(x)]
            if number in stages:
                found[number] = total.copy()
        return np.stack([found[n] for n in stages])

    def changes(self, x: np.ndarray, other: np.ndarray) -> np.ndarray:
        """How predictions for ``x`` change when one feature is taken from ``other``; a line
        for each feature. Trees that don't ask for a feature stay as they are."""
        found, mixed = np.zeros(x.shape), x.copy()
        for tree in self.trees:
            old = tree.value[tree.place(x)]
            for f in np.unique(tree.feature[np.isfinite(tree.limit)]):
                mixed[f] = other[f]
                found[f] += self.rate * (tree.value[tree.place(mixed)] - old)
                mixed[f] = x[f]
        return found

    def transform(self, rows: DataFrame) -> DataFrame:
        """``rows`` with a ``prediction`` from their ``features``."""

        @F.pandas_udf("double")
        def predict(features: pd.Series) -> pd.Series:
            return pd.Series(self.predict(matrix(features).T)[0] if len(features) else [], dtype=float)

        return rows.withColumn("prediction", predict(vector_to_array("features")))

    def rows(self) -> list[tuple]:
        """One row for each tree, as in ``TREE_COLUMNS``."""
        return [
            (self.start, self.rate, k, t.feature.tolist(), t.limit.tolist(), t.value.tolist()) for k, t in enumerate(self.trees)
        ]

    def table(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.rows(), TREE_COLUMNS).coalesce(1)

    @classmethod
    def read(cls, table: DataFrame) -> BoostedTrees:
        rows = table.orderBy("number").collect()
        trees = [Levels(np.array(r["feature"], np.int64), np.array(r["limit"]), np.array(r["value"])) for r in rows]
        return cls(rows[0]["start"], rows[0]["rate"], trees)


@dataclass
class Boosting:
    """Settings of a single model."""

    trees: int
    rate: float
    depth: int

    def fit(self, rows: DataFrame) -> BoostedTrees:
        setting = self.rate, self.depth
        return fit_together(rows.withColumn("set", F.lit(0)), [setting], self.trees)[0, setting]


def _children(sums: np.ndarray, found: np.ndarray, is_second: np.ndarray | None = None) -> np.ndarray:
    """Sums of both children of each node, from those of the nodes and of one child: the
    first, or the second where ``is_second`` says so."""
    rest = sums - found
    rest[:, found[0] == sums[0]] = 0
    both = np.stack([found, rest], axis=2)
    if is_second is not None:
        both[:, is_second] = both[:, is_second, ::-1]
    return both.reshape(len(sums), -1, *sums.shape[2:])


def _is_second_smaller(sums: np.ndarray, feature: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Whether fewer rows of each node go to its second child."""
    nodes = np.arange(len(feature))
    rows = sums[0][nodes, feature].cumsum(1)
    return 2 * rows[nodes, last] > rows[:, -1]


@dataclass
class Block:
    """Binned rows of one training set, and what each model has yet to explain of their labels."""

    of_set: int
    x: np.ndarray
    pairs: np.ndarray
    left: dict[int, np.ndarray]

    @classmethod
    def of(cls, of_set: int, x: np.ndarray, label: np.ndarray, settings: Iterable[int]) -> Block:
        return cls(of_set, x, in_pairs(x).astype(np.uint16), dict.fromkeys(settings, label))

    def without(self, trees: dict[tuple, list[Levels]], rates: list[float]) -> Block:
        """The block after more trees of each model."""
        left = {}
        for k, of_model in self.left.items():
            left[k] = of_model.copy()
            for tree in trees[self.of_set, k]:
                left[k] -= (rates[k] * tree.value)[tree.place(self.x)]
        return Block(self.of_set, self.x, self.pairs, left)

    def sums(self) -> Iterator[tuple]:
        """Numbers of rows and what is left of them, by feature and bin."""
        n_rows = sums_of_pairs(self.pairs, 1, len(self.x), None)
        for k, left in self.left.items():
            yield (self.of_set, k), np.stack([n_rows, sums_of_pairs(self.pairs, 1, len(self.x), left)])

    def sums_of_smaller(self, trees: dict[tuple, Levels], smaller: dict[tuple, np.ndarray], last: set) -> Iterator[tuple]:
        """The same for the smaller child of each node; of models in ``last``, only numbers of rows."""
        for k, left in self.left.items():
            model = self.of_set, k
            if model in smaller:
                node = trees[model].place(self.x)
                chosen = np.flatnonzero((node & 1) == smaller[model][node >> 1])
                keys = self.pairs[:, chosen] + (node[chosen] >> 1) * BINS**2
                totals = (None,) if model in last else (None, left[chosen])
                yield model, np.stack([sums_of_pairs(keys, len(smaller[model]), len(self.x), total) for total in totals])


class BlocksHere:
    """The blocks of one task."""

    def __init__(self, blocks: list[Block], rates: list[float]):
        self.blocks, self.rates = blocks, rates

    def add_up(self, sums_of: Callable[[Block], Iterator[tuple]]) -> dict:
        added = {}
        for block in self.blocks:
            for model, sums in sums_of(block):
                added[model] = added[model] + sums if model in added else sums
        return added

    def explain(self, trees: dict[tuple, Levels]) -> None:
        grown = {model: [tree] for model, tree in trees.items()}
        self.blocks = [block.without(grown, self.rates) for block in self.blocks]


class BlocksOfAllTasks:
    """Blocks that stay in many tasks; adding up their sums is a job."""

    def __init__(self, blocks: RDD, rates: list[float]):
        self.first = self.blocks = blocks.persist(StorageLevel.MEMORY_AND_DISK)
        self.rates, self.before, self.grown = rates, None, []

    def add_up(self, sums_of: Callable[[Block], Iterator[tuple]]) -> dict:
        rates = self.rates
        found = self.blocks.mapPartitions(lambda blocks: BlocksHere(list(blocks), rates).add_up(sums_of).items())
        if found.getNumPartitions() > MANY_TASKS:
            found = found.reduceByKey(np.add, MANY_TASKS)
        added = {}
        for model, sums in found.collect():
            added[model] = added[model] + sums if model in added else sums
        self._forget()
        return added

    def explain(self, trees: dict[tuple, Levels]) -> None:
        self.grown.append(trees)
        rates, since = self.rates, self.grown[-1:]
        start = self.blocks
        if len(self.grown) % ROUNDS_PER_CHECKPOINT == 0:
            start, since = self.first, self.grown
        grown = {model: [of_round[model] for of_round in since] for model in trees}
        self.before = self.blocks
        self.blocks = start.map(lambda block: block.without(grown, rates)).persist(StorageLevel.MEMORY_AND_DISK)

    def _forget(self) -> None:
        """Drop the blocks that the current ones were computed from."""
        if self.before is not None and self.before is not self.first:
            self.before.unpersist()
        self.before = None

    def close(self) -> None:
        self._forget()
        self.blocks.unpersist()
        self.first.unpersist()


def grow(blocks: BlocksHere | BlocksOfAllTasks, settings: list[tuple[float, int]], trees: int) -> dict[tuple, list[Levels]]:
    """The trees of every model that has rows in the blocks."""
    roots = blocks.add_up(Block.sums)
    models = {model: [] for model in roots}
    for _ in range(trees):
        growing, sums = {model: Levels() for model in models}, dict(roots)
        for depth in range(1, max(settings[k][1] for _, k in models) + 1):
            deeper = [model for model in models if settings[model[1]][1] >= depth]
            together = np.concatenate([sums[model] for model in deeper], axis=1)
            feature, limit, value = best_splits(together)
            is_second, smaller = _is_second_smaller(together, feature, limit), {}
            for k, model in enumerate(deeper):
                own = slice(k * 2 ** (depth - 1), (k + 1) * 2 ** (depth - 1))
                growing[model] = growing[model].deeper(feature[own], limit[own], value[2 * own.start : 2 * own.stop])
                smaller[model] = is_second[own]
            last = {model for model in deeper if settings[model[1]][1] == depth}
            found = blocks.add_up(partial(Block.sums_of_smaller, trees=dict(growing), smaller=smaller, last=last))
            for model, of_smaller in found.items():
                sums[model] = _children(sums[model][: len(of_smaller)], of_smaller, smaller[model])
        for model, tree in growing.items():
            models[model].append(tree)
            # All rows of a leaf lose the same, so their numbers tell what the sums lose.
            explained = (tree.value[:, None, None] * sums[model][0]).sum(0)
            roots[model] = np.stack([roots[model][0], roots[model][1] - settings[model[1]][0] * explained])
        blocks.explain(growing)
    return models


def fit_together(rows: DataFrame, settings: list[tuple[float, int]], trees: int) -> dict[tuple, BoostedTrees]:
    """A model for each ``set`` of the rows and each setting (learning rate and depth).

    ``rows`` has ``set``, ``label`` and ``features``.
    """
    context = rows.sparkSession.sparkContext
    n_features = len(rows.select(vector_to_array("features").alias("x")).first()["x"])
    known = bin_edges(rows, n_features, "set")
    n_rows = {r["set"]: r["count"] for r in rows.groupBy("set").count().collect()}
    rates = [rate for rate, _ in settings]

    def bins(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for of_set, block in in_blocks(batches, "set", ROWS_PER_BLOCK):
            mean, edges = known[of_set]
            binned = int(of_set), to_bins(matrix(block["x"]), edges), block["label"].to_numpy() - mean
            yield pd.DataFrame({"block": [pickle.dumps(binned)]})

    dealt = rows.select("set", "label", vector_to_array("features").alias("x"))
    if max(n_rows.values()) <= ROWS_PER_TASK:
        # A task for each model, those with the most rows first.
        order = sorted(((s, k) for s in known for k in range(len(settings))), key=lambda model: -n_rows[model[0]])
        tasks_of = {s: [(task, k) for task, (of_set, k) in enumerate(order) if of_set == s] for s in known}

        def copies(row) -> Iterator[tuple]:
            of_set = pickle.loads(row["block"])[0]
            return ((task, (k, row["block"])) for task, k in tasks_of[of_set])

        def fit(parts: Iterator[tuple]) -> Iterator[tuple]:
            blocks = [Block.of(*pickle.loads(block), [k]) for _, (k, block) in parts]
            return iter(grow(BlocksHere(blocks, rates), settings, trees).items())

        binned = dealt.mapInPandas(bins, "block binary").rdd
        models = dict(binned.flatMap(copies).partitionBy(len(order), int).mapPartitions(fit).collect())
    else:
        tasks = min(1 + TASKS_FOR_LARGEST * sum(n_rows.values()) // ROWS_PER_TASK, context.defaultParallelism)
        # In the order of sets, most tasks have rows of one set and add up the sums of its models alone.
        dealt = dealt.repartitionByRange(tasks, "set", F.xxhash64("x")).mapInPandas(bins, "block binary").rdd
        blocks = BlocksOfAllTasks(dealt.map(lambda row: Block.of(*pickle.loads(row["block"]), range(len(settings)))), rates)
        models = grow(blocks, settings, trees)
        blocks.close()

    def with_values(of_set: int, tree: Levels) -> Levels:
        """The tree with limits in the features' own units instead of bins."""
        edges = known[of_set][1]
        pairs = zip(tree.feature, tree.limit.astype(int), strict=True)
        return Levels(tree.feature, np.array([edges[f][b] if b < len(edges[f]) else np.inf for f, b in pairs]), tree.value)

    return {
        (s, settings[k]): BoostedTrees(known[s][0], settings[k][0], [with_values(s, tree) for tree in grown])
        for (s, k), grown in models.items()
    }
