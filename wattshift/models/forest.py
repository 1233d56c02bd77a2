"""A random forest of deep trees, each node finished where its rows are.

The upper levels of every tree are grown over all tasks, until a node holds few enough
rows for one task. Those rows then meet in that task, with the rows to predict that end
up in the same node. There the rest of the tree is grown, asked and dropped, so that no
machine ever holds a whole forest.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattshift.models.trees import BINS, EQUAL_GAINS, Levels, bin_edges, grow_level, histogram, in_blocks, matrix, to_bins

ROWS_PER_TASK = 100_000
ROWS_PER_NODE = 100_000

# How often a row is drawn for a tree: Poisson with mean 1, as when drawing with replacement.
DRAWS = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(16)])


def draws(row: np.ndarray, tree: int, seed: int) -> np.ndarray:
    """How often each row is in a tree's sample; always the same for a row and a tree."""
    x = row.view(np.uint64) + np.uint64((seed * 100_003 + tree + 1) * 0x9E3779B97F4A7C15 % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return np.searchsorted(DRAWS, (x ^ (x >> np.uint64(31))) / 2.0**64).astype(float)


@dataclass
class DeepTree:
    """A tree whose nodes know their first child; the second follows it. A leaf is its own child."""

    feature: np.ndarray
    limit: np.ndarray
    child: np.ndarray
    value: np.ndarray
    depth: int

    def predict(self, x: np.ndarray) -> np.ndarray:
        node, column = np.zeros(x.shape[1], np.int64), np.arange(x.shape[1])
        for _ in range(self.depth):
            node = self.child[node] + (x[self.feature[node], column] > self.limit[node])
        return self.value[node]


def grow_tree(x: np.ndarray, weight: np.ndarray, label: np.ndarray, max_depth: int) -> DeepTree:
    """A tree on binned rows, split until labels or features are equal, or at ``max_depth``.

    While nodes have more rows than bins, rows are added up by bin. From then on, for each
    feature, rows are kept in the order of node and bin, so running totals give every split
    of a level.
    """
    mean = np.average(label, weights=weight)
    part = weight * (label - mean)
    least = 1e-12 * np.average((label - mean) ** 2, weights=weight)
    first_id, levels = 0, []
    rows, node, nodes = np.arange(x.shape[1]), np.zeros(x.shape[1], np.int64), 1
    has_few_bins = x.max() < BINS
    while has_few_bins and len(levels) < max_depth and len(rows) > BINS * nodes:
        binned = x[:, rows]
        left = histogram(binned, node, nodes, weight[rows], part[rows], None).cumsum(3)
        whole = left[:, :, :1, -1:]
        right = whole - left
        with np.errstate(divide="ignore", invalid="ignore"):
            gain = left[0] * right[0] / whole[0] * (left[1] / left[0] - right[1] / right[0]) ** 2
        gain = np.where((left[2] > 0) & (right[2] > 0), gain, 0).reshape(nodes, -1)
        most = gain.max(1)
        # Of equal gains, the split with the fewest rows in the first child is taken, as below.
        first_rows = np.where(gain >= (most * (1 - EQUAL_GAINS))[:, None], left[2].reshape(nodes, -1), np.inf)
        feature, limit = np.divmod(first_rows.argmin(1), BINS)
        whole = whole.reshape(3, nodes)
        is_split = most > least
        split = np.flatnonzero(is_split)
        child = first_id + np.arange(nodes)
        first_id += nodes
        child[split] = first_id + 2 * np.arange(len(split))
        feature, limit = np.where(is_split, feature, 0), np.where(is_split, limit, 255)
        levels.append((feature, limit, child, mean + whole[1] / whole[0]))
        is_second = binned[feature[node], np.arange(len(rows))] > limit[node]
        stays = is_split[node]
        rows, node = rows[stays], (child[node] - first_id + is_second)[stays]
        nodes = 2 * len(split)
    if not nodes:
        return DeepTree(*(np.concatenate(columns) for columns in zip(*levels, strict=True)), depth=len(levels))
    order = rows[np.argsort(node * BINS + x[:, rows], axis=1, kind="stable")]
    sizes = np.bincount(node, minlength=nodes)
    for depth in range(len(levels), max_depth + 1):
        starts, of = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(sizes)), sizes)
        weights, parts = weight[order], part[order]
        whole = np.add.reduceat(weights[0], starts), np.add.reduceat(parts[0], starts)
        feature, limit = np.zeros(len(sizes), np.int64), np.full(len(sizes), 255)
        child = first_id + np.arange(len(sizes))
        levels.append((feature, limit, child, mean + whole[1] / whole[0]))
        if depth == max_depth:
            break
        # Weights and parts of the rows up to each one in its node, and after it.
        left = [t.cumsum(1) - (np.cumsum(w) - w)[of] for t, w in zip((weights, parts), whole, strict=True)]
        right = [w[of] - t for t, w in zip(left, whole, strict=True)]
        bins = np.take_along_axis(x, order, 1)
        is_edge = np.zeros(bins.shape, bool)
        is_edge[:, :-1] = (bins[:, :-1] != bins[:, 1:]) & (of[:-1] == of[1:])
        with np.errstate(divide="ignore", invalid="ignore"):
            gain = left[0] * right[0] / whole[0][of] * (left[1] / left[0] - right[1] / right[0]) ** 2
        gain = np.where(is_edge, gain, 0)
        best = gain.max(0)
        most = np.maximum.reduceat(best, starts)
        is_split, enough = most > least, most * (1 - EQUAL_GAINS)
        if not is_split.any():
            break
        hits = np.flatnonzero((best >= enough[of]) & is_split[of])
        split, first = np.unique(of[hits], return_index=True)
        at = hits[first]
        feature[split] = np.argmax(gain[:, at] >= enough[split], axis=0)
        limit[split] = bins[feature[split], at]
        first_id += len(sizes)
        child[split] = first_id + 2 * np.arange(len(split))

        # Rows of split nodes move to their child and keep their order there.
        is_second = np.zeros(x.shape[1], bool)
        is_second[order[0]] = x[feature[of], order[0]] > limit[of]
        order = order[:, is_split[of]]
        sizes = sizes[split]
        starts, of = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(sizes)), sizes)
        moves = is_second[order]
        n_second = np.add.reduceat(moves[0].astype(np.int64), starts)
        seconds = moves.cumsum(1) - (np.cumsum(n_second) - n_second)[of]
        place = np.where(moves, (starts + sizes - n_second)[of] + seconds - 1, np.arange(order.shape[1]) - seconds)
        moved = np.empty_like(order)
        np.put_along_axis(moved, place, order, 1)
        order, sizes = moved, np.column_stack([sizes - n_second, n_second]).ravel()
    return DeepTree(*(np.concatenate(columns) for columns in zip(*levels, strict=True)), depth=len(levels))


@dataclass
class Forest:
    """Settings of a forest that considers every feature at each split."""

    trees: int
    max_depth: int
    seed: int

    def predict(self, train: DataFrame, test: DataFrame) -> DataFrame:
        """``test`` with the forest's mean ``prediction``. Rows are known by zone and hour."""
        n_features = len(train.select(vector_to_array("features").alias("x")).first()["x"])
        _, edges = bin_edges(train.withColumn("set", F.lit(0)), n_features, "set")[0]
        n_rows = train.count()
        tops = self._upper_levels(train, edges, n_rows)

        def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for is_train, block in in_blocks(batches, "is_train"):
                x, row, label = to_bins(matrix(block["x"]), edges), block["row"].to_numpy(), block["label"].to_numpy()
                for tree, top in enumerate(tops):
                    weight = draws(row, tree, self.seed) if is_train else np.ones(len(row))
                    place = np.where(weight > 0, top.place(x), -1)
                    for node in np.unique(place[place >= 0]).tolist():
                        chosen = place == node
                        rows = x[:, chosen], weight[chosen], label[chosen] if is_train else row[chosen]
                        yield pd.DataFrame({"tree": [tree], "node": [node], "is_train": [is_train], "rows": [pickle.dumps(rows)]})

        depth = max(self.max_depth - len(tops[0].value).bit_length() + 1, 0)

        def finish(parts: pd.DataFrame) -> pd.DataFrame:
            sides = []
            for is_train in (True, False):
                found = [pickle.loads(rows) for rows in parts.loc[parts["is_train"] == is_train, "rows"]]
                if not found:
                    return pd.DataFrame({"row": [], "prediction": []})
                sides.append([np.concatenate(arrays, axis=-1) for arrays in zip(*found, strict=True)])
            (x, weight, label), (asked, _, row) = sides
            return pd.DataFrame({"row": row, "prediction": grow_tree(x, weight, label, depth).predict(asked)})

        row = F.xxhash64("zone", "timestamp_utc").alias("row")
        sides = [
            side.select(F.lit(is_train).alias("is_train"), row, "label", vector_to_array("features").alias("x"))
            for side, is_train in ((train, True), (test, False))
        ]
        dealt = sides[0].union(sides[1]).mapInPandas(deal, "tree int, node int, is_train boolean, rows binary")
        asked = dealt.groupBy("tree", "node").applyInPandas(finish, "row long, prediction double")
        means = asked.groupBy("row").agg(F.avg("prediction").alias("prediction"))
        return test.withColumn("row", row).join(means, "row").drop("row")

    def _upper_levels(self, train: DataFrame, edges: list[np.ndarray], n_rows: int) -> list[Levels]:
        """The part of each tree whose nodes hold too many rows for one task."""
        tops = [Levels() for _ in range(self.trees)]
        if n_rows <= ROWS_PER_NODE:
            return tops

        def bins(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for _, block in in_blocks(batches, "is_train"):
                rows = to_bins(matrix(block["x"]), edges), block["row"].to_numpy(), block["label"].to_numpy()
                yield pd.DataFrame({"block": [pickle.dumps(rows)]})

        row = F.xxhash64("zone", "timestamp_utc").alias("row")
        rows = train.select(F.lit(True).alias("is_train"), row, "label", vector_to_array("features").alias("x"))
        tasks = 1 + n_rows // ROWS_PER_TASK
        blocks = rows.repartition(tasks, "row").mapInPandas(bins, "block binary").rdd.map(lambda r: pickle.loads(r["block"])).cache()

        def level(growing: list[Levels], depth: int):
            def add_up(block):
                x, row, label = block
                for tree, top in enumerate(growing):
                    weight = draws(row, tree, self.seed)
                    yield tree, histogram(x, top.place(x), 2**depth, weight, weight * label)

            return add_up

        for depth in range(min(self.max_depth, math.ceil(math.log2(n_rows / ROWS_PER_NODE)) + 1)):
            found = grow_level(blocks.flatMap(level(tops, depth)), max(tasks, 8))
            tops = [top.deeper(*found[tree]) for tree, top in enumerate(tops)]
        blocks.unpersist()
        return tops
