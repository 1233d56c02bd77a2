"""What all tree learners here share: binned features, histograms and splits.

A feature's values are put into at most ``BINS`` bins whose edges are quantiles of the
training rows. The rows stay in their tasks as blocks of bins. A tree grows by a level
in one Spark job: each task adds up its rows for every node, feature and bin, the sums
of all tasks are added, and only the best split of each node reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import RDD
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BINS = 32

# Up to this many levels, asking every node about all rows is faster than looking up each
# row's own node.
SHALLOW = 4

# Gains closer than this are equal: the earlier feature and bin is taken, so that a tree
# doesn't depend on the order in which sums were added.
EQUAL_GAINS = 1e-9


def bin_edges(rows: DataFrame, n_features: int, by: str) -> dict[int, tuple[float, list[np.ndarray]]]:
    """Mean label and inner bin edges of each feature, for every value of column ``by``."""
    shares = F.array(*[F.lit(k / BINS) for k in range(1, BINS)])
    values = rows.select(by, "label", vector_to_array("features").alias("x"))
    edges = [F.percentile_approx(F.get("x", F.lit(f)), shares, 10_000).alias(f"edges_{f}") for f in range(n_features)]
    found = values.groupBy(by).agg(F.avg("label").alias("mean"), *edges).collect()
    return {r[by]: (r["mean"], [np.unique(r[f"edges_{f}"]) for f in range(n_features)]) for r in found}


def to_bins(x: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    """Bins of a matrix of rows, one line for each feature. Bin ``b`` ends at edge ``b``."""
    return np.stack([np.searchsorted(e, x[:, f]) for f, e in enumerate(edges)]).astype(np.uint8)


@dataclass
class Levels:
    """A tree with all nodes of each level: node ``k`` has the children ``2k+1`` and ``2k+2``.

    Rows whose value is above ``limit`` go to the second child. A node that isn't split
    sends all to the first. ``value`` belongs to the nodes below the last level.
    """

    feature: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    limit: np.ndarray = field(default_factory=lambda: np.empty(0))
    value: np.ndarray = field(default_factory=lambda: np.zeros(1))

    def place(self, x: np.ndarray) -> np.ndarray:
        """Which node below the last level each column of ``x`` reaches, from 0."""
        levels = len(self.value).bit_length() - 1
        if levels <= SHALLOW:
            limit = self.limit.astype(x.dtype)
            node = np.zeros(x.shape[1], np.uint8)
            for first in (2**level - 1 for level in range(levels)):
                is_second = np.zeros(x.shape[1], bool)
                for k in range(first, 2 * first + 1):
                    is_second |= (x[self.feature[k]] > limit[k]) & (node == k - first)
                node = 2 * node + is_second
            return node.astype(np.int64)
        node = np.zeros(x.shape[1], np.int64)
        column = np.arange(x.shape[1])
        for _ in range(levels):
            node = 2 * node + 1 + (x[self.feature[node], column] > self.limit[node])
        return node - len(self.feature)

    def deeper(self, feature: np.ndarray, limit: np.ndarray, value: np.ndarray) -> Levels:
        return Levels(np.append(self.feature, feature), np.append(self.limit, limit), value)


def histogram(bins: np.ndarray, node: np.ndarray, nodes: int, *totals: np.ndarray | None) -> np.ndarray:
    """Sums of each of ``totals`` (none: numbers of rows) by node, feature and bin."""
    found = np.empty((len(totals), nodes, len(bins), BINS))
    for f, of_feature in enumerate(bins):
        key = node * BINS + of_feature
        for k, total in enumerate(totals):
            found[k, :, f] = np.bincount(key, total, nodes * BINS).reshape(nodes, BINS)
    return found


def in_pairs(bins: np.ndarray) -> np.ndarray:
    """The bins of every two features as one number, a line for each pair."""
    first, second = bins[::2].astype(np.int64), bins[1::2]
    first *= BINS
    first[: len(second)] += second
    return first


def sums_of_pairs(pairs: np.ndarray, nodes: int, features: int, total: np.ndarray | None) -> np.ndarray:
    """Sums of ``total``, or numbers of rows, by node, feature and bin.

    ``pairs`` are those of ``in_pairs``, ``BINS * BINS`` higher for each node. Rows are
    added up for two features at once.
    """
    found = np.empty((nodes, 2 * len(pairs), BINS))
    for k, pair in enumerate(pairs):
        both = np.bincount(pair, total, nodes * BINS * BINS).reshape(nodes, BINS, BINS)
        found[:, 2 * k], found[:, 2 * k + 1] = both.sum(2), both.sum(1)
    return found[:, :features]


def best_splits(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature, last bin of the first child, and both children's means, for each node."""
    left = sums.cumsum(3)
    whole = left[:, :, :1, -1:]
    right = whole - left
    with np.errstate(divide="ignore", invalid="ignore"):
        means = np.stack([left[1] / left[0], right[1] / right[0]])
        own = np.nan_to_num(whole[1] / whole[0])
        # Between the children's means, as the sum of squares that the split explains.
        gain = left[0] * right[0] / whole[0] * (means[0] - means[1]) ** 2
    gain = np.where((left[0] > 0) & (right[0] > 0), gain, 0).reshape(sums.shape[1], -1)
    most = gain.max(1)
    chosen = np.argmax(gain >= (most * (1 - EQUAL_GAINS))[:, None], axis=1)
    is_split = most > 0
    nodes = np.arange(len(most))
    values = means.reshape(2, len(most), -1)[:, nodes, chosen].T
    values = np.where(is_split[:, None], values, own.reshape(-1, 1))
    feature, last = np.divmod(np.where(is_split, chosen, BINS - 1), BINS)
    return feature, last, values.ravel()


def grow_level(histograms: RDD, tasks: int) -> dict:
    """The best splits of every model, from ``(model, histogram)`` pairs of all tasks."""
    if histograms.getNumPartitions() > 1:
        histograms = histograms.reduceByKey(np.add, tasks)
    return dict(histograms.mapValues(best_splits).collect())


def matrix(arrays: pd.Series) -> np.ndarray:
    """A column of equally long arrays as rows of a matrix."""
    return np.stack(arrays.to_numpy()) if len(arrays) else np.empty((0, 0))


def in_blocks(batches: Iterator[pd.DataFrame], by: str, most: float = np.inf) -> Iterator[tuple[int, pd.DataFrame]]:
    """All rows of a task, one table for each value of ``by``; several, if there are more than ``most`` rows."""
    rows, n = [], 0
    for batch in batches:
        if len(batch):
            rows.append(batch)
            n += len(batch)
        if n >= most:
            yield from pd.concat(rows).groupby(by)
            rows, n = [], 0
    if rows:
        yield from pd.concat(rows).groupby(by)
