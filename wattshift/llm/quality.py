"""Quality rules: statistics of each text, and an isolation forest over them.

Rules count what junk is full of (symbols, repeated lines, repeated passages).
Two of them reject a document outright. Each measure also has an isolation
forest: random splits separate an odd value from the rest after few steps, so a
short mean path marks an anomaly. How short is too short comes from labelled
documents, for each measure by itself, so that an odd but harmless length does
not hide behind the same score as a text full of symbols.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattshift.llm.scratch import saved
from wattshift.llm.words import IS_WORD_BYTE, WHITE_SPACE, texts_of, window_hashes, word_hashes

SYMBOLS = b"#*$%&|<>"
REPEAT_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
STATISTICS_SCHEMA = "doc_id long, " + ", ".join(f"{name} long" for name in COUNTS)

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_STARTS_CHARACTER = (np.arange(256) & 0xC0) != 0x80


def rule_statistics(text: bytes) -> tuple[int, int, int, int, int]:
    """The values of ``COUNTS`` for one text."""
    data = np.frombuffer(text, np.uint8)
    words = word_hashes(text)
    lines = [line for line in text.split(b"\n") if line.strip(WHITE_SPACE)]
    return (
        len(words),
        int(np.count_nonzero(IS_WORD_BYTE[data] & _STARTS_CHARACTER[data])),
        int(np.count_nonzero(_IS_SYMBOL[data])),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def repeated_words(words: np.ndarray, length: int = REPEAT_WORDS) -> int:
    """Words inside any window of ``length`` words that the text holds twice or more."""
    windows = window_hashes(words, length)
    if len(windows) < 2:
        return 0
    _, which, times = np.unique(windows, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(times[which] > 1)
    depth = np.zeros(len(words) + 1, np.int64)
    depth[starts] += 1
    depth[starts + length] -= 1
    return int(np.count_nonzero(np.cumsum(depth)))


def document_statistics(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``COUNTS`` of every document; a missing text has none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([rule_statistics(text) for text in texts_of(batch)], np.int64).reshape(-1, len(COUNTS))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(column) for column in rows.T)], ["doc_id", *COUNTS]
            )

    return documents.select("doc_id", "text").mapInArrow(count, STATISTICS_SCHEMA)


def measures(counts: np.ndarray) -> np.ndarray:
    """Rows of ``COUNTS`` as values that don't grow with the text: characters a
    word, and the shares of symbols, repeated lines and repeated words."""
    words, chars, symbols, lines, repeats = counts.astype(float).T
    some = np.maximum(words, 1)
    return np.column_stack([chars / some, symbols / np.maximum(chars, 1), lines / some, repeats / some])


class IsolationForest:
    """Random splits of random samples; odd points end after few splits."""

    def __init__(self, points: np.ndarray, trees: int = 100, sample: int = 256, seed: int = 7):
        random = np.random.default_rng(seed)
        self.sample = min(sample, len(points))
        self.depth = max(1, int(np.ceil(np.log2(max(2, self.sample)))))
        nodes = 2 ** (self.depth + 1)
        self.column = np.zeros((trees, nodes), np.int16)
        self.split = np.full((trees, nodes), np.inf)
        self.path = np.zeros((trees, nodes))
        for tree in range(trees):
            chosen = random.choice(len(points), self.sample, replace=False)
            self._grow(tree, 1, 0, points[chosen], random)

    def _grow(self, tree: int, node: int, depth: int, points: np.ndarray, random: np.random.Generator) -> None:
        low, high = (points.min(0), points.max(0)) if len(points) else (np.zeros(1), np.zeros(1))
        open_columns = np.flatnonzero(high > low)
        if depth == self.depth or not len(open_columns):
            # Every node below stands for this leaf, so that all paths have one length.
            for level in range(self.depth - depth + 1):
                self.path[tree, node << level : (node + 1) << level] = depth + _mean_path(len(points))
            return
        column = random.choice(open_columns)
        split = random.uniform(low[column], high[column])
        self.column[tree, node], self.split[tree, node] = column, split
        right = points[:, column] > split
        self._grow(tree, 2 * node, depth + 1, points[~right], random)
        self._grow(tree, 2 * node + 1, depth + 1, points[right], random)

    def scores(self, points: np.ndarray) -> np.ndarray:
        """From 0 to 1 for each point; the higher, the odder."""
        total, rows = np.zeros(len(points)), np.arange(len(points))
        for column, split, path in zip(self.column, self.split, self.path, strict=True):
            node = np.ones(len(points), np.int64)
            for _ in range(self.depth):
                node = 2 * node + (points[rows, column[node]] > split[node])
            total += path[node]
        return 2.0 ** (-total / len(self.path) / max(_mean_path(self.sample), 1.0))


def _mean_path(n: int) -> float:
    """Mean depth at which a search tree of ``n`` random keys ends a failed search."""
    return 0.0 if n < 2 else 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n


def calibrate(scores: np.ndarray, good: np.ndarray, max_lost: float) -> float:
    """The lowest score above which at most ``max_lost`` of the good rows lie, and
    above which most rows are bad; infinite if there is none."""
    order = np.argsort(-scores, kind="stable")
    ranked, is_good = scores[order], good[order]
    n_good = np.cumsum(is_good)
    last_of_tie = np.append(ranked[1:] != ranked[:-1], True)
    fits = last_of_tie & (n_good <= max_lost * good.sum()) & (2 * n_good < np.arange(1, len(good) + 1))
    return float(ranked[np.flatnonzero(fits)[-1]]) if fits.any() else np.inf


class OddityRules:
    """A forest and a calibrated threshold for each measure."""

    def __init__(self, counts: np.ndarray, good: np.ndarray, max_lost: float):
        columns = measures(counts).T[:, :, None]
        self.forests = [IsolationForest(column) for column in columns]
        self.thresholds = [
            calibrate(forest.scores(column), good, max_lost)
            for forest, column in zip(self.forests, columns, strict=True)
        ]

    def count(self, counts: np.ndarray) -> np.ndarray:
        """How many measures of each row are too odd."""
        columns = measures(counts).T[:, :, None]
        found = np.zeros(len(counts), np.int64)
        for forest, threshold, column in zip(self.forests, self.thresholds, columns, strict=True):
            if np.isfinite(threshold):
                found += forest.scores(column) >= threshold
        return found


def _highest_hash(n_rows: int, wanted: int) -> int:
    """A limit that leaves little more than the ``wanted`` rows with the lowest 64-bit
    hashes, so that picking these gathers no more than that from all tasks together."""
    share = (wanted + 8 * wanted**0.5) / max(n_rows, 1)
    return 2**63 - 1 if share >= 1 else int(share * 2**64) - 2**63


def judge_quality(
    documents: DataFrame, labels: DataFrame, max_labelled: int = 20_000, max_lost: float = 0.001
) -> DataFrame:
    """Statistics and verdict of every document.

    Returns ``doc_id``, ``COUNTS``, ``base_failed``, ``n_odd`` (measures that are
    too odd) and ``kept``. A document fails outright with fewer than 20 words or
    with more than 30 % of its words in repeated passages; of the others, those
    with an odd measure go too. The forests are fitted on labelled documents that
    don't fail outright, at most ``max_labelled`` of them, chosen by a hash of
    their id; each threshold gives up at most the share ``max_lost`` of the good
    ones. Without labels only the outright rules reject. A label without a
    quality counts as absent.
    """
    n_words, repeats = F.col("n_words"), F.col("n_repeat_words")
    counts = saved(
        document_statistics(documents).withColumn(
            "base_failed", (n_words < MIN_WORDS) | (100 * repeats > MAX_REPEAT_PERCENT * n_words)
        ),
        "statistics",
    )
    known = counts.where("NOT base_failed").join(labels.where("quality IS NOT NULL").select("doc_id", "quality"), "doc_id")
    labelled = (
        known.where(F.xxhash64("doc_id") <= _highest_hash(known.count(), max_labelled))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_labelled)
        .select(*COUNTS, "quality")
        .toPandas()
    )
    if labelled.empty:
        return counts.select("*", F.lit(0).cast("long").alias("n_odd"), (~F.col("base_failed")).alias("kept"))

    rules = OddityRules(labelled[list(COUNTS)].to_numpy(), labelled["quality"].to_numpy() == 1, max_lost)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.column_stack([batch.column(name).to_numpy() for name in COUNTS])
            yield batch.append_column("n_odd", pa.array(rules.count(rows)))

    schema = f"{STATISTICS_SCHEMA}, base_failed boolean, n_odd long"
    return counts.mapInArrow(judge, schema).withColumn("kept", ~F.col("base_failed") & (F.col("n_odd") == 0))
