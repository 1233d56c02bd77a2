"""Mine hard negatives: other-label vectors nearly as close to an anchor as its positives.

Vectors are stored by dimension, in blocks: one column of a block holds one dimension of
all its vectors, with its least and greatest value. An anchor reads the columns in the
order of its own components, the largest first. After every few columns, what the columns
left can add at least and at most bounds the score of each vector, and those that can't be
results any more are struck off. Only the vectors that are left to the end have an exact
score, from which results are taken.

Each part of the blocks keeps only its best vectors for each anchor, so what is shuffled
grows with the anchors, not with the vectors compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattshift.llm.scratch import saved

BLOCK_ROWS = 8192
COLUMNS_AT_ONCE = 8
ANCHOR_BYTES = 16 * 1024 * 1024

BLOCK_SCHEMA = "vec_ids binary, labels binary, columns array<binary>"
RESULT_SCHEMA = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"


# ---------------------------------------------------------------- vectors
def integer_vectors(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id``, ``label`` and ``vector`` (``floor(scale * x)`` of each component).

    Rows with a null id, label, vector or component take no part, and neither do those
    with a component that is not finite, or so large that scores could pass 2**53. Rows
    that repeat a ``vec_id`` count once: the one with the smallest label and vector stays.
    """
    size = F.greatest(F.size("embedding"), F.lit(1))
    limit = F.sqrt(F.lit(2.0**53) / size) - 1

    def is_usable(x: Column) -> Column:  # NaN is greater than any number
        return F.coalesce(F.abs(x.cast("double")) * scale < limit, F.lit(False))

    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int"))
    rows = embeddings.where("vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL")
    rows = rows.where(F.forall("embedding", is_usable)).select("vec_id", F.struct("label", vector.alias("vector")).alias("row"))
    return rows.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.label", "row.vector")


def by_dimension(vectors: DataFrame) -> DataFrame:
    """Vectors in blocks of columns. Shorter vectors are filled up with zeros."""

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                vectors = part.column("vector")
                sizes = np.diff(vectors.offsets.to_numpy())
                columns = np.zeros((int(sizes.max()), len(part)), "<i4")
                rows = np.repeat(np.arange(len(part)), sizes)
                columns[np.arange(len(rows)) - np.repeat(np.cumsum(sizes) - sizes, sizes), rows] = vectors.flatten()
                ids, labels = (part.column(name).to_numpy().astype("<i8").tobytes() for name in ("vec_id", "label"))
                block = {"vec_ids": ids, "labels": labels, "columns": [column.tobytes() for column in columns]}
                yield pa.RecordBatch.from_pylist(
                    [block], pa.schema([("vec_ids", pa.binary()), ("labels", pa.binary()), ("columns", pa.list_(pa.binary()))])
                )

    rows = vectors.select("vec_id", F.col("label").cast("long").alias("label"), "vector")
    return rows.mapInArrow(turn, BLOCK_SCHEMA)


class Block:
    """Vectors by dimension, with the range of each one."""

    def __init__(self, vec_ids: bytes, labels: bytes, columns: list[bytes]):
        self.vec_ids, self.labels = np.frombuffer(vec_ids, "<i8"), np.frombuffer(labels, "<i8")
        values = np.frombuffer(b"".join(columns), "<i4").reshape(len(columns), len(self.vec_ids))
        self.columns = values.astype(np.float64)  # whole numbers: sums below 2**53 are exact
        self.low, self.high = self.columns.min(1), self.columns.max(1)

    def scan(
        self, anchor: np.ndarray, is_candidate: np.ndarray, least: float, most: float = math.inf, k: int = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Rows and scores of the candidates with a score from ``least`` to ``most``.

        With ``k``, candidates that are certain to have ``k`` better ones may be missing.
        """
        size = min(len(anchor), len(self.columns))
        order = np.argsort(-np.abs(anchor[:size]), kind="stable")
        values = anchor[order]
        ends = values * self.low[order], values * self.high[order]
        least_left = np.append(np.cumsum(np.minimum(*ends)[::-1])[::-1], 0)
        most_left = np.append(np.cumsum(np.maximum(*ends)[::-1])[::-1], 0)
        rows = np.flatnonzero(is_candidate)
        scores = np.zeros(len(rows))
        for start in range(0, size, COLUMNS_AT_ONCE):
            end = min(start + COLUMNS_AT_ONCE, size)
            read = self.columns[order[start:end]]
            scores += values[start:end] @ (read if len(rows) == len(self.vec_ids) else read[:, rows])
            if 0 < k < len(rows) and 2 * end > size:
                sure = np.partition(scores, len(rows) - k)[len(rows) - k] + least_left[end]
                least = max(least, sure)
            stays = (scores >= least - most_left[end]) & (scores <= most - least_left[end])
            if not stays.all():
                rows, scores = rows[stays], scores[stays]
            if not len(rows):
                break
        return rows, scores


# ---------------------------------------------------------------- anchors
@dataclass
class Anchors:
    """A batch of anchors. The positives of each one follow once they are known."""

    vec_ids: list[int]
    labels: list[int]
    vectors: list[np.ndarray]
    positives: list[list[tuple[int, int]]] | None = None  # id and score


def _in_batches(anchors: DataFrame) -> Iterator[Anchors]:
    """Anchors in batches of a bounded size."""
    batch, size = Anchors([], [], []), 0
    for row in anchors.toLocalIterator():
        batch.vec_ids.append(row["vec_id"])
        batch.labels.append(row["label"])
        batch.vectors.append(np.array(row["vector"], np.float64))
        size += batch.vectors[-1].nbytes + 100
        if size >= ANCHOR_BYTES:
            yield batch
            batch, size = Anchors([], [], []), 0
    if batch.vec_ids:
        yield batch


class Best:
    """The ``k`` highest scores seen so far; of equal ones, those with the smallest id."""

    def __init__(self, k: int):
        self.k = k
        self.ids, self.scores = np.empty(0, np.int64), np.empty(0)

    @property
    def needed(self) -> float:
        return self.scores[-1] if len(self.scores) == self.k else -math.inf

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        if len(ids):
            ids, scores = np.append(self.ids, ids), np.append(self.scores, scores)
            first = np.lexsort((ids, -scores))[: self.k]
            self.ids, self.scores = ids[first], scores[first]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    for batch in batches:
        for row in batch.to_pylist():
            yield Block(**row)


def _rows(names: list[str], rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in columns], names)


def _nearest(blocks: DataFrame, anchors, k: int) -> DataFrame:
    """The ``k`` best vectors with the label of each anchor, the anchor left out."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = anchors.value
        best = [Best(k) for _ in asked.vec_ids]
        for block in _blocks(batches):
            for own, vec_id, label, vector in zip(best, asked.vec_ids, asked.labels, asked.vectors, strict=True):
                is_candidate = (block.labels == label) & (block.vec_ids != vec_id)
                rows, scores = block.scan(vector, is_candidate, own.needed, k=k)
                own.add(block.vec_ids[rows], scores)
        found = [
            (number, int(vec_id), int(score))
            for number, own in enumerate(best)
            for vec_id, score in zip(own.ids, own.scores, strict=True)
        ]
        yield _rows(["anchor", "vec_id", "score"], found)

    found = blocks.mapInArrow(search, "anchor long, vec_id long, score long")
    return _first(found, k, ["anchor"], "score", "vec_id")


def _first(rows: DataFrame, k: int, keys: list[str], score: str, vec_id: str) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.col(score).desc(), vec_id)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _below_positives(blocks: DataFrame, anchors, k: int, percent: int) -> DataFrame:
    """For each anchor and positive, the ``k`` best vectors of other labels with at least
    ``percent`` of the positive's score, and at most all of it."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = anchors.value
        # Below 0, no score is both above a share of the positive's and below it.
        windows = [[(score, -(-percent * score // 100), Best(k)) for _, score in own if score >= 0] for own in asked.positives]
        for block in _blocks(batches):
            for own, label, vector in zip(windows, asked.labels, asked.vectors, strict=True):
                if not own:
                    continue
                least = min(max(low, best.needed) for _, low, best in own)
                rows, scores = block.scan(vector, block.labels != label, least, own[0][0])
                for high, low, best in own if len(rows) else ():
                    inside = (scores <= high) & (scores >= max(low, best.needed))
                    best.add(block.vec_ids[rows[inside]], scores[inside])
        found = [
            (anchor_id, positive_id, score, int(vec_id), int(found_score))
            for anchor_id, positives, own in zip(asked.vec_ids, asked.positives, windows, strict=True)
            for (positive_id, score), (_, _, best) in zip(positives, own, strict=False)
            for vec_id, found_score in zip(best.ids, best.scores, strict=True)
        ]
        yield _rows(["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"], found)

    found = blocks.mapInArrow(search, RESULT_SCHEMA)
    return _first(found, k, ["anchor_id", "positive_id"], "negative_score", "negative_id")


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    n_positives: int = 5,
    n_negatives: int = 5,
    percent: int = 80,
    scale: int = 256,
) -> DataFrame:
    """Hard negatives for each anchor and each of its positives.

    ``embeddings`` has ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` says which
    rows are anchors. Scores are inner products of ``integer_vectors``, which also says
    which rows take part. An anchor's positives are the ``n_positives`` other rows of its
    label with the highest scores; its negatives for a positive are the ``n_negatives``
    rows of other labels with the highest scores from ``percent`` % of the positive's up
    to it. Equal scores are ordered by ``vec_id``. Returns ``anchor_id``,
    ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``. Anchors without positives or negatives have no rows.
    """
    spark = embeddings.sparkSession
    vectors = saved(integer_vectors(embeddings, scale), "vectors")
    blocks = saved(by_dimension(vectors), "columns")
    columns = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    results = spark.createDataFrame([], RESULT_SCHEMA).withColumn("rank", F.lit(0)).select(columns)
    for anchors in _in_batches(vectors.where(is_anchor)):
        anchors.positives = [[] for _ in anchors.vec_ids]
        nearest = _nearest(blocks, spark.sparkContext.broadcast(anchors), n_positives)
        for row in nearest.orderBy("anchor", "rank").collect():
            anchors.positives[row["anchor"]].append((row["vec_id"], row["score"]))
        found = _below_positives(blocks, spark.sparkContext.broadcast(anchors), n_negatives, percent)
        results = results.union(found.select(columns))
    return results
