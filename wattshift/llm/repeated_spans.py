"""Remove long passages that an earlier document already holds.

The corpus is seen as a de Bruijn graph whose edges are the runs of ``length``
words. An edge is kept only in the first document that has it. Almost all edges
lie on long paths without a branch, so the graph is never written out edge by
edge: each run of neighbouring edges that share an anchor (the smallest hash of
the shorter runs inside them) becomes one *path*. Equal runs of words always
have equal anchors, wherever they stand, so edges need to be compared only
between paths with the same anchor:

* a whole path that an earlier document holds too goes at once;
* where an anchor has several different paths, the graph branches, and the
  source coordinates of these paths are looked up to compare edge with edge.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattshift.llm.scratch import saved
from wattshift.llm.words import sequence_hashes, texts_of, window_hashes, word_hashes

ANCHOR_SHARE = 0.4


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[: len(values) - (width - reach)], values[width - reach :])


def paths(words: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First edge, number of edges, anchor and content hash of each path of a text."""
    if len(words) < length:
        none = np.empty(0, np.int64)
        return none, none, none, none
    short = max(1, int(length * ANCHOR_SHARE))
    anchors = sliding_minimum(window_hashes(words, short), length - short + 1)
    starts = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
    counts = np.diff(np.append(starts, len(anchors)))
    content = sequence_hashes(words, starts, starts + counts + length - 1)
    return starts, counts, anchors[starts].view(np.int64), content.view(np.int64)


def _paths_of(documents: DataFrame, length: int) -> DataFrame:
    def list_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts_of(batch), strict=True):
                starts, counts, anchors, content = paths(word_hashes(text), length)
                if len(starts):
                    columns = [np.full(len(starts), doc_id), starts, counts, anchors, content]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c) for c in columns], ["doc_id", "start", "edges", "anchor", "path"]
                    )

    return documents.select("doc_id", "text").mapInArrow(
        list_paths, "doc_id long, start long, edges long, anchor long, path long"
    )


def _edges_at(documents: DataFrame, sources: DataFrame, length: int) -> DataFrame:
    """Every edge of the given paths, read again from where they stand."""
    by_document = sources.groupBy("doc_id").agg(F.collect_list(F.struct("start", "edges", "anchor")).alias("paths"))

    def list_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch.column("doc_id").to_pylist(), texts_of(batch), batch.column("paths"), strict=True)
            for doc_id, text, found in rows:
                edges = window_hashes(word_hashes(text), length).view(np.int64)
                starts, counts, anchors = (found.values.field(i).to_numpy() for i in range(3))
                at = np.concatenate([np.arange(s, s + n) for s, n in zip(starts, counts, strict=True)])
                columns = [np.full(len(at), doc_id), at, np.repeat(anchors, counts), edges[at]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) for c in columns], ["doc_id", "start", "anchor", "edge"]
                )

    return (
        documents.select("doc_id", "text")
        .join(by_document, "doc_id")
        .mapInArrow(list_edges, "doc_id long, start long, anchor long, edge long")
    )


def repeated_spans(documents: DataFrame, length: int = 50) -> DataFrame:
    """Where documents repeat ``length`` or more words of a document with a smaller id.

    Returns ``doc_id``, ``start``, ``end`` (words from 0, end exclusive); spans may
    touch or overlap.
    """
    found = saved(_paths_of(documents, length), "paths")
    shared = found.groupBy("anchor").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b")
    found = saved(found.join(shared.select("anchor"), "anchor"), "shared-paths")

    first = saved(found.groupBy("anchor", "path").agg(F.min("doc_id").alias("first")), "first-paths")
    branching = first.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    placed = found.join(first, ["anchor", "path"])
    whole = placed.where("doc_id > first").select("doc_id", "start", (F.col("start") + F.col("edges")).alias("last"))

    edges = saved(_edges_at(documents, placed.where("doc_id = first").join(branching, "anchor"), length), "edges")
    first_edges = edges.groupBy("anchor", "edge").agg(F.min("doc_id").alias("first"))
    single = (
        edges.join(first_edges, ["anchor", "edge"])
        .where("doc_id > first")
        .select("doc_id", "start", (F.col("start") + 1).alias("last"))
    )
    return whole.union(single).select("doc_id", "start", (F.col("last") + length - 1).alias("end"))


def drop_repeated_spans(documents: DataFrame, length: int = 50) -> DataFrame:
    """Documents without the passages that one with a smaller ``doc_id`` holds.

    Words stand between white space and count as written. Returns ``doc_id``,
    ``n_words``, ``n_removed`` and ``text``, the remaining words joined by one
    space. A missing text has no words. Which passages repeat is judged on the
    given texts, not on what is left of them; a ``doc_id`` must not repeat.
    """
    spans = repeated_spans(documents, length).groupBy("doc_id").agg(
        F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends")
    )

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, kept, counts = [], [], []
            rows = zip(texts_of(batch), batch.column("starts"), batch.column("ends"), strict=True)
            for text, starts, ends in rows:
                words = text.split()
                counts.append(len(words))
                if starts.is_valid:
                    depth = np.zeros(len(words) + 1, np.int64)
                    np.add.at(depth, starts.values.to_numpy(), 1)
                    np.add.at(depth, ends.values.to_numpy(), -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(depth)[:-1] == 0)]
                removed.append(counts[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                ["doc_id", "n_words", "n_removed", "text"],
            )

    return (
        documents.select("doc_id", "text")
        .join(spans, "doc_id", "left")
        .mapInArrow(remove, "doc_id long, n_words long, n_removed long, text string")
    )
