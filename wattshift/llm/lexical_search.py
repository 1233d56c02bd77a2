"""Ranked search for the documents that share most with given items, without missing any.

The index holds blocks of documents as bit-sliced Bloom signatures. A document sets a
few bits for each of its terms, and further ones for a term that it repeats. Bit ``r``
of all documents of a block is stored together, as one bitmap: the bitmaps of a term's
bits, combined with *and*, name every document that has the term, and few others.

A search works in two steps, each on all blocks:

1. Bitmaps, weighted and summed, give every document an upper bound of its score. The
   documents with the best bounds are scored exactly, which gives each item a score that
   its last result must reach.
2. All documents whose bounds reach that score are scored exactly, from their texts.

A term counts ``weight * (10**9 * tf div (1000 * tf + 12 * m))``. Its weight is
``floor(1000 * ln((2 N + 2) / (2 df + 1)))``, with N documents that have terms, and df that
have this one; ``m`` is 75 for an empty document and 100 for one of average length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from wattshift.llm.scratch import BROADCAST_BYTES, saved
from wattshift.llm.words import mix, plain_words, texts_of

HASHES = 4  # bits of a term
BITS_PER_TERM = 16  # for the document with most terms of a block
BLOCK_DOCUMENTS = 512
INDEXED_DOCUMENTS = 4096  # sorted into blocks together
BLOCK_CELLS = 1 << 25  # bits of a block, except where eight documents have more
CHUNK_BYTES = 1 << 20
ITEM_CELLS = 1 << 21  # items x terms that are searched for at once, except for a longer item

INDEX_SCHEMA = "doc_ids array<long>, lengths array<long>, most_repeats long, slices binary, terms binary, documents binary"


# ------------------------------------------------------------------ terms
def _chunks(texts: list[bytes]) -> Iterator[tuple[int, list[bytes]]]:
    """Texts in groups of about ``CHUNK_BYTES``, with the number of the first."""
    first, group, size = 0, [], 0
    for number, text in enumerate(texts):
        group.append(text)
        size += len(text)
        if size >= CHUNK_BYTES:
            yield first, group
            first, group, size = number + 1, [], 0
    if group:
        yield first, group


def _pieces(text: bytes) -> Iterator[tuple[int, bytes]]:
    """A long text, cut at spaces, with the place of each piece."""
    start = 0
    while start < len(text):
        end = text.find(b" ", start + CHUNK_BYTES)
        end = len(text) if end < 0 else end
        yield start, text[start:end]
        start = end


def count_terms(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of the text, term and how often it occurs there, in order of the texts."""
    found = [(np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64))]
    for first, group in _chunks(texts):
        ends = np.cumsum([len(text) + 1 for text in group])
        places, terms = [], []
        for start, piece in _pieces(b" ".join(group)):
            at, hashes = plain_words(piece)
            places.append(at + start)
            terms.append(hashes)
        if not places:
            continue
        owners = np.searchsorted(ends, np.concatenate(places), "right")
        terms = np.concatenate(terms)
        order = np.argsort(terms)
        order = order[np.argsort(owners[order], kind="stable")]
        owners, terms = owners[order], terms[order]
        is_first = np.ones(len(terms), bool)
        is_first[1:] = (terms[1:] != terms[:-1]) | (owners[1:] != owners[:-1])
        starts = np.flatnonzero(is_first)
        found.append((owners[starts] + first, terms[starts], np.diff(starts, append=len(terms))))
    return tuple(np.concatenate(column) for column in zip(*found, strict=True))


def repeat_levels(most: int) -> list[tuple[int, int]]:
    """Ranges of occurrences that have bits of their own: 1, 2, 3-4, 5-8 and so on."""
    levels, first, last = [], 1, 1
    while first <= most:
        levels.append((first, min(last, most)))
        first, last = last + 1, 2 * last
    return levels


def bit_places(terms: np.ndarray, level: int, width: int) -> np.ndarray:
    """The bits of each term, as rows."""
    first = mix(terms + np.uint64(level))
    step = mix(first) | np.uint64(1)
    return ((first[:, None] + step[:, None] * np.arange(HASHES, dtype=np.uint64)) % np.uint64(width)).astype(np.int64)


# ------------------------------------------------------------------ index
def _block(texts: np.ndarray, terms: np.ndarray, repeats: np.ndarray, n: int, largest: int) -> dict:
    """Signatures of ``n`` documents, of which one sets the bits of ``largest`` terms."""
    width, most = max(8, BITS_PER_TERM * largest), int(repeats.max(initial=0))
    bits = np.zeros((width, n), bool)
    for level, (least, _) in enumerate(repeat_levels(most)):
        chosen = repeats >= least
        bits[bit_places(terms[chosen], level, width), texts[chosen, None]] = True
    known, documents = np.unique(terms, return_counts=True)
    return {
        "most_repeats": most,
        "slices": np.packbits(bits, axis=1).tobytes(),
        "terms": known.tobytes(),
        "documents": documents.astype(np.int64).tobytes(),
    }


def _blocks(doc_ids: pa.Array, texts: list[bytes]) -> Iterator[dict]:
    """Documents with a similar number of terms go into one block, so that its
    signatures are as wide as they need to be."""
    owners, terms, repeats = count_terms(texts)
    lengths = np.bincount(owners, repeats, len(texts)).astype(np.int64)
    levels = np.ceil(np.log2(np.maximum(repeats, 1))).astype(np.int64) + 1
    sizes = np.bincount(owners, levels, len(texts)).astype(np.int64)
    by_size = np.argsort(sizes, kind="stable")
    borders, start = [0], 0
    for at in range(1, len(by_size) + 1):
        is_end = at == len(by_size)
        if not is_end:
            largest = sizes[by_size[at]]
            too_wide = at - start >= 8 and BITS_PER_TERM * largest * (at + 1 - start) > BLOCK_CELLS
            is_end = at - start == BLOCK_DOCUMENTS or too_wide or largest > 2 * sizes[by_size[start]] + 64
        if is_end:
            borders.append(at)
            start = at
    place = np.empty(len(texts), np.int64)
    place[by_size] = np.arange(len(texts))
    order = np.argsort(place[owners], kind="stable")
    places, terms, repeats = place[owners][order], terms[order], repeats[order]
    for start, end in zip(borders, borders[1:], strict=False):
        rows = slice(*np.searchsorted(places, [start, end]))
        chosen = by_size[start:end]
        block = _block(places[rows] - start, terms[rows], repeats[rows], end - start, int(sizes[chosen[-1]]))
        yield {"doc_ids": doc_ids.take(pa.array(chosen)).to_pylist(), "lengths": lengths[chosen].tolist(), **block}


def build_index(documents: DataFrame) -> DataFrame:
    """Signature blocks of all documents, from their whole texts.

    Each row is a block: ids and lengths (in terms) of its documents, their bitmaps, and
    its terms with the number of documents that have them.
    """
    schema = pa.schema(
        [("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("most_repeats", pa.int64())]
        + [(name, pa.binary()) for name in ("slices", "terms", "documents")]
    )

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), INDEXED_DOCUMENTS):
                part = batch.slice(start, INDEXED_DOCUMENTS)
                for block in _blocks(part.column("doc_id"), list(texts_of(part))):
                    yield pa.RecordBatch.from_pylist([block], schema)

    return documents.select("doc_id", "text").mapInArrow(index, INDEX_SCHEMA)


# ----------------------------------------------------------------- search
@dataclass
class Queries:
    """Items to search for at once. ``counts`` says how often each item (row) has each
    of the ``terms`` (column); ``weights`` follow once the index has been asked."""

    item_ids: list
    terms: np.ndarray
    counts: np.ndarray
    n_documents: int = 0
    n_terms: int = 0
    weights: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))

    def length_factor(self, lengths: np.ndarray) -> np.ndarray:
        return 75 + 25 * lengths * self.n_documents // self.n_terms


def frequency_part(repeats, length_factor):
    """What a term's occurrences in one document count, from 0 to 10**6."""
    return 10**9 * repeats // (1000 * repeats + 12 * length_factor)


def _in_batches(items: DataFrame) -> Iterator[Queries]:
    """Items in batches of a bounded size. Repeated rows are left out."""
    ids, rows, known = [], [], np.empty(0, np.uint64)

    def queries() -> Queries:
        counts = np.zeros((len(rows), len(known)))
        for row, (terms, repeats) in enumerate(rows):
            counts[row, np.searchsorted(known, terms)] = repeats
        return Queries(list(ids), known, counts)

    for item in items.select("item_id", "text").where("item_id IS NOT NULL").distinct().toLocalIterator():
        _, terms, repeats = count_terms([(item["text"] or "").encode()])
        if not len(terms):
            continue
        together = np.union1d(known, terms)
        if rows and (len(rows) + 1) * len(together) > ITEM_CELLS:
            yield queries()
            ids, rows, together = [], [], np.unique(terms)
        ids.append(item["item_id"])
        rows.append((terms, repeats))
        known = together
    if rows:
        yield queries()


def _weigh(index: DataFrame, queries: Queries) -> Queries:
    """Ask the index how many documents there are, and how many have each term."""
    terms = index.sparkSession.sparkContext.broadcast(queries.terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = np.zeros(len(terms.value), np.int64)
        for batch in batches:
            for known, having in zip(batch.column("terms"), batch.column("documents"), strict=True):
                known, having = np.frombuffer(known.as_py(), np.uint64), np.frombuffer(having.as_py(), np.int64)
                _, own, there = np.intersect1d(terms.value, known, assume_unique=True, return_indices=True)
                documents[own] += having[there]
        at = np.flatnonzero(documents)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(documents[at])], ["term", "documents"])

    found = index.select("terms", "documents").mapInArrow(count, "term long, documents long")
    having = np.zeros(len(queries.terms), np.int64)
    for row in found.groupBy("term").agg(F.sum("documents").alias("documents")).collect():
        having[row["term"]] = row["documents"]
    lengths = index.select(F.explode("lengths").alias("length")).where("length > 0")
    queries.n_documents, n_terms = lengths.agg(F.count("*"), F.sum("length")).first()
    queries.n_terms = n_terms or 1
    total = 2 * queries.n_documents + 2
    queries.weights = np.array([math.floor(1000 * math.log(total / (2 * int(n) + 1))) * (n > 0) for n in having], np.int64)
    return queries


def upper_bounds(block: dict, queries: Queries) -> np.ndarray:
    """For each item and document of a block, a score that it doesn't exceed."""
    lengths = np.array(block["lengths"], np.int64)
    n, factor = len(lengths), queries.length_factor(lengths)
    slices = np.frombuffer(block["slices"], np.uint8).reshape(-1, -(-n // 8))
    bounds, before = np.zeros((len(queries.item_ids), n)), np.zeros(n, np.int64)
    terms = np.flatnonzero(queries.weights)
    present = np.full((len(terms), slices.shape[1]), 255, np.uint8)
    for level, (_, last) in enumerate(repeat_levels(block["most_repeats"])):
        places = bit_places(queries.terms[terms], level, len(slices))
        for place in places.T:
            present &= slices[place]
        is_left = present.any(1)
        terms, present = terms[is_left], present[is_left]
        upto = frequency_part(last, factor)
        weighted = queries.counts[:, terms] * queries.weights[terms]
        bounds += weighted @ np.unpackbits(present, axis=1, count=n).astype(np.float64) * (upto - before)
        before = upto
    return bounds


def _possible(index: DataFrame, queries, needed: np.ndarray | None, k: int) -> DataFrame:
    """``doc_id``, ``item`` (its number) and ``bound`` of documents that may be results.

    With the score that each item ``needed``, these are all that may reach it. Without,
    they are the ``k`` with the best bounds in each part of the index.
    """

    def rows(items, doc_ids, bounds) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [doc_ids, pa.array(items, pa.int32()), pa.array(bounds, pa.float64())], ["doc_id", "item", "bound"]
        )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = queries.value
        least = np.ones(len(asked.item_ids)) if needed is None else np.maximum(needed, 1)
        best = [np.zeros((len(least), 0)), pa.array([], pa.int64()), np.zeros((len(least), 0), np.int64)]
        for batch in batches:
            for number in range(len(batch)):
                (block,) = batch.drop_columns(["doc_ids"]).slice(number, 1).to_pylist()
                bounds, doc_ids = upper_bounds(block, asked), batch.column("doc_ids")[number].values
                if needed is not None:
                    items, at = np.nonzero(bounds >= least[:, None])
                    yield rows(items, doc_ids.take(pa.array(at)), bounds[items, at])
                    continue
                places = np.broadcast_to(np.arange(len(doc_ids)) + len(best[1]), bounds.shape)
                bounds, places = np.hstack([best[0], bounds]), np.hstack([best[2], places])
                top = np.argsort(-bounds, axis=1, kind="stable")[:, :k]
                bounds, places = np.take_along_axis(bounds, top, 1), np.take_along_axis(places, top, 1)
                known, places = np.unique(places, return_inverse=True)
                doc_ids = pa.concat_arrays([best[1], doc_ids]).take(pa.array(known))
                best = [bounds, doc_ids, places.reshape(bounds.shape)]
        items, at = np.nonzero(best[0] > 0)
        yield rows(items, best[1].take(pa.array(best[2][items, at])), best[0][items, at])

    return index.select("doc_ids", "lengths", "most_repeats", "slices").mapInArrow(
        search, "doc_id long, item int, bound double"
    )


def _scored(documents: DataFrame, possible: DataFrame, queries) -> DataFrame:
    """``item``, ``doc_id`` and exact ``score`` of the given items in the given documents."""
    wanted = saved(possible.groupBy("doc_id").agg(F.collect_set("item").alias("items")), "possible")
    size = wanted.agg(F.sum(40 + 4 * F.size("items"))).first()[0] or 0
    wanted = wanted.withColumnRenamed("doc_id", "wanted_id")
    rows = documents.select("doc_id", "text").join(
        F.broadcast(wanted) if size <= BROADCAST_BYTES else wanted, F.col("doc_id").eqNullSafe(F.col("wanted_id"))
    )

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = queries.value
        for batch in batches:
            texts, wanted = list(texts_of(batch)), batch.column("items")
            owners, terms, repeats = count_terms(texts)
            factor = asked.length_factor(np.bincount(owners, repeats, len(texts)).astype(np.int64))
            column = np.minimum(np.searchsorted(asked.terms, terms), len(asked.terms) - 1)
            is_asked = asked.terms[column] == terms
            owners, column, repeats = owners[is_asked], column[is_asked], repeats[is_asked]
            parts = asked.weights[column] * frequency_part(repeats, factor[owners])
            borders = np.searchsorted(owners, np.arange(len(texts) + 1))
            places, items, scores = [], [], []
            for place, (start, end) in enumerate(zip(borders, borders[1:], strict=False)):
                own = wanted[place].values.to_numpy()
                counts = asked.counts[own[:, None], column[start:end]].astype(np.int64)
                places += [place] * len(own)
                items.append(own)
                scores.append(counts @ parts[start:end])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate(items) if items else [], pa.int32()),
                    batch.column("doc_id").take(pa.array(places, pa.int64())),
                    pa.array(np.concatenate(scores) if scores else [], pa.int64()),
                ],
                ["item", "doc_id", "score"],
            )

    return rows.select("doc_id", "text", "items").mapInArrow(score, "item int, doc_id long, score long").where("score > 0")


def _first(rows: DataFrame, k: int, *order) -> DataFrame:
    """The first ``k`` rows of each item, with their ``rank``."""
    rank = F.row_number().over(Window.partitionBy("item").orderBy(*order))
    return rows.withColumn("rank", rank).where(F.col("rank") <= k)


def search(index: DataFrame, documents: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` documents with the highest scores for each item: ``item_id``, ``rank``
    (from 1), ``doc_id`` and ``score``.

    Terms are lower-cased (A-Z) runs of letters, digits and non-ASCII characters of the
    whole text; repeats in an item count. Only scores above 0 are results; equal ones are
    ordered by ``doc_id``, nulls last. Missing texts have no terms. Each row of
    ``documents`` is a document, also where ids repeat. Items without an id or terms have
    no results, and repeated rows of an item are one; different texts with one
    ``item_id`` are ranked each.
    """
    spark = documents.sparkSession
    item_id = StructField("item_id", items.schema["item_id"].dataType)
    results = spark.createDataFrame([], StructType([item_id])).selectExpr("item_id", "0 rank", "0L doc_id", "0L score")
    best = F.col("score").desc(), F.col("doc_id").asc_nulls_last()
    for queries in _in_batches(items):
        asked = spark.sparkContext.broadcast(_weigh(index, queries))
        likely = _first(_possible(index, asked, None, k), k, F.col("bound").desc(), F.col("doc_id"))
        last = _first(_scored(documents, likely, asked), k, *best).where(F.col("rank") == k)
        needed = np.zeros(len(queries.item_ids))
        for row in last.select("item", "score").collect():
            needed[row["item"]] = row["score"]
        ranked = _first(_scored(documents, _possible(index, asked, needed, k), asked), k, *best)
        ids = spark.createDataFrame(list(enumerate(queries.item_ids)), StructType([StructField("item", LongType()), item_id]))
        results = results.union(ranked.join(F.broadcast(ids), "item").select("item_id", "rank", "doc_id", "score"))
    return results


def rank_documents(documents: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """Index the documents, and ``search`` them for every item."""
    return search(saved(build_index(documents), "signatures"), documents, items, k)
