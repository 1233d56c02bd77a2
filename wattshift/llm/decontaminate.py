"""Find passages of benchmark items in a corpus with a positional inverted index.

Items are cut into windows of consecutive words. Of each window, only the two
terms that are rarest in the corpus are looked up: their postings (document,
position and the few words around it) are the whole index that is stored, so
frequent words never are. Moved by the term's place in the window, both lists name
the places where the window may start. Equal starts are compared with the words
kept in the posting, so texts stay where they are; starts a few words apart mark a
passage that was reworded.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattshift.llm.matches import plain_words
from wattshift.llm.scratch import BROADCAST_BYTES, broadcast_if_small, saved

TERM_BYTES = 200
WINDOW_BYTES = 1000

PLACES = "array<struct<start: int, size: int, item_ids: array<string>>>"


def item_windows(items: DataFrame, length: int) -> DataFrame:
    """``window`` (a number), ``phrase``, ``size`` (words) and ``item_ids`` of each
    distinct window.

    A window is ``length`` words in a row; an item with fewer is one window, and
    one without words has none.
    """
    words, n = F.col("words"), F.size("words")
    starts = F.sequence(F.lit(1), F.greatest(n - length + 1, F.lit(1)))
    windows = F.transform(starts, lambda at: F.slice(words, at, length))
    return (
        items.select(F.col("item_id").cast("string").alias("item_id"), plain_words(F.col("text")).alias("words"))
        .where(n > 0)
        .select("item_id", F.explode(windows).alias("window"))
        .groupBy(F.array_join("window", " ").alias("phrase"))
        .agg(F.first(F.size("window")).alias("size"), F.collect_set("item_id").alias("item_ids"))
        .select(F.monotonically_increasing_id().alias("window"), "phrase", "size", "item_ids")
    )


def _postings(documents: DataFrame, terms: DataFrame) -> DataFrame:
    """``doc_id``, its ``words``, and ``position`` wherever a document has one of the
    saved ``terms``, with their other columns.

    Terms are sent to the texts, in several passes where they are too many for one.
    Nothing may shuffle the result before ``words`` is dropped or cut.
    """
    words = documents.select("doc_id", plain_words(F.col("text")).alias("words"))
    # Not the plain form: Spark would split every text twice, first to leave out those without words.
    words = words.select("doc_id", "words", F.posexplode_outer("words").alias("position", "term"))
    passes = terms.count() * TERM_BYTES // BROADCAST_BYTES + 1
    parts = [terms.where(F.pmod(F.hash("term"), F.lit(passes)) == i) for i in range(passes)] if passes > 1 else [terms]
    return reduce(DataFrame.unionByName, [words.join(F.broadcast(part), "term") for part in parts])


def _rarest_terms(windows: DataFrame, documents: DataFrame) -> DataFrame:
    """Windows with the two rarest of their terms that documents have, and their places.

    A window with a term that no document has occurs nowhere as it is, but may have
    been reworded. It is left out if fewer than two of its terms are left.
    """
    places = windows.select("window", "phrase", "size", F.posexplode(F.split("phrase", " ")).alias("place", "term"))
    terms = saved(places.select("term").distinct(), "terms")
    counts = saved(_postings(documents, terms).groupBy("term").agg(F.count("*").alias("n")), "counts")
    by_rarity = F.array_sort(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "term", "place")))
    ranked = places.join(counts, "term", "left").groupBy("window", "phrase", "size").agg(by_rarity.alias("terms"))
    present = F.filter("terms", lambda t: t["n"] > 0)
    first = F.get(present, F.lit(0))
    others = F.filter(present, lambda t: t["term"] != first["term"])
    return (
        ranked.where((F.size(others) > 0) | (F.size(present) == F.size("terms")))
        .withColumns({"first": first, "second": F.coalesce(F.get(others, F.lit(0)), first)})
        .select(
            "window",
            "phrase",
            "size",
            F.col("first.term").alias("term"),
            F.col("first.place").alias("place"),
            F.col("second.term").alias("other_term"),
            F.col("second.place").alias("other_place"),
        )
    )


def _index(documents: DataFrame, rare: DataFrame, length: int) -> DataFrame:
    """Postings of the rarest terms: ``term``, ``doc_id``, ``position`` and, for terms
    that are the rarest of a window, the ``length - 1`` words on either side in ``around``."""
    firsts = rare.select("term", F.lit(True).alias("is_first"))
    terms = firsts.union(rare.select("other_term", F.lit(False))).groupBy("term").agg(F.max("is_first").alias("is_first"))
    before = F.least("position", F.lit(length - 1))
    around = F.slice("words", F.col("position") - before + 1, before + length)
    postings = _postings(documents, saved(terms, "rare-terms"))
    return saved(postings.select("term", "doc_id", "position", F.when(F.col("is_first"), around).alias("around")), "postings")


def _candidates(windows: DataFrame, documents: DataFrame, length: int, slop: int) -> DataFrame:
    """``doc_id``, ``window``, ``start`` and ``stands`` where both rarest terms of a
    window stand at their places, or up to ``slop`` words away from them.

    ``stands`` tells whether all words of the window do. Positions are matched by
    stretches of the text, so a word repeated many times is not paired with itself.
    """
    rare = saved(_rarest_terms(windows, documents), "rare")
    index = _index(documents, rare, length)
    start = F.col("position") - F.col("place")
    at = F.greatest(F.least("position", F.lit(length - 1)) - F.col("place"), F.lit(0)) + 1
    stands = (start >= 0) & (F.array_join(F.slice("around", at, F.col("size")), " ") == F.col("phrase"))
    stretch = 2 * slop + 1
    expected = start + F.col("other_place")
    stretches = F.sequence(F.floor((expected - slop) / stretch), F.floor((expected + slop) / stretch))
    first = index.join(broadcast_if_small(rare, WINDOW_BYTES), "term").select(
        "doc_id",
        "window",
        "other_term",
        start.alias("start"),
        expected.alias("expected"),
        stands.alias("stands"),
        F.explode(stretches).alias("stretch"),
    )
    second = index.select(
        "doc_id",
        F.col("term").alias("other_term"),
        F.col("position").alias("other_position"),
        F.floor(F.col("position") / stretch).alias("stretch"),
    )
    return (
        first.join(second, ["doc_id", "other_term", "stretch"])
        .where(F.abs(F.col("other_position") - F.col("expected")) <= slop)
        .groupBy("doc_id", "window", "start")
        .agg(F.max("stands").alias("stands"))
    )


def find_passages(documents: DataFrame, items: DataFrame, length: int = 10, slop: int = 3) -> DataFrame:
    """Benchmark passages in every document's whole text.

    Returns ``doc_id``, ``n_words`` and two arrays: ``exact``, with ``start``,
    ``size`` and ``item_ids`` of each occurrence of a window, and ``near``, the same
    for places where only the window's rarest terms are found together. Missing
    texts have no words. ``items`` has ``item_id`` and ``text``; rows may repeat.
    Documents that share a ``doc_id`` share their places; one without it has none.
    """
    windows = saved(item_windows(items, length), "windows")
    place = F.struct("start", "size", "item_ids")
    details = broadcast_if_small(windows.select("window", "size", "item_ids"), WINDOW_BYTES)
    places = (
        _candidates(windows, documents, length, slop)
        .join(details, "window")
        .groupBy("doc_id")
        .agg(
            F.collect_list(F.when(F.col("stands"), place)).alias("exact"),
            F.collect_list(F.when(~F.col("stands"), place)).alias("near"),
        )
    )
    counted = documents.select("doc_id", F.size(plain_words(F.col("text"))).cast("long").alias("n_words"))
    none = F.array().cast(PLACES)
    return counted.join(places, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("exact", none).alias("exact"), F.coalesce("near", none).alias("near")
    )


def words_inside(places: Column) -> Column:
    """How many words lie in any of the places."""
    runs = F.transform(places, lambda p: F.sequence(p["start"], p["start"] + p["size"] - 1))
    return F.size(F.array_distinct(F.flatten(runs))).cast("long")


def items_of(places: Column) -> Column:
    """Sorted ids of the items that the places belong to."""
    return F.array_sort(F.array_distinct(F.flatten(F.transform(places, lambda p: p["item_ids"]))))
