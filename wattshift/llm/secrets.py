"""Find credentials in texts by their form and by the entropy of their characters.

Three forms are known: an assignment to a telling name, a cloud access key, and a
long hexadecimal number. Other long strings are judged by the Shannon entropy of
a window that slides over them: moving it by one character changes the counts of
two characters only, so the sum behind the entropy is corrected, not computed
anew. Strings that are long for a harmless reason are on an allow-list.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattshift.llm.matches import bound, match_places


class Form(NamedTuple):
    kind: str
    pattern: str
    min_length: int
    group: int  # the part of the match that must have this length


FORMS = (
    Form(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
        2,
    ),
    Form("access", r"AKIA[A-Z0-9]+", 20, 0),
    Form("hex", r"[0-9a-f]+", 24, 0),
)

WINDOW = 20
CANDIDATE = r"(?<![A-Za-z0-9+/=_-])[A-Za-z0-9+/=_-]{20,}"
# Least bits for each character of some window, by the characters a string has.
MIN_BITS = {r"^[0-9a-fA-F]+$": 3.0, r"^[A-Za-z0-9+/=_-]+$": 3.8}
ALLOWED = (
    r"^[A-Z]?[a-z]+([-_/=+][A-Z]?[a-z]+)*$",  # words and compounds
    r"^[A-Z]+([-_/=+][A-Z]+)*$",
    r"^[0-9+/=_-]+$",  # numbers, dates and rulers
    r"(?i)example|abcdefghij|0123456789",
)

SPAN = "array<struct<start: int, rank: int, end: int, kind: string>>"


def _found(text: Column, form: Form) -> tuple[Column, str]:
    """Matches of a form, and the pattern that finds them. Runs too short to count are
    left out by the pattern where that can't move a later match."""
    pattern = form.pattern
    if not form.group:
        pattern = f"{pattern[:-1]}{{{form.min_length - len(pattern.partition('[')[0])},}}"
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), pattern


def _spans(found: Column, starts: Column, kind: str, rank: int) -> Column:
    def spans(starts: Column) -> Column:
        return F.transform(
            found,
            lambda match, i: F.struct(
                F.get(starts, i).alias("start"),
                F.lit(rank).alias("rank"),
                (F.get(starts, i) + F.length(match)).alias("end"),
                F.lit(kind).alias("kind"),
            ),
        )

    return bound(starts, spans).cast(SPAN)


def _long_enough(found: Column, spans: Column, form: Form) -> Column:
    return F.filter(
        spans, lambda span, i: F.length(F.regexp_extract(F.get(found, i), form.pattern, form.group)) >= form.min_length
    )


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")


def _term(count: Column) -> Column:
    return count * F.log2(F.greatest(count, F.lit(1)))


def _count(characters: Column, one: Column) -> Column:
    return F.size(F.filter(characters, lambda c: c == one))


def most_bits(value: Column) -> Column:
    """The highest entropy, in bits a character, of any ``WINDOW`` characters in a row."""
    return bound(F.split(value, ""), _most_bits)


def _most_bits(characters: Column) -> Column:
    first = F.slice(characters, 1, WINDOW)
    total = F.aggregate(F.array_distinct(first), F.lit(0.0), lambda done, c: done + _term(_count(first, c)))

    def slide(done: Column, at: Column) -> Column:
        rest = F.slice(characters, at + 1, WINDOW - 1)
        leaves, enters = _count(rest, F.get(characters, at - 1)), _count(rest, F.get(characters, at + WINDOW - 1))
        moved = done["total"] + _term(leaves) - _term(leaves + 1) + _term(enters + 1) - _term(enters)
        return F.struct(moved.alias("total"), F.least(done["least"], moved).alias("least"))

    moves = F.size(characters) - WINDOW
    steps = F.when(moves > 0, F.sequence(F.lit(1), moves)).otherwise(F.array().cast("array<int>"))
    least = F.aggregate(steps, F.struct(total.alias("total"), total.alias("least")), slide, lambda done: done["least"])
    return F.log2(F.lit(WINDOW)) - least / WINDOW


def _is_random(value: Column) -> Column:
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | value.rlike(pattern)
    enough = F.lit(None).cast("double")
    for pattern, bits in reversed(MIN_BITS.items()):
        enough = F.when(value.rlike(pattern), F.lit(bits)).otherwise(enough)
    return F.when(allowed, F.lit(False)).otherwise(most_bits(value) >= enough)


def find_secrets(documents: DataFrame) -> DataFrame:
    """``doc_id`` with ``base_spans``, the known forms, and ``spans``, which adds
    random-looking strings (kind ``entropy``) that touch none of them.

    A span has ``start``, ``end`` (characters from 0, end exclusive), ``kind`` and
    ``rank``, the order of kinds; both arrays are sorted by start, then rank. Kinds
    may overlap. A missing text is empty.
    """
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    patterns = {}
    for form in FORMS:
        found, patterns[form.kind] = _found(F.col("text"), form)
        rows = rows.withColumn(form.kind, found)
    rows = rows.withColumn("other", F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)))

    base = []
    for rank, form in enumerate(FORMS):
        spans = _spans(F.col(form.kind), match_places(F.col("text"), F.col(form.kind), patterns[form.kind]), form.kind, rank)
        base.append(_long_enough(F.col(form.kind), spans, form) if form.group else spans)
    others = _spans(F.col("other"), match_places(F.col("text"), F.col("other"), CANDIDATE), "entropy", len(FORMS))
    rows = rows.select(
        "doc_id",
        F.array_sort(F.concat(*base)).alias("base_spans"),
        F.when(F.size("other") > 0, F.filter(others, lambda span, i: _is_random(F.get("other", i))))
        .otherwise(F.array().cast(SPAN))
        .alias("others"),
    )
    free = F.filter(
        "others",
        lambda span: ~F.exists("base_spans", lambda b: (b["start"] < span["end"]) & (span["start"] < b["end"])),
    )
    return rows.select("doc_id", "base_spans", F.array_sort(F.concat("base_spans", free)).alias("spans"))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def mask_spans(text: Column, spans: Column, mask: str = "[SECRET]") -> Column:
    """A text with each sorted span, or run of overlapping ones, replaced by a mask."""
    start = F.struct(F.lit(0).alias("end"), F.array().cast("array<string>").alias("parts"))

    def cut(done: Column, span: Column) -> Column:
        between = F.substring(text, done["end"] + 1, span["start"] - done["end"])
        parts = F.when(span["start"] < done["end"], done["parts"]).otherwise(
            F.concat(done["parts"], F.array(between, F.lit(mask)))
        )
        return F.struct(F.greatest(done["end"], span["end"]).alias("end"), parts.alias("parts"))

    def join(done: Column) -> Column:
        return F.concat(F.array_join(done["parts"], ""), F.substring(text, done["end"] + 1, F.length(text)))

    return F.when(F.size(spans) > 0, F.aggregate(spans, start, cut, join)).otherwise(text)
