"""Column expressions for words and for places of regular expressions in a text."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SUMMED_AT_ONCE = 256


def plain_words(text: Column) -> Column:
    """Lower-cased (A-Z) runs of letters, digits and non-ASCII characters."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, BETWEEN_WORDS), "")


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once, however often it is used.

    Spark computes an expression anew for each element of an array function that
    refers to it, but not the argument of such a function.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _sums(numbers: Column) -> Column:
    none = F.array().cast("array<int>")
    return F.aggregate(numbers, none, lambda done, n: F.array_append(done, F.coalesce(F.get(done, F.size(done) - 1), F.lit(0)) + n))


def running_sums(numbers: Column) -> Column:
    """The sum of an array's numbers up to each of them.

    Appending copies an array, so sums are taken in blocks first, and the blocks
    are moved by the sums of those before them.
    """

    def in_blocks(numbers: Column) -> Column:
        last = F.floor((F.size(numbers) - 1) / SUMMED_AT_ONCE).cast("int")
        numbered = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
        return F.transform(numbered, lambda i: _sums(F.slice(numbers, i * SUMMED_AT_ONCE + 1, SUMMED_AT_ONCE)))

    def joined(blocks: Column) -> Column:
        totals = _sums(F.transform(blocks, lambda block: F.get(block, F.size(block) - 1)))
        return bound(
            totals,
            lambda before: F.flatten(
                F.transform(blocks, lambda block, i: F.transform(block, lambda n: n + F.coalesce(F.get(before, i - 1), F.lit(0))))
            ),
        )

    return bound(bound(numbers, in_blocks), joined)


def match_places(text: Column, found: Column, pattern: str) -> Column:
    """First character (from 0) of each match in ``found``, as an array.

    Spark tells what matches, but not where; the text between matches does.
    """
    steps = bound(
        F.split(text, pattern, -1),
        lambda between: F.transform(found, lambda match, i: F.length(F.get(between, i)) + F.length(match)),
    )
    places = bound(running_sums(steps), lambda ends: F.transform(found, lambda match, i: F.get(ends, i) - F.length(match)))
    return F.when(F.size(found) > 0, places).otherwise(F.array().cast("array<int>"))
