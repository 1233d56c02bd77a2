"""Statistics as aggregate expressions."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattshift.functions.columns import col


def pearson(x, y) -> Column:
    """Pearson r that is NULL (never an error or NaN) for constant input or n < 2."""
    x, y = col(x), col(y)
    sx = F.stddev_samp(x)
    sy = F.stddev_samp(y)
    denom = sx * sy
    r = F.try_divide(F.covar_samp(x, y), denom)
    return F.when(denom > 0, r)


def regression_metrics(actual="actual", predicted="predicted") -> list[Column]:
    """RMSE, MAE and R² = 1 - SSE/SST (SST about the scored rows' own mean).

    Computed in one pass, with SST = n × population variance of the actual
    values. R² is NULL when SST is 0.
    """
    a, p = col(actual), col(predicted)
    n = F.count(a)
    sse = F.sum(F.pow(a - p, 2))
    sst_var = F.var_pop(a) * n
    return [
        F.sqrt(sse / n).alias("rmse"),
        F.avg(F.abs(a - p)).alias("mae"),
        F.when(sst_var > 0, 1 - sse / sst_var).alias("r2"),
    ]


# Values that one task may sort to find a median, and how far from it, as a share of the
# rows, a range around it begins. Sketches are exact to 1 / 10,000 of the rows.
MOST_SORTED = 50_000
MARGIN = 0.001
SKETCH_ACCURACY = 10_000


@dataclass
class _Place:
    """Where the value with a certain rank lies: between two values, or found."""

    column: str
    rank: int  # from 0, among the rows between the two values
    rows: int
    low: float = -math.inf
    high: float = math.inf
    value: float | None = None

    def between(self) -> Column:
        """The column's value where it lies strictly between the two."""
        value = F.col(self.column).cast("double")
        above = F.lit(True) if self.low == -math.inf else value > self.low
        return F.when(above & (F.lit(True) if self.high == math.inf else value < self.high), value)

    def narrow(self, low: float, high: float, counts: list[int]) -> None:
        """Go on in the part that holds the rank. ``counts`` has the rows below ``low``,
        at it, between both, and at ``high``."""
        below, at_low, between, at_high = counts
        if self.rank < below:
            self.high, self.rows = low, below
        elif self.rank < below + at_low:
            self.value = low
        elif self.rank < below + at_low + between:
            self.rank -= below + at_low
            self.low, self.high, self.rows = low, high, between
        elif self.rank < below + at_low + between + at_high:
            self.value = high
        else:
            before = below + at_low + between + at_high
            self.rank, self.low, self.rows = self.rank - before, high, self.rows - before


def exact_medians(rows: DataFrame, columns: list[str]) -> dict[str, float | None]:
    """The exact median of each column, halfway between the middle two of an even number.

    A sketch proposes a small range around the middle, and counting the rows below, at
    the ends and inside tells where the median is. This repeats until few rows are left,
    which are sorted. No task ever holds a whole column, and only counts reach the driver.
    Nulls are passed over; a column without values has no median.
    """
    n = rows.agg(*[F.count(c).alias(c) for c in columns]).first()
    middle = {c: sorted({(n[c] - 1) // 2, n[c] // 2}) if n[c] else [] for c in columns}
    places = [_Place(c, rank, n[c]) for c in columns for rank in middle[c]]
    while wide := [p for p in places if p.value is None and p.rows > MOST_SORTED]:
        shares = [[max(0.0, p.rank / p.rows - MARGIN), min(1.0, (p.rank + 1) / p.rows + MARGIN)] for p in wide]
        ends = rows.agg(*[F.percentile_approx(p.between(), s, SKETCH_ACCURACY) for p, s in zip(wide, shares, strict=True)]).first()
        counts = []
        for p, (low, high) in zip(wide, ends, strict=True):
            value = p.between()
            inside = (value > low) & (value < high)
            at_high = (value == high) & F.lit(high > low)
            counts.append(F.array(*[F.count_if(c) for c in (value < low, value == low, inside, at_high)]))
        for p, (low, high), found in zip(wide, ends, rows.agg(*counts).first(), strict=True):
            p.narrow(low, high, found)
    if left := [p for p in places if p.value is None]:
        chosen = rows.agg(*[F.get(F.sort_array(F.collect_list(p.between())), F.lit(p.rank)) for p in left]).first()
        for p, value in zip(left, chosen, strict=True):
            p.value = value
    found = {c: [p.value for p in places if p.column == c] for c in columns}
    return {c: sum(values) / len(values) if values else None for c, values in found.items()}
