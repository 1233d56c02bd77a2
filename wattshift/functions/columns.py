"""Column expressions shared by the operators (all JVM-side built-ins)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Energy per use by device, in kWh: the presets a household picks from.
DEVICE_KWH = {
    "Washing machine": 1.0,
    "Dishwasher": 1.2,
    "Tumble dryer": 2.5,
    "EV charging": 20.0,
    "Custom": 2.0,
}
# Energy for a device outside the presets, or none given.
DEFAULT_DEVICE_KWH = 2.0

# Production-type keywords that count as renewable (case-sensitive substrings).
RENEWABLE_KEYWORDS = ("Solar", "Wind", "Hydro", "Biomass")

# Decimal places used when comparing computed means and scores before ranking.
RANK_DECIMALS = 9


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """Missing is NULL in this library; a NaN reading becomes NULL at the source."""
    c = col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def instant_to_utc_wallclock(c) -> Column:
    """An instant (``timestamp``) as UTC wall-clock (``timestamp_ntz``).

    Relies on the session time zone being UTC (see ``wattshift.session``).
    """
    return col(c).cast("timestamp_ntz")


def parse_instant(text) -> Column:
    """ISO-8601 text with ``Z``, ``+00:00`` or any offset, as UTC wall-clock.

    Parsed as an instant first so that the offset is honoured; unparsable text
    gives NULL.
    """
    return col(text).try_cast("timestamp").cast("timestamp_ntz")


def to_local(utc_wallclock, time_zone) -> Column:
    """UTC wall-clock to the wall-clock of an IANA zone, with summer time."""
    return F.convert_timezone(F.lit("UTC"), col(time_zone), col(utc_wallclock))


def weekday_name(c) -> Column:
    """Full English weekday name, e.g. 'Monday'."""
    return F.date_format(col(c), "EEEE")


def hour_index(c) -> Column:
    """Whole hours since the epoch of a UTC wall-clock hour, for range frames."""
    return F.floor(F.unix_micros(col(c).cast("timestamp")) / F.lit(3_600_000_000)).cast("long")


def window_label(start, end) -> Column:
    """'HH:00–HH:00' with an en dash."""
    return F.format_string("%02d:00–%02d:00", col(start), col(end))


def rounded(c, decimals: int = RANK_DECIMALS) -> Column:
    """A value rounded for comparison, so that float noise never decides a rank."""
    return F.round(col(c), decimals)


def device_default_kwh(device) -> Column:
    """Preset energy for a device name, matched after trimming and ignoring case."""
    key = F.lower(F.trim(col(device)))
    expr = None
    for name, kwh in DEVICE_KWH.items():
        cond = key == F.lit(name.lower())
        expr = F.when(cond, F.lit(kwh)) if expr is None else expr.when(cond, F.lit(kwh))
    return expr.otherwise(F.lit(DEFAULT_DEVICE_KWH))


def is_renewable(production_type, keywords=RENEWABLE_KEYWORDS) -> Column:
    c = col(production_type)
    cond = F.lit(False)
    for k in keywords:
        cond = cond | c.contains(k)
    return cond


def flag(cond: Column) -> Column:
    """A 0/1 integer flag from a predicate."""
    return cond.cast("int")
