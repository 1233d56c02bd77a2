"""Reference SQL (DuckDB dialect) that states what the jobs compute.

The SQL reads the landed tables registered as views under their own names.
``with_hourly`` prefixes a statement over ``h`` (the validated hourly table)
with the common table expressions that derive ``h`` from the payloads.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

HOURLY_CTES = (_HERE / "hourly_table_ctes.sql").read_text()

HOURLY_TABLE_SQL = f"WITH {HOURLY_CTES}\nSELECT * FROM h"


def with_hourly(statement: str, extra_ctes: str = "") -> str:
    """``statement`` over ``h``; ``extra_ctes`` may add more named steps."""
    more = f",\n{extra_ctes}" if extra_ctes else ""
    return f"WITH {HOURLY_CTES}{more}\n{statement}"


def with_all_steps(statement: str) -> str:
    """``statement`` over every named step: the hourly table, flags, local
    calendar, daily summary, window candidates and rankings, and tasks."""
    from wattshift.operators import features, flags, impact, profiles, recommend

    steps = ",\n".join(
        [
            HOURLY_CTES,
            flags.FLAGGED_CTES,
            profiles.DASHBOARD_CTE,
            recommend.WINDOW_CTES,
            impact.PAIRED_CTES,
            features.FEATURE_CTES,
        ]
    )
    body = statement.strip()
    if body[:4].upper() == "WITH":
        return f"WITH {steps},\n{body[4:]}"
    return f"WITH {steps}\n{body}"
