"""Calendar arithmetic on `timestamp_ntz` values, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime

# Calendar days from shipping to delivery: 23:00 to 01:00 counts as one day.
TRANSIT_DAYS = "datediff(delivered_at, shipped_at)"
TRANSIT_SECONDS = "bigint(delivered_at - shipped_at)"


def timestamp_literal(timestamp: datetime) -> str:
    return f"timestamp_ntz'{timestamp.isoformat(sep=' ')}'"


def hour_start(timestamp: str) -> str:
    return f"cast(date({timestamp}) as timestamp_ntz) + make_dt_interval(0, hour({timestamp}))"


def month_start(timestamp: str) -> str:
    return f"trunc(date({timestamp}), 'month')"


def quarter_label(timestamp: str) -> str:
    """Format a timestamp as its year and quarter, e.g. `2024-Q3`."""
    return f"concat(year({timestamp}), '-Q', quarter({timestamp}))"


def weekday_name(weekday: str) -> str:
    """Return the English name for a weekday number (Monday = 0)."""
    names = (
        "'Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday'"
    )
    return f"elt({weekday} + 1, {names})"
