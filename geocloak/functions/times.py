"""Date and time functions that use UTC regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOUR_MICROS = 3_600_000_000
_DAY_MICROS = 24 * _HOUR_MICROS


def utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of the timestamp."""
    return F.expr(
        f"date_from_unix_date(int(({_floor_micros_sql(timestamp_col, _DAY_MICROS)}) div {_DAY_MICROS}))"
    )


def utc_hour_start(timestamp_col: str) -> Column:
    """Truncate the timestamp to the start of its UTC hour."""
    return F.expr(f"timestamp_micros({_floor_micros_sql(timestamp_col, _HOUR_MICROS)})")


def _floor_micros_sql(timestamp_col: str, interval_micros: int) -> str:
    return f"unix_micros({timestamp_col}) - pmod(unix_micros({timestamp_col}), {interval_micros})"
