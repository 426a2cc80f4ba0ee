"""Date and timestamp helpers that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
_FIRST_MS = -62_135_596_800_000
_LAST_MS = 253_402_300_799_999


def to_utc_date(epoch_ms: Column) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return F.date_from_unix_date(F.floor(epoch_ms / DAY_MS).try_cast("int"))


def epoch_ms_to_timestamp(epoch_ms: str) -> Column:
    """Convert the named epoch-millisecond column to a timestamp, clamped to years 1 to 9999."""
    return F.expr(
        f"timestamp_millis(least(greatest({epoch_ms}, {_FIRST_MS}), {_LAST_MS}))"
    )


def parse_iso_date(text: Column) -> Column:
    """Parse a strict YYYY-MM-DD date (year 0001 or later), returning null for any other input."""
    return F.when(text.rlike(r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"), text.try_cast("date"))


def lookback_cutoff(minutes: int, now_ms: int | None = None) -> Column:
    """Return the time `minutes` before `now_ms` (default: now), in epoch milliseconds."""
    now = (
        F.unix_millis(F.current_timestamp())
        if now_ms is None
        else F.lit(now_ms).cast("long")
    )
    return now - minutes * MINUTE_MS
