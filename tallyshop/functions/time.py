"""Calendar parts of instants, computed the same way whatever the session time zone.

Every expression is built from Spark's own functions on epoch microseconds, so
it stays inside whole-stage code generation and does not depend on
``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_MINUTE = 60_000_000


def _floor_div(col: Column, n: int) -> Column:
    # Exact floor division for longs: subtract the remainder first.
    return ((col - F.pmod(col, F.lit(n))) / F.lit(n)).cast("long")


def wall_clock_micros(ts: Column, tz: str = "UTC") -> Column:
    """Epoch microseconds of the wall-clock reading of instant ``ts`` in ``tz``.

    Reading the result as if it were UTC gives the local date and time, with
    daylight saving applied: both instants of a repeated autumn hour map into
    that hour, and a skipped spring hour never appears.
    """
    if tz.upper() in ("UTC", "Z", "GMT", "ETC/UTC"):
        return F.unix_micros(ts)
    return F.unix_micros(F.from_utc_timestamp(ts, tz))


def calendar_parts(ts: Column, tz: str = "UTC") -> dict[str, Column]:
    """Year, month (1-12), day (1-31), hour (0-23) and minutes (0-59) of ``ts`` in ``tz``."""
    us = wall_clock_micros(ts, tz)
    date = F.date_from_unix_date(_floor_div(us, MICROS_PER_DAY).cast("int"))
    us_of_day = F.pmod(us, F.lit(MICROS_PER_DAY))
    return {
        "year": F.year(date).cast("int"),
        "month": F.month(date).cast("int"),
        "day": F.dayofmonth(date).cast("int"),
        "hour": _floor_div(us_of_day, MICROS_PER_HOUR).cast("int"),
        "minutes": F.pmod(_floor_div(us_of_day, MICROS_PER_MINUTE), F.lit(60)).cast("int"),
    }


# Largest epoch-millisecond magnitude whose microseconds still fit a long.
MAX_EPOCH_MILLIS = (2**63 - 1) // 1000


def epoch_millis_to_timestamp(ms: Column) -> Column:
    """Timestamp of epoch milliseconds; null where Spark's timestamp range ends.

    ``timestamp_millis`` raises on larger values, and one such message must not
    stop a stream.
    """
    return F.when(ms.between(-MAX_EPOCH_MILLIS, MAX_EPOCH_MILLIS), F.timestamp_millis(ms))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of instant ``ts``."""
    return F.date_from_unix_date(_floor_div(F.unix_micros(ts), MICROS_PER_DAY).cast("int"))


def with_time_parts(df, ts_col: str, tz: str = "UTC", parts=("year", "month", "day", "hour", "minutes")):
    """Add the calendar parts of ``ts_col`` (a timestamp) in ``tz`` as INT columns."""
    cols = calendar_parts(F.col(ts_col), tz)
    return df.withColumns({p: cols[p] for p in parts})


def stored_minus_utc_minutes(year, month, day, hour, minutes, ts: Column) -> Column:
    """Stored calendar parts read as a UTC wall clock, minus ``ts`` truncated to the minute.

    Null when the stored parts are not a valid date and time.
    """
    date = F.try_to_date(
        F.format_string("%04d-%02d-%02d", year, month, day), "yyyy-MM-dd"
    )
    valid = (
        date.isNotNull()
        & hour.between(0, 23)
        & minutes.between(0, 59)
        & (year >= 1)
        & (year <= 9999)
    )
    stored_minute = F.unix_date(date).cast("long") * 1440 + hour.cast("long") * 60 + minutes.cast("long")
    ts_minute = _floor_div(F.unix_micros(ts), MICROS_PER_MINUTE)
    return F.when(valid, (stored_minute - ts_minute).try_cast("int"))
