"""Epoch, UTC date and interval helpers, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = 3600
DAY = 24 * HOUR

# The first second of year 1 and the last of year 9999.
MIN_EPOCH_SECONDS = -62_135_596_800
MAX_EPOCH_SECONDS = 253_402_300_799

_UNITS_PER_SECOND = {"s": 1, "ms": 1000}


def epoch_to_timestamp(
    epoch_col: str, unit: str = "s", keep_fraction: bool = False
) -> Column:
    """Convert an epoch value to a timestamp, truncating toward zero to whole seconds by default.

    Returns null for values outside the years 1 to 9999. The unit is never inferred.
    """
    seconds = f"{epoch_col} / {_UNITS_PER_SECOND[unit]}"
    micros = (
        f"bigint(rint({seconds} * 1000000))"
        if keep_fraction
        else f"bigint({seconds}) * 1000000"
    )
    in_range = (
        f"{seconds} > {MIN_EPOCH_SECONDS - 1} AND {seconds} < {MAX_EPOCH_SECONDS + 1}"
    )
    return F.expr(f"CASE WHEN {in_range} THEN timestamp_micros({micros}) END")


def clock(now: int | None = None) -> Column:
    """Return epoch second `now` as a timestamp, defaulting to the current time (re-evaluated per micro-batch)."""
    return F.current_timestamp() if now is None else F.timestamp_seconds(F.lit(now))


def ceil_epoch_second(timestamp_col: str) -> Column:
    """Round a timestamp up to a whole epoch second."""
    return F.expr(
        f"unix_seconds({timestamp_col}) + int(pmod(unix_micros({timestamp_col}), 1000000) > 0)"
    )


def epoch_day(timestamp: Column | str) -> Column:
    """Return the number of whole UTC days since the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / DAY)


def second_of_day(timestamp: Column | str) -> Column:
    return F.pmod(F.unix_seconds(timestamp), F.lit(DAY))


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(epoch_day(timestamp))


def utc_hour(timestamp: Column | str) -> Column:
    return F.floor(second_of_day(timestamp) / HOUR).cast("int")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_seconds(end) - F.unix_seconds(start)


def strictly_between(timestamp: Column, start: Column, end: Column) -> Column:
    """Check whether a timestamp is between two exclusive bounds. A null bound never matches."""
    return (start < timestamp) & (timestamp < end)
