"""Listing-time arithmetic that never depends on the session time zone.

Epoch values are turned into calendar values with integer arithmetic on a
zone-less timestamp, so a cluster's ``spark.sql.session.timeZone`` cannot
shift a listing across a daylight-saving gap or a midnight.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
SECONDS_PER_DAY = 86_400


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms_to_seconds(ms: str | Column) -> Column:
    """Whole seconds of an epoch-millisecond value; the millisecond part is cut off.

    ``v - pmod(v, 1000)`` is an exact multiple of 1000, so the division is exact
    for any epoch within a few hundred thousand years.
    """
    v = _col(ms)
    return ((v - F.pmod(v, F.lit(1000))) / F.lit(1000)).cast("bigint")


def seconds_to_ntz(seconds: str | Column) -> Column:
    """UTC wall-clock time ``seconds`` after the epoch, as a timestamp without zone."""
    s = _col(seconds)
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), s
    )


def seconds_to_date(seconds: str | Column) -> Column:
    """UTC calendar date of an epoch-second value."""
    s = _col(seconds)
    days = ((s - F.pmod(s, F.lit(SECONDS_PER_DAY))) / F.lit(SECONDS_PER_DAY)).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)


def epoch_ms_to_date(ms: str | Column) -> Column:
    """UTC calendar date of an epoch-millisecond value."""
    v = _col(ms)
    days = ((v - F.pmod(v, F.lit(MS_PER_DAY))) / F.lit(MS_PER_DAY)).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)


def seconds_time_of_day(seconds: str | Column) -> Column:
    """Time of day of an epoch-second value as 'HH:mm:ss'."""
    s = _col(seconds)
    sod = F.pmod(s, F.lit(SECONDS_PER_DAY))
    return F.when(s.isNotNull(), F.format_string(
        "%02d:%02d:%02d",
        (sod / 3600).cast("int"),
        F.pmod((sod / 60).cast("int"), F.lit(60)),
        F.pmod(sod, F.lit(60)).cast("int"),
    ))


def year_month(date: str | Column) -> Column:
    """Calendar month label 'yyyy-MM' of a date."""
    d = _col(date)
    return F.when(d.isNotNull(), F.format_string("%04d-%02d", F.year(d), F.month(d)))


def listing_columns(listed_ms: str | Column = "listed_time") -> dict[str, Column]:
    """The date-dimension attributes of an epoch-millisecond listing time.

    All are null when the listing time is null.
    """
    s = epoch_ms_to_seconds(listed_ms)
    date = seconds_to_date(s)
    return {
        "listed_time": seconds_to_ntz(s),
        "Time": seconds_time_of_day(s),
        "Date": date,
        "Month": F.month(date),
        "Quarter": F.quarter(date),
        "Year": F.year(date),
    }


def epoch_millis(ts: str | Column) -> Column:
    """Epoch milliseconds of an instant timestamp."""
    return F.unix_millis(_col(ts))
