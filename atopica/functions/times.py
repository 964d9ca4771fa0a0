"""Timestamp expressions for the feeds' local-time formats and issue schedules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from atopica.functions.numbers import col_of

# Offset of the feeds' local clock from UTC, in hours.
LOCAL_OFFSET_HOURS = 9


def to_local(ts) -> Column:
    """A naive UTC timestamp shifted to the feeds' local clock (UTC+9)."""
    return col_of(ts) + F.expr(f"INTERVAL {LOCAL_OFFSET_HOURS} HOURS")


def hour24_timestamp(text) -> Column:
    """Parse 'yyyy-MM-dd HH:mm'; '24:00' means midnight of the following day. Bad text gives null."""
    t = F.trim(col_of(text))
    is24 = t.rlike(r"^\d{4}-\d{2}-\d{2} 24:00$")
    fixed = F.when(is24, F.concat(F.substring(t, 1, 10), F.lit(" 00:00"))).otherwise(t)
    parsed = F.try_to_timestamp(fixed, F.lit("yyyy-MM-dd HH:mm")).cast("timestamp_ntz")
    return F.when(is24, parsed + F.expr("INTERVAL 1 DAY")).otherwise(parsed)


def forecast_timestamp(date_text, time_text) -> Column:
    """'yyyyMMdd' and a time left-padded to 'HHmm' as a timestamp; invalid input gives null."""
    d = F.trim(col_of(date_text))
    t = F.lpad(F.trim(col_of(time_text)), 4, "0")
    ok = d.rlike(r"^\d{8}$") & t.rlike(r"^\d{4}$")
    return F.when(ok, F.try_to_timestamp(F.concat(d, t), F.lit("yyyyMMddHHmm")).cast("timestamp_ntz"))


def forecast_issue(local_ts) -> Column:
    """The latest forecast issue (02, 05, ..., 23 h) at least 10 minutes old at a local time.

    Shifting back by 2 h 10 min and flooring to 3-hour steps lands on the issue hour minus 2 h.
    """
    shifted = col_of(local_ts) - F.expr("INTERVAL 130 MINUTES")
    day = F.to_date(shifted)
    hour = F.floor(F.hour(shifted) / 3) * 3 + 2
    return F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day), hour.cast("int"), F.lit(0), F.lit(0))


def forecast_base_date(issue_ts) -> Column:
    return F.date_format(col_of(issue_ts), "yyyyMMdd")


def forecast_base_time(issue_ts) -> Column:
    return F.date_format(col_of(issue_ts), "HH00")


def pollen_slot(local_ts) -> Column:
    """Pollen issue slot of a local time: yyyyMMdd06 before 18 h, else yyyyMMdd18."""
    ts = col_of(local_ts)
    return F.concat(F.date_format(ts, "yyyyMMdd"), F.when(F.hour(ts) < 18, F.lit("06")).otherwise(F.lit("18")))
