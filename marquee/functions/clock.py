"""Business dates and show clocks in India time (UTC+05:30).

All date arithmetic is done on epoch numbers, so results do not depend on
the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee.functions.numeric import half_even

# India time is UTC+05:30 all year.
IST_OFFSET_SECONDS = 5 * 3600 + 30 * 60
SECONDS_PER_DAY = 86_400

# Shows whose time cannot be read are treated as this many minutes away.
UNREADABLE_MINUTES = 9999.0

# A 12-hour clock 'h:mm AM' (hour 1-12 with optional leading zero).
CLOCK_PATTERN = r"^(1[0-2]|0[1-9]|[1-9]):([0-5][0-9]|[0-9])\s+([AaPp][Mm])$"
# Movie-feed show start 'yyyy-MM-ddTHH:mm'.
ISO_MINUTE_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2})$"


def ist_date(ts: Column) -> Column:
    """Calendar date in India of an instant."""
    days = F.floor((F.unix_seconds(ts) + IST_OFFSET_SECONDS) / SECONDS_PER_DAY).cast("int")
    return F.date_from_unix_date(days)


def clock_minutes(text: Column) -> Column:
    """Minutes after midnight of a 12-hour clock text, or null when unreadable."""
    ok = text.rlike(CLOCK_PATTERN)
    hour = F.regexp_extract(text, CLOCK_PATTERN, 1).try_cast("int")
    minute = F.regexp_extract(text, CLOCK_PATTERN, 2).try_cast("int")
    pm = F.upper(F.regexp_extract(text, CLOCK_PATTERN, 3)) == "PM"
    hour24 = (hour % 12) + F.when(pm, F.lit(12)).otherwise(F.lit(0))
    return F.when(ok, hour24 * 60 + minute)


def minutes_to_show(time_text: Column, captured_at: Column) -> Column:
    """Minutes from capture to the show's start, to 1 place.

    The show time is read on the capture's India calendar day, so shows after
    midnight are not moved to the next day. Unreadable times give 9999.
    """
    day = F.unix_date(ist_date(captured_at)).cast("long")
    show_seconds = day * SECONDS_PER_DAY + clock_minutes(time_text).cast("long") * 60 - IST_OFFSET_SECONDS
    delta_micros = show_seconds * 1_000_000 - F.unix_micros(captured_at)
    minutes = (delta_micros.cast("double") / 1_000_000.0) / 60.0
    return F.coalesce(half_even(minutes, 1), F.lit(UNREADABLE_MINUTES))


def format_show_time(iso: Column) -> Column:
    """'2026-07-14T09:50' -> '9:50 AM'; other text passes through unchanged."""
    ok = iso.rlike(ISO_MINUTE_PATTERN)
    hour = F.regexp_extract(iso, ISO_MINUTE_PATTERN, 4).try_cast("int")
    minute = F.regexp_extract(iso, ISO_MINUTE_PATTERN, 5)
    valid_day = F.try_to_timestamp(F.substring(iso, 1, 10), F.lit("yyyy-MM-dd")).isNotNull()
    valid = ok & valid_day & (hour <= 23) & (minute.try_cast("int") <= 59)
    hour12 = F.when(hour % 12 == 0, F.lit(12)).otherwise(hour % 12)
    ampm = F.when(hour < 12, F.lit("AM")).otherwise(F.lit("PM"))
    text = F.concat(hour12.cast("string"), F.lit(":"), minute, F.lit(" "), ampm)
    return F.when(valid, text).otherwise(iso)


def show_date_code(iso: Column) -> Column:
    """yyyyMMdd from the first 10 characters of a show start; '' when null or empty."""
    return F.when(iso.isNull() | (iso == ""), F.lit("")).otherwise(
        F.regexp_replace(F.substring(iso, 1, 10), "-", "")
    )


def date_code_to_date(code: Column) -> Column:
    """yyyyMMdd text -> date; null when unreadable."""
    return F.try_to_timestamp(code, F.lit("yyyyMMdd")).cast("date")


def business_dates(as_of: Column, mode: Column, advance_days: int = 3) -> Column:
    """Dates a capture run answers for: today in India for daily runs,
    the next ``advance_days`` days for advance runs."""
    today = ist_date(as_of)
    return F.when(mode == "advance", F.sequence(F.date_add(today, 1), F.date_add(today, advance_days))).otherwise(
        F.array(today)
    )
