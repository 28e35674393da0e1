"""Portal and scrape timestamps, year derivation and partition labels.

Parsing is done by a strict shape test followed by ``try_make_timestamp_ntz``
on the extracted fields.  That keeps the result free of any session time zone
(no daylight-saving shifts), rejects impossible dates such as 31-Feb, and
never overflows on absurd years because the shape test bounds them first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day-month-year 12-hour portal timestamps such as '21-Apr-2026 11:00 AM'.
PORTAL_SHAPE = r"^(\d{1,2})-([A-Za-z]{3})-(\d{1,4}) (\d{1,2}):(\d{1,2}) ([AaPp][Mm])$"
# Scrape timestamps: exactly 'yyyy-MM-dd HH:mm:ss.ffffff', nothing after.
SCRAPE_SHAPE = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})\.(\d{6})\z"
# A trailing UTC offset: sign, two digits, then optionally an optional colon and two digits.
OFFSET_SUFFIX = r"[+-]\d{2}(:?\d{2})?$"
# English month abbreviations in calendar order.
MONTHS = "JANFEBMARAPRMAYJUNJULAUGSEPOCTNOVDEC"

DEFAULT_MIN_YEAR = 2000
DEFAULT_MAX_YEAR = 2030


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_offset(text: Column | str) -> Column:
    """Drop one trailing offset such as '+05:30', '+0530' or '-05'; it is removed, not applied."""
    return F.regexp_replace(_col(text), OFFSET_SUFFIX, "")


def parse_portal_timestamp(text: Column | str) -> Column:
    """Parse 'd-Mon-y h:m AM' (any case, 1-4 digit year) to timestamp_ntz; NULL when it does not fit."""
    s = F.trim(F.regexp_replace(_col(text), r"\s+", " "))
    ok = s.rlike(PORTAL_SHAPE)

    def part(i: int) -> Column:
        return F.regexp_extract(s, PORTAL_SHAPE, i)

    mon_pos = F.instr(F.lit(MONTHS), F.upper(part(2)))
    month = F.when((mon_pos > 0) & (mon_pos % 3 == 1), ((mon_pos + 2) / 3).cast("int"))
    hour12 = part(4).cast("int")
    pm = F.upper(part(6)) == "PM"
    hour = F.when((hour12 < 1) | (hour12 > 12), F.lit(None).cast("int")).otherwise(
        (hour12 % 12) + F.when(pm, 12).otherwise(0)
    )
    ts = F.try_make_timestamp_ntz(
        years=part(3).cast("int"),
        months=month,
        days=part(1).cast("int"),
        hours=hour,
        mins=part(5).cast("int"),
        secs=F.lit(0).cast("decimal(8,6)"),
    )
    return F.when(ok, ts)


def parse_scrape_timestamp(text: Column | str) -> Column:
    """Parse 'yyyy-MM-dd HH:mm:ss.ffffff' exactly (no offset, six fraction digits) to timestamp_ntz."""
    s = _col(text)
    ok = s.rlike(SCRAPE_SHAPE)

    def part(i: int) -> Column:
        return F.regexp_extract(s, SCRAPE_SHAPE, i)

    secs = F.concat(part(6), F.lit("."), part(7)).cast("decimal(8,6)")
    ts = F.try_make_timestamp_ntz(
        years=part(1).cast("int"),
        months=part(2).cast("int"),
        days=part(3).cast("int"),
        hours=part(4).cast("int"),
        mins=part(5).cast("int"),
        secs=F.when(part(6).cast("int") < 60, secs),
    )
    return F.when(ok, ts)


def year_of(ts: Column) -> Column:
    """Calendar year of a timestamp as a 64-bit integer."""
    return F.year(ts).cast("long")


def year_label(
    year: Column | str,
    min_year: int = DEFAULT_MIN_YEAR,
    max_year: int = DEFAULT_MAX_YEAR,
) -> Column:
    """'unparsed' for NULL, 'pre_2000' below the range, 'future_typo' above it, else the year.

    The bounds themselves are ordinary years, so every row gets exactly one label.
    """
    y = _col(year)
    return (
        F.when(y.isNull(), F.lit("unparsed"))
        .when(y < min_year, F.lit("pre_2000"))
        .when(y > max_year, F.lit("future_typo"))
        .otherwise(y.cast("string"))
    )


def quarter_label(
    year: Column | str,
    ts: Column,
    min_year: int = DEFAULT_MIN_YEAR,
    max_year: int = DEFAULT_MAX_YEAR,
) -> Column:
    """'<year>-q<n>' from the timestamp's month, keeping the special buckets of :func:`year_label`."""
    y = _col(year)
    base = year_label(y, min_year, max_year)
    in_range = y.isNotNull() & (y >= min_year) & (y <= max_year)
    return F.when(in_range, F.concat(y.cast("string"), F.lit("-q"), F.quarter(ts).cast("string"))).otherwise(base)
