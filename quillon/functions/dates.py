"""Date and time expressions that do not depend on the session time zone, and that give null
(rather than an error) for text or parts that do not form a real date."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR
# The years 1 to 9999.
FIRST_MICROS, LAST_MICROS = -62_135_596_800 * MICROS_PER_SECOND, 253_402_300_800 * MICROS_PER_SECOND - 1

# Upper-case English month abbreviations, January first, as short-year dates spell them.
MONTH_ABBREVIATIONS = ["JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC"]


def whole_number(text: Column) -> Column:
    """Integer value of text that is a whole number; null for anything else (empty included)."""
    return text.try_cast("int")


def parse_date(text: Column, pattern: str) -> Column:
    """The date that text spells in Spark's datetime ``pattern``; null where it does not."""
    return F.try_to_timestamp(text, F.lit(pattern)).cast("date")


def expand_year(year: Column, pivot: int = 20) -> Column:
    """Two-digit years: below ``pivot`` means 20YY, below 100 means 19YY; others pass through."""
    return (
        F.when(year < pivot, year + 2000)
        .when(year < 100, year + 1900)
        .otherwise(year)
    )


def date_from_parts(year: Column, month: Column, day: Column) -> Column:
    """The calendar date, or null when a part is null or the date does not exist."""
    ok_ym = year.between(1, 9999) & month.between(1, 12)
    days_in_month = F.when(ok_ym, F.dayofmonth(F.last_day(F.make_date(year, month, F.lit(1)))))
    valid = ok_ym & day.between(F.lit(1), days_in_month)
    return F.when(F.coalesce(valid, F.lit(False)), F.make_date(year, month, day))


def parse_short_date(text: Column, pivot: int = 50) -> Column:
    """``DD-MON-YY`` text (month abbreviation in any case) to a date; a year below ``pivot`` is
    20YY, else 19YY. Any other form, or an impossible date, gives null."""
    pattern = r"^(\d{2})-([A-Za-z]{3})-(\d{2})\z"
    matched = text.rlike(pattern)
    day = F.regexp_extract(text, pattern, 1).try_cast("int")
    month = F.array_position(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), F.upper(F.regexp_extract(text, pattern, 2))).cast("int")
    yy = F.regexp_extract(text, pattern, 3).try_cast("int")
    year = F.when(yy < pivot, yy + 2000).otherwise(yy + 1900)
    return F.when(F.coalesce(matched, F.lit(False)) & (month > 0), date_from_parts(year, month, day))


def utc_hour(ts: Column) -> Column:
    """The instant truncated to its UTC hour."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / MICROS_PER_HOUR) * MICROS_PER_HOUR)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / MICROS_PER_DAY).cast("int"))


def utc_hour_of_day(ts: Column) -> Column:
    """Hour of the day (0-23) in UTC."""
    return F.pmod(F.floor(F.unix_micros(ts) / MICROS_PER_HOUR), F.lit(24)).cast("int")


def epoch_text_to_timestamp(text: Column) -> Column:
    """Epoch seconds written as an integer or decimal number (fraction kept to the microsecond)
    to a timestamp; any other text, empty included, and times after the year 9999 or before year 1
    give null."""
    is_number = text.rlike(r"^[+-]?(\d+(\.\d*)?|\.\d+)\z")
    micros = (text.try_cast("decimal(38,9)") * MICROS_PER_SECOND).cast("decimal(38,0)").try_cast("long")
    real = is_number & micros.between(FIRST_MICROS, LAST_MICROS)
    return F.when(F.coalesce(real, F.lit(False)), F.timestamp_micros(micros))


def previous_month_yyyymm(ts: Column) -> Column:
    """``yyyyMM`` of the calendar month before the instant's UTC month."""
    d = utc_date(ts)
    prev = F.add_months(F.trunc(d, "month"), -1)
    return F.date_format(prev, "yyyyMM")
