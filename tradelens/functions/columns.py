"""Scalar column expressions: text normalisation, period labels, day counts, flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_place(c: str | Column, upper: bool = False) -> Column:
    """Trim surrounding white space and fix the case; accents and inner spaces stay."""
    trimmed = F.trim(col_of(c))
    return F.upper(trimmed) if upper else F.lower(trimmed)


def normalized_comment(c: str | Column) -> Column:
    """NULL -> '', runs of space/tab/CR/LF -> one space, trimmed, lower-cased."""
    text = F.coalesce(col_of(c), F.lit(""))
    return F.lower(F.trim(F.regexp_replace(text, r"[ \t\r\n]+", " ")))


def normalized_comment_length(c: str | Column) -> Column:
    return F.length(normalized_comment(c))


def missing_flag(c: str | Column) -> Column:
    return col_of(c).isNull().cast("int")


def month_label(ts: str | Column) -> Column:
    """'yyyy-MM' of a timestamp in the session time zone (UTC for these jobs)."""
    return F.date_format(col_of(ts), "yyyy-MM")


def day_label(ts: str | Column) -> Column:
    return F.date_format(col_of(ts), "yyyy-MM-dd")


def iso_week_label(ts: str | Column) -> Column:
    """ISO week-year, '-', two-digit ISO week (weeks start on Monday), e.g. '2022-01'."""
    t = col_of(ts)
    year = F.extract(F.lit("YEAROFWEEK"), t)
    return F.concat(year.cast("string"), F.lit("-"), F.lpad(F.weekofyear(t).cast("string"), 2, "0"))


def period_label(ts: str | Column, grain: str) -> Column:
    """Day, ISO week or month label; month is the fallback grain."""
    if grain == "day":
        return day_label(ts)
    if grain == "week":
        return iso_week_label(ts)
    return month_label(ts)


def calendar_days(start: str | Column, end: str | Column) -> Column:
    """Whole calendar days from the date of ``start`` to the date of ``end``."""
    return F.datediff(F.to_date(col_of(end)), F.to_date(col_of(start)))


def fractional_days(start: str | Column, end: str | Column) -> Column:
    """Elapsed time from ``start`` to ``end`` in days, with fractions (micro-second exact)."""
    return (F.unix_micros(col_of(end)) - F.unix_micros(col_of(start))) / F.lit(86_400_000_000.0)


def count_bucket(c: str | Column) -> Column:
    """'1', '2-3', '4-5', '6+' buckets of a positive count."""
    n = col_of(c)
    return (
        F.when(n <= 1, "1").when(n <= 3, "2-3").when(n <= 5, "4-5").otherwise("6+")
    )
