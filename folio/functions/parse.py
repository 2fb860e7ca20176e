"""Parsing of raw text fields into typed columns.

Raw vendor and CSV fields arrive as text. ANSI casts raise on bad input, so
every conversion here is a ``try_`` form that yields NULL instead, letting the
validation step exclude and report the row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal numbers, NaN and infinities; not the type suffixes or hexadecimal that a cast would take.
NUMBER_PATTERN = r"^(?i)[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf(inity)?|nan)$"
ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c) -> Column:
    """Empty text counts as missing."""
    c = _col(c)
    return F.when(c != "", c)


def text_double(c) -> Column:
    """Text to double: surrounding spaces ignored, 'NaN' is NaN, junk is NULL."""
    text = F.trim(_col(c))
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def text_long(c) -> Column:
    """Text to a whole number, truncated toward zero; NaN, infinities and junk are NULL."""
    return text_double(c).try_cast("bigint")


def iso_date(c) -> Column:
    """A strict YYYY-MM-DD text to a date; impossible dates such as 2024-02-30 are NULL."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def is_finite(c) -> Column:
    """True for a number that is neither NaN nor infinite (NULL stays NULL)."""
    c = _col(c)
    return ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))


def _as_utc(c) -> Column:
    # Shift an instant so that its wall clock in the session zone reads UTC.
    return F.to_utc_timestamp(_col(c), F.current_timezone())


def utc_date(c) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.to_date(_as_utc(c))


def utc_iso_seconds(c) -> Column:
    """A timestamp as ISO text in UTC, whole seconds, with a Z suffix."""
    return F.date_format(_as_utc(c), "yyyy-MM-dd'T'HH:mm:ss'Z'")


def ordered_sum(c):
    """Sum of a group's values added in ascending order, so the result does not
    depend on how rows were partitioned or arrived. For groups bounded by a
    portfolio's holdings (the values of one portfolio and date)."""
    return F.aggregate(F.array_sort(F.collect_list(_col(c))), F.lit(0.0), lambda acc, x: acc + x)
