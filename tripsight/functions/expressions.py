"""Scalar column expressions: parsing, safe arithmetic, calendar and labels.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripsight import schema as S


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def missing_to_null(c: str | Column) -> Column:
    """Cells that are exactly 'null' or '' become null; other text is kept as is."""
    c = col(c)
    return F.when(c.isin("null", ""), F.lit(None).cast("string")).otherwise(c)


def strip_quotes(c: str | Column) -> Column:
    """Remove every leading and trailing double quote."""
    return F.btrim(col(c), F.lit('"'))


def parse_booking_ts(date: str | Column, time: str | Column) -> Column:
    """Trimmed date + ' ' + trimmed time read as yyyy-MM-dd HH:mm:ss, else null.

    A cast to a timestamp without time zone takes many other forms too, so the
    text must match the fixed-width pattern. Impossible dates and hours give
    null. The result never depends on the session time zone.
    """
    text = F.concat(F.trim(col(date)), F.lit(" "), F.trim(col(time)))
    pattern = r"^\d{4}-\d{2}-\d{2} \d{2}:[0-5]\d:[0-5]\d$"
    return F.when(text.rlike(pattern), text.try_cast("timestamp_ntz"))


def to_double(c: str | Column) -> Column:
    """The decimal number a text spells, else null; words, type suffixes and hexadecimals aren't numbers."""
    text = col(c).cast("string")
    return F.when(text.rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"), text.try_cast("double"))


def to_flag(c: str | Column) -> Column:
    """A 0/1 style flag written as '1' or '1.0' as a tinyint, else null."""
    return to_double(c).try_cast("tinyint")


def safe_div(num: Column, den: Column) -> Column:
    """num / den, null when den is 0 or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def pct(num: Column, den: Column) -> Column:
    """Percentage num / den x 100, null for a zero denominator."""
    return safe_div(num, den) * F.lit(100.0)


def count_where(pred: Column) -> Column:
    """Rows where pred is true (null counts as false)."""
    return F.count_if(F.coalesce(pred, F.lit(False)))


def sum_or_zero(c: str | Column) -> Column:
    """Sum that is 0.0 instead of null when every value is null."""
    return F.coalesce(F.sum(col(c)), F.lit(0.0))


def time_slot(hour: str | Column) -> Column:
    """Named slot of the day for an hour 0-23; null or out-of-range hour gives null.

    A lookup into a 24-entry array built from the slot table, so the hour
    expression appears once. Filters on the slot that Catalyst pushes below
    a projection then carry one copy of the timestamp parse, not one per
    slot boundary.
    """
    by_hour = [name for h in range(24) for name, lo, hi in S.TIME_SLOTS if lo <= h <= hi]
    return F.get(F.array(*[F.lit(n) for n in by_hour]), col(hour))


def slot_order(slot: str | Column) -> Column:
    """1-based position of a time slot in the day (Early Morning = 1); null when unknown."""
    names = F.array(*[F.lit(n) for n in S.SLOT_NAMES])
    return F.nullif(F.array_position(names, col(slot)), F.lit(0)).cast("int")


def slot_code(slot: str | Column) -> Column:
    """0-based ordinal of a slot, -1 when unknown or null."""
    return F.coalesce(slot_order(slot) - 1, F.lit(-1))


def month_index(ts: str | Column) -> Column:
    """Months since year 0: difference of two gives calendar-month distance."""
    t = col(ts)
    return F.year(t) * 12 + F.month(t)
