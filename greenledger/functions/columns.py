"""Column-level helpers: clamping, guarded ratios, rounding, hashing, calendar fields.

All of them return built-in Spark expressions, so they stay inside whole-stage
code generation.  ``F.round`` rounds half away from zero on the decimal value,
which is the rounding every report in this library uses.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTH_NAMES = "MMMM"
DAY_NAMES = "EEEE"


def clamp(c: Column, low: float, high: float) -> Column:
    """``c`` limited to [low, high]; null stays null (greatest/least would skip it)."""
    return F.when(c.isNull(), F.lit(None).cast("double")).otherwise(
        F.greatest(F.lit(float(low)), F.least(F.lit(float(high)), c)))


def null_safe_max(a: Column, b: Column) -> Column:
    """The larger of two values, null when either is null."""
    return F.when(a.isNull() | b.isNull(), F.lit(None).cast("double")).otherwise(F.greatest(a, b))


def ratio_or_zero(numerator: Column, denominator: Column, condition: Column) -> Column:
    """``numerator / denominator`` when ``condition`` holds, else 0."""
    return F.when(condition, numerator / denominator).otherwise(F.lit(0.0))


def pct_change(current: Column, earlier: Column) -> Column:
    """(current / earlier - 1) * 100, 0 when the earlier value is missing or zero."""
    return F.when(earlier.isNull() | (earlier == 0), F.lit(0.0)).otherwise(
        (current / earlier - 1.0) * 100.0)


def kg(grams: Column) -> Column:
    return grams / 1000.0


def record_hash(record_id: Column, usage_date: Column, resource_id: Column, net: Column) -> Column:
    """First 16 hex characters of SHA-256 over ``id_date_resource_net`` (net with 4 decimals)."""
    net_text = F.coalesce(net.cast("decimal(38,4)").cast("string"), F.lit(""))
    text = F.concat_ws("_", F.coalesce(record_id, F.lit("")), F.coalesce(usage_date, F.lit("")),
                       F.coalesce(resource_id, F.lit("")), net_text)
    return F.substring(F.sha2(text, 256), 1, 16)


def date_key(day: Column) -> Column:
    """yyyymmdd as a long."""
    return (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("long")


def weekday_monday0(day: Column) -> Column:
    """Day of week with Monday = 0 ... Sunday = 6."""
    return F.weekday(day)


def is_month_end(day: Column) -> Column:
    return F.last_day(day) == day


def padded_id(prefix: str, number: Column, width: int) -> Column:
    """``prefix`` + number zero-padded to at least ``width`` digits."""
    return F.concat(F.lit(prefix), F.format_string(f"%0{width}d", number.cast("long")))


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))
