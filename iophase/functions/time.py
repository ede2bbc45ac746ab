"""Time units of the trace: microseconds from the start of the trace year."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def idiv(a: Column, b: Column | int) -> Column:
    """Integer division truncating toward zero (SQL ``a div b``)."""
    return F.call_function("div", a, b if isinstance(b, Column) else F.lit(b))


def us_to_hours(c: Column) -> Column:
    return c.cast("double") / F.lit(float(MICROS_PER_HOUR))


def us_to_days(c: Column) -> Column:
    return us_to_hours(c) / F.lit(24.0)


def trace_day(start_us: Column | str = "start_us") -> Column:
    """0-based day of the trace in which a phase starts."""
    c = F.col(start_us) if isinstance(start_us, str) else start_us
    return idiv(c, F.lit(MICROS_PER_DAY)).cast("int")
