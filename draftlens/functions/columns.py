"""General column helpers: exact integer division, UTC calendar arithmetic and evaluation control."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    call_function,
    date_from_unix_date,
    explode,
    lit,
    pmod,
    transform,
)

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def floor_to(value: Column, step: int) -> Column:
    """Round the integer ``value`` down to a multiple of ``step``."""
    return value - pmod(value, lit(step))


def floor_div(value: Column, divisor: int) -> Column:
    """Floor-divide ``value`` by ``divisor`` without casting to double."""
    return call_function("div", floor_to(value, divisor), lit(divisor))


def utc_date(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date, regardless of the session time zone."""
    return date_from_unix_date(
        floor_div(epoch_seconds, SECONDS_PER_DAY).try_cast("int")
    )


def utc_week_start(epoch_seconds: Column) -> Column:
    """Return the Monday of the UTC week containing the timestamp. Epoch day 0 was a Thursday, hence the offset."""
    monday = floor_to(floor_div(epoch_seconds, SECONDS_PER_DAY) + 3, 7) - 3
    return date_from_unix_date(monday.try_cast("int"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Spark does not eliminate common subexpressions in lambdas."""
    return transform(array(value), body)[0]


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive expression so that downstream filters reuse its result instead of recomputing it."""
    return explode(array(value))
