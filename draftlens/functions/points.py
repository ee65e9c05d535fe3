"""Fixed-point arithmetic for exact sums of percentage points.

Floating-point sums depend on the order of addition, and therefore on partitioning, which would make
tie-breaking nondeterministic. Scores are summed as integer millionths of a point instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import signum, when

UNITS_PER_POINT = 1_000_000

# Millions of advantages up to this magnitude can be summed without overflowing a BIGINT.
MAX_TYPICAL_POINTS = 1e6

# Advantages are clamped to this magnitude. Doubles lose integer precision well below it.
MAX_POINTS = 1e17


def to_units(points: Column) -> Column:
    """Convert points (up to 9e12) to BIGINT millionths, rounding half away from zero."""
    return (points.cast("decimal(19,6)") * UNITS_PER_POINT).cast("long")


def to_wide_units(points: Column) -> Column:
    """Like ``to_units``, but clamp and return an integral DECIMAL, since values parsed from pages are unbounded."""
    clamped = when(F.abs(points) > MAX_POINTS, signum(points) * MAX_POINTS).otherwise(
        points
    )
    return (clamped.cast("decimal(24,6)") * UNITS_PER_POINT).cast("decimal(24,0)")


def to_points(units: Column) -> Column:
    """Convert millionths back to points, as the nearest double."""
    return (units / UNITS_PER_POINT).cast("double")
