"""Column expressions for hero names and arrays of hero names."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    expr,
    lit,
    lower,
    sort_array,
    translate,
)

TEAM_SIZE = 5


def slug(name: Column) -> Column:
    """Convert a match-service name to the statistics site's slug, e.g. ``Vo'ruun Elder`` to ``voruun-elder``."""
    return translate(lower(name), " '", "-")


def hero_set(heroes: Column | str) -> Column:
    """Normalize a hero array: drop nulls, deduplicate and sort. A null array becomes empty."""
    return coalesce(sort_array(array_except(heroes, array(lit(None)))), array())


def format_hero_list(heroes: Column | str) -> Column:
    """Join a hero array into a pipe-delimited string for reports."""
    return array_join(heroes, "|")


def is_win() -> Column:
    """Return whether a hero row or team row is on the winning side of its match."""
    return col("radiant_win") == col("radiant_team")


def array_combinations(col_name: str, length: int, size: int) -> Column:
    """Return all ``size``-element combinations, in order, of an array column with exactly ``length`` elements."""
    elements = [f"`{col_name}`[{index}]" for index in range(length)]
    return array(
        *(
            expr(f"array({', '.join(combination)})")
            for combination in combinations(elements, size)
        )
    )
