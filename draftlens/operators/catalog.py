"""Extract the hero catalog: the slugs listed on the statistics site's index page."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    create_map,
    explode,
    lit,
    max_by,
    posexplode,
    replace,
    size,
    struct,
    transform,
)

from draftlens.functions.columns import evaluate_once
from draftlens.functions.markup import extract_attribute_values
from draftlens.scaling.joins import materialize_lookup
from draftlens.scaling.running import WindowFrame, running_max, with_running_aggregates

# Every hero link contains this path. So do the site's menu links, which appear first.
HERO_PATH = "/heroes/"
NUM_MENU_LINKS = 10


def hero_catalog(
    index_pages: DataFrame, marker: str = HERO_PATH, skip: int = NUM_MENU_LINKS
) -> DataFrame:
    """Return ``(page_id, pos, hero)`` for each anchor whose link contains ``marker``, after the first ``skip``.

    ``hero`` is the link with every occurrence of ``marker`` removed. Values are not trimmed or deduplicated.
    """
    anchors = index_pages.select(
        "page_id", posexplode(_extract_listed_heroes(marker, skip)).alias("pos", "hero")
    )
    return anchors.withColumn("pos", (col("pos") + skip).cast("long"))


def get_distinct_heroes(catalog: DataFrame) -> DataFrame:
    """Return a catalog's distinct ``hero`` values as a materialized lookup table."""
    return materialize_lookup(catalog.select("hero").distinct())


def get_latest_catalog(index_pages: DataFrame) -> DataFrame:
    """Return the heroes on the latest non-empty index page, including duplicates."""
    latest_page = _get_non_empty_pages(index_pages).agg(
        max_by("heroes", "page_id").alias("heroes")
    )
    return latest_page.select(explode("heroes").alias("hero"))


def detect_catalog_changes(index_pages: DataFrame) -> DataFrame:
    """Return the heroes ``added`` or ``removed`` since the previous page, ignoring pages with no heroes."""
    page = struct("page_id", "heroes")
    pages = with_running_aggregates(
        _get_non_empty_pages(index_pages),
        [],
        ["page_id"],
        {"prev": running_max(page)},
        WindowFrame.EARLIER,
    )
    prev_heroes = coalesce("prev.heroes", array())
    changes = create_map(
        lit("added"),
        array_except("heroes", prev_heroes),
        lit("removed"),
        array_except(prev_heroes, "heroes"),
    )
    return pages.select(
        "page_id", "prev", explode(changes).alias("change", "changed")
    ).select(
        "page_id",
        explode("changed").alias("hero"),
        "change",
        col("prev.page_id").alias("prev_page_id"),
    )


def _get_non_empty_pages(index_pages: DataFrame) -> DataFrame:
    pages = index_pages.select(
        "page_id",
        evaluate_once(_extract_listed_heroes(HERO_PATH, NUM_MENU_LINKS)).alias(
            "heroes"
        ),
    )
    return pages.filter(size("heroes") > 0)


def _extract_listed_heroes(marker: str, skip: int) -> Column:
    links = F.filter(
        extract_attribute_values(col("html"), "a", "href"),
        lambda link: link.contains(marker),
    )
    hero_links = F.filter(links, lambda _, position: position >= skip)
    return transform(hero_links, lambda link: replace(link, lit(marker)))
