"""Data quality reports for crawls and the stored matchup table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    sequence,
    size,
    when,
)

from draftlens.functions.points import to_points, to_wide_units
from draftlens.operators.catalog import hero_catalog
from draftlens.operators.matchups import PAIR_KEY, parse_pages
from draftlens.scaling.running import add_row_index
from draftlens.scaling.workspace import materialize


def classify_refresh_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label each pair in a refreshed table as ``inserted``, ``stale``, ``confirmed`` or ``updated``."""
    change_type = (
        when(isnull("old_adv"), "inserted")
        .when(isnull("fetch_seq"), "stale")
        .when(col("adv") == col("old_adv"), "confirmed")
        .otherwise("updated")
    )
    return after.join(
        before.select(*PAIR_KEY, col("adv").alias("old_adv")), PAIR_KEY, "left"
    ).select(
        *PAIR_KEY,
        change_type.alias("change"),
        "old_adv",
        col("adv").alias("new_adv"),
        "fetch_seq",
    )


def crawl_completeness(index_pages: DataFrame, pages: DataFrame) -> DataFrame:
    """Count each crawl's listed heroes, heroes ``missing`` usable data, unlisted or empty pages, and invalid rows."""
    bad_row_count = size(F.filter("rows", lambda row: row["adv"].isNull()))
    fetches = (
        parse_pages(pages)
        .select(
            "page_id",
            "name",
            "fetch_seq",
            size("rows").alias("all_rows"),
            bad_row_count.alias("bad_rows"),
        )
        .distinct()
    )
    listed_heroes = hero_catalog(index_pages).select(
        "page_id", col("hero").alias("name")
    )
    hero_stats = (
        fetches.unionByName(listed_heroes, allowMissingColumns=True)
        .groupBy("page_id", "name")
        .agg(
            bool_or(isnull("fetch_seq")).alias("is_listed"),
            count("fetch_seq").alias("fetches"),
            count_if(col("bad_rows") == col("all_rows")).alias("empty"),
            F.sum("bad_rows").alias("bad_rows"),
        )
    )
    is_listed = col("is_listed")
    crawl_stats = hero_stats.groupBy("page_id").agg(
        count_if(is_listed).alias("listed"),
        F.sum("fetches").alias("pages"),
        F.sum(when(is_listed, 0).otherwise(col("fetches"))).alias("unlisted_pages"),
        F.sum("empty").alias("empty_pages"),
        F.sum("bad_rows").alias("bad_rows"),
        count_if(is_listed & (col("fetches") == col("empty"))).alias("missing"),
    )
    return crawl_stats.filter(col("pages") > 0)


def build_expected_pairs(matchups: DataFrame) -> DataFrame:
    """Return every hero pair with ``hero_a < hero_b``, along with each hero's index in sort order.

    This is the reference set for detecting missing pairs. Its size depends only on the number of heroes.
    """
    hero_names = matchups.select(explode(array(*PAIR_KEY)).alias("hero")).distinct()
    indexed_heroes = materialize(add_row_index(hero_names, ["hero"], "number"))
    heroes_b = indexed_heroes.filter(col("number") > 0).toDF("hero_b", "number_b")
    lower_indices = sequence(lit(0), col("number_b") - 1)
    return heroes_b.withColumn("number_a", explode(lower_indices)).join(
        indexed_heroes.toDF("hero_a", "number_a"), "number_a"
    )


def audit_matchup_pairs(matchups: DataFrame) -> DataFrame:
    """Report which directions are stored for each hero pair, and how far their advantages are from summing to zero."""
    name = col("name")
    other = col("other")
    adv = col("adv")
    stored_pairs = matchups.groupBy(
        least(name, other).alias("hero_a"), greatest(name, other).alias("hero_b")
    ).agg(
        F.max(when(name < other, adv)).alias("adv_ab"),
        F.max(when(name > other, adv)).alias("adv_ba"),
    )
    direction_count = isnotnull("adv_ab").cast("int") + isnotnull("adv_ba").cast("int")
    return (
        build_expected_pairs(matchups)
        .join(stored_pairs, ["hero_a", "hero_b"], "left")
        .select(
            "hero_a",
            "hero_b",
            "adv_ab",
            "adv_ba",
            lit(["none", "one_way", "both"])[direction_count].alias("coverage"),
            to_points(
                F.abs(to_wide_units(col("adv_ab")) + to_wide_units(col("adv_ba")))
            ).alias("imbalance"),
        )
    )
