"""Parse fetched matchup pages and upsert them into the table of hero-versus-hero advantages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    posexplode,
    regexp_extract,
    replace,
    struct,
    transform,
    when,
)

from draftlens.functions.columns import evaluate_once, let
from draftlens.functions.markup import extract_rows_with_attribute
from draftlens.operators.catalog import HERO_PATH, hero_catalog, get_distinct_heroes
from draftlens.scaling.joins import materialize_lookup, salted_join

PAIR_KEY = ["name", "other"]

# The HTML attribute that identifies an opponent row, and the index of the cell containing the advantage.
OPPONENT_ATTRIBUTE = "data-link-to"
ADVANTAGE_CELL_INDEX = 2

# Matches a plain decimal number followed by exactly one character, normally the percent sign.
_NUMBER_WITH_UNIT_PATTERN = (
    r"(?s)\A[ \t\r\n]*+([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))[ \t\r\n]*.\z"
)


def parse_pages(pages: DataFrame) -> DataFrame:
    """Replace each page's ``html`` with ``rows``, an array of ``(other, adv, unreadable)``.

    Parsing runs before any shuffle so that raw HTML is never sent over the network. If a cell does not
    contain a finite number, ``adv`` is null and ``unreadable`` holds the raw text.
    """
    rows = transform(
        extract_rows_with_attribute(
            col("html"), OPPONENT_ATTRIBUTE, ADVANTAGE_CELL_INDEX
        ),
        _parse_matchup_row,
    )
    return pages.withColumn("rows", evaluate_once(coalesce(rows, array()))).drop("html")


def explode_page_rows(parsed_pages: DataFrame) -> DataFrame:
    """Explode parsed pages into one row per HTML table row, with a zero-based ``row_pos``."""
    exploded = parsed_pages.select("*", posexplode("rows").alias("pos", "row"))
    return exploded.select(
        *parsed_pages.drop("rows").columns,
        col("pos").cast("long").alias("row_pos"),
        "row.*",
    )


def extract_matchups(pages: DataFrame) -> DataFrame:
    """Return ``(name, fetch_seq, row_pos, other, adv)`` for every opponent row, after deduplicating pages."""
    return explode_page_rows(
        parse_pages(pages.select("name", "fetch_seq", "html")).distinct()
    ).drop("unreadable")


def filter_known_hero_pages(pages: DataFrame, known_heroes: DataFrame) -> DataFrame:
    """Keep the pages whose hero is in ``known_heroes``, the output of ``get_distinct_heroes``."""
    return pages.join(
        known_heroes.withColumnRenamed("hero", "name"), "name", "left_semi"
    )


def get_latest_pages(pages: DataFrame) -> DataFrame:
    """Return ``(name, html)`` for each hero's latest fetch with non-null HTML."""
    latest_fetches = (
        pages.filter(isnotnull("html"))
        .groupBy("name")
        .agg(F.max("fetch_seq").alias("fetch_seq"))
    )
    return (
        pages.join(
            materialize_lookup(latest_fetches), ["name", "fetch_seq"], "left_semi"
        )
        .select("name", "html")
        .distinct()
    )


def upsert_matchups(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert the latest valid row for each pair and return ``(name, adv, other, fetch_seq)``.

    Rows are ordered by ``fetch_seq``, then ``row_pos``. Existing rows are compared by their own ``fetch_seq``,
    so a late-arriving older page cannot overwrite them. Existing rows without a ``fetch_seq`` are overwritten
    by any valid incoming row. Pairs are never deleted.
    """
    valid_rows = incoming.filter(isnotnull("adv")).select(
        *PAIR_KEY, "adv", "fetch_seq", "row_pos"
    )
    return (
        valid_rows.unionByName(existing, allowMissingColumns=True)
        .groupBy(*PAIR_KEY)
        .agg(F.max(struct("fetch_seq", "row_pos", "adv")).alias("last"))
        .select("name", "last.adv", "other", "last.fetch_seq")
    )


def extract_catalogued_rows(index_pages: DataFrame, pages: DataFrame) -> DataFrame:
    """Extract the page rows of all heroes listed on any index page."""
    return explode_page_rows(
        parse_pages(
            filter_known_hero_pages(
                pages, get_distinct_heroes(hero_catalog(index_pages))
            )
        )
    )


def refresh_matchups(
    existing: DataFrame, index_pages: DataFrame, pages: DataFrame
) -> DataFrame:
    """Upsert the pages of catalogued heroes into the matchup table, ignoring all other pages."""
    return upsert_matchups(existing, extract_catalogued_rows(index_pages, pages))


def get_crawled_pages(index_pages: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the parsed pages whose hero is listed on the index page of the same crawl."""
    listed_heroes = (
        hero_catalog(index_pages)
        .select("page_id", col("hero").alias("name"))
        .distinct()
    )
    # Use an inner join: Spark would push a semi join below the parsing step and shuffle the raw HTML.
    return parse_pages(pages).join(listed_heroes, ["page_id", "name"])


def find_first_errors(crawled_pages: DataFrame) -> DataFrame:
    """Return the first unparseable row, in fetch order, of each crawl that has one."""
    position = struct("fetch_seq", "name", "row_pos", "other", "unreadable")
    errors = explode_page_rows(crawled_pages).filter(isnull("adv"))
    return (
        errors.groupBy("page_id")
        .agg(F.min(position).alias("first"))
        .select("page_id", "first.*")
    )


def get_rows_before_errors(
    crawled_pages: DataFrame, first_errors: DataFrame
) -> DataFrame:
    """Return each crawl's rows before its error from ``find_first_errors``, or all its rows if it has none."""
    position = struct("fetch_seq", "name", "row_pos")
    pages_with_cutoff = salted_join(
        crawled_pages,
        first_errors.select("page_id", position.alias("stop")),
        ["page_id"],
        "left",
    )
    return (
        explode_page_rows(pages_with_cutoff)
        .filter(isnull("stop") | (position < col("stop")))
        .drop("stop")
    )


def _parse_matchup_row(row: Column) -> Column:
    def build_struct(advantage: Column) -> Column:
        is_finite = F.abs(advantage) < float("inf")
        return struct(
            replace(row["mark"], lit(HERO_PATH)).alias("other"),
            when(is_finite, advantage).alias("adv"),
            when(is_finite, None).otherwise(row["text"]).alias("unreadable"),
        )

    return let(
        regexp_extract(row["text"], _NUMBER_WITH_UNIT_PATTERN, 1).try_cast("double"),
        build_struct,
    )
