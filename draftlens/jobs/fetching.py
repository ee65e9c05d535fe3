"""Generate work lists of match ids to fetch from a live store. Output directories must not already exist."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, count, isnull, lit, when

from draftlens.operators.deliveries import parse_and_validate_deliveries
from draftlens.operators.match_audits import (
    get_first_clean_deliveries,
    summarize_fetch_attempts,
)
from draftlens.operators.matches import (
    MATCH_HERO_COLUMNS,
    find_malformed_matches,
    next_match_ids,
)
from draftlens.scaling.joins import Lookup, prefilter_by_ids
from draftlens.scaling.workspace import materialize
from draftlens.sources.store import Store
from draftlens.sources.tables import publish

IDS_PER_DIRECTION = 100_000


def write_work_list(
    store: Store,
    output_dir: str,
    ids_per_direction: int = IDS_PER_DIRECTION,
    seed_id: int | None = None,
    raw_matches: DataFrame | None = None,
    now: int | None = None,
) -> DataFrame:
    """Write the next ``ids_per_direction`` ids above and below the stored range, and return the written rows.

    If ``raw_matches`` is given, each id is enriched with its previous ``attempts`` and ``last_status`` as of ``now``.
    Only deliveries near the listed ids are parsed.
    """
    next_ids = next_match_ids(
        store.match_heroes.read(), ids_per_direction, seed_id=seed_id
    )
    if raw_matches is not None:
        fetch_history = summarize_fetch_attempts(
            parse_and_validate_deliveries(
                prefilter_by_ids(raw_matches, next_ids, "match_id"), now
            )
        )
        attempts = coalesce("attempts", lit(0)).alias("attempts")
        next_ids = next_ids.join(fetch_history, "match_id", "left").select(
            *next_ids.columns, attempts, "last_status"
        )
    return publish(next_ids, output_dir)


def repair_matches(
    store: Store, raw_matches: DataFrame, now: int, output_dir: str
) -> DataFrame:
    """Fully replace each malformed match with its first valid redelivery, and write unrepaired ids to ``output_dir``.

    Returns the stored table with each row's ``state`` (whole, replaced or broken) and the ``ingest_seq`` of its
    replacement. All replacements are committed in a single write, which is skipped if there are none.
    """
    table = store.match_heroes
    malformed_ids = Lookup(find_malformed_matches(table.read()).select("match_id"))
    redeliveries = get_first_clean_deliveries(
        parse_and_validate_deliveries(
            prefilter_by_ids(raw_matches, malformed_ids.rows, "match_id"), now
        )
    )
    replacements = materialize(
        malformed_ids.join_to(redeliveries, "match_id", "left_semi")
    )
    replacement_seqs = replacements.select("match_id", "ingest_seq").distinct()
    state = when(isnull("ingest_seq"), "broken").otherwise("replaced")
    outcomes = malformed_ids.rows.join(replacement_seqs, "match_id", "left").withColumn(
        "state", state
    )
    outcomes = Lookup(outcomes, replaced=count("ingest_seq"))

    publish(outcomes.rows.filter(isnull("ingest_seq")).select("match_id"), output_dir)
    if outcomes.measured["replaced"]:
        unchanged = outcomes.join_to(table.read(), "match_id", "left").filter(
            isnull("ingest_seq")
        )
        table.replace(
            unchanged.select(*MATCH_HERO_COLUMNS).union(
                replacements.select(*MATCH_HERO_COLUMNS)
            )
        )
    repaired = outcomes.join_to(table.read(), "match_id", "left")
    return repaired.select(
        *MATCH_HERO_COLUMNS,
        coalesce("state", lit("whole")).alias("state"),
        "ingest_seq",
    )
