"""Approximate queries whose cost per draft does not grow with the number of stored matches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    least,
    lit,
    log2,
    pmod,
    struct,
    when,
    xxhash64,
)

from draftlens.operators.evidence import Evidence
from draftlens.operators.picks import (
    AS_ALLY,
    AS_ENEMY,
    explode_query_picks,
    normalize_drafts,
    exclude_picked_heroes,
    build_win_facts,
)
from draftlens.operators.rankings import collect_ranking, explode_ranking
from draftlens.operators.sessions import ROLE_BY_LIST_COLUMN
from draftlens.scaling.joins import (
    QUERY_ID_COLUMN,
    compute_once_per_key,
    materialize_lookup,
    prefilter_by_ids,
)
from draftlens.scaling.workspace import materialize, get_partition_count

# At this sample size, an estimate's standard error is at most 1% of the qualifying matches.
SAMPLED_MATCHES = 10_000

# HyperLogLog precision (log2 of the bucket count). The standard errors are about 1.1% and 0.4%.
MATCH_SKETCH_BITS = 13
LINEUP_SKETCH_BITS = 16


def estimate_best_picks(
    match_heroes: DataFrame,
    drafts: DataFrame,
    top: int = 10,
    sampled_matches: int = SAMPLED_MATCHES,
) -> DataFrame:
    """Approximate ``rank_best_picks`` from a sample of matches, returning ``(draft_id, pos, hero, est_wins)``.

    Matches are sampled by id hash at a rate of one in ``2 ** level``. Each draft uses the highest level
    that leaves ``sampled_matches`` for its most played pick, so results for rare heroes are exact and
    drafts are independent of each other. The total sample size is bounded by the hero pool, not the table size.
    """
    facts = build_win_facts(match_heroes)
    level = greatest(floor(log2(col("count") / sampled_matches)), lit(0)).cast("int")
    pick_levels = materialize_lookup(
        facts.groupBy("hero", "cue").count().select("hero", "cue", level.alias("level"))
    )

    def rank_picks(queries: DataFrame) -> DataFrame:
        picks = explode_query_picks(queries).join(pick_levels, ["hero", "cue"])
        picks = materialize(
            picks.withColumn(
                "level", F.max("level").over(Window.partitionBy(QUERY_ID_COLUMN))
            )
        )
        counts = _estimate_counts_from_sample(
            facts, picks, materialize_lookup(picks.drop(QUERY_ID_COLUMN).distinct())
        )
        sort_keys = [(-col("n")).alias("minus_wins"), col("hero")]
        return collect_ranking(
            exclude_picked_heroes(counts, queries), [QUERY_ID_COLUMN], sort_keys, top
        )

    ranked = explode_ranking(
        compute_once_per_key(
            normalize_drafts(drafts), list(ROLE_BY_LIST_COLUMN), rank_picks
        ),
        ["draft_id"],
    )
    return ranked.select(
        "draft_id", "pos", "hero", (-col("minus_wins")).cast("double").alias("est_wins")
    )


def _estimate_counts_from_sample(
    facts: DataFrame, picks: DataFrame, distinct_picks: DataFrame
) -> DataFrame:
    """Count over each level's sampled matches that contain one of its ``distinct_picks``, then scale up."""
    sampled_ids = facts.join(distinct_picks, ["hero", "cue"]).filter(
        pmod(xxhash64("match_id"), _sampling_modulus()) == 0
    )
    sampled_ids = materialize_lookup(sampled_ids.select("match_id", "level").distinct())
    sample = prefilter_by_ids(facts, sampled_ids, "match_id").join(
        sampled_ids, "match_id"
    )
    cue_at_level = 2 * col("level") + col("cue")
    sample = sample.withColumns(
        {"cue": cue_at_level, "kind": when(isnotnull("kind"), col("level"))}
    )
    evidence = Evidence(
        materialize(sample.hint("rebalance", "match_id")), ["match_id", "level"]
    )
    counts = evidence.count(
        picks.select(QUERY_ID_COLUMN, "hero", cue_at_level.alias("cue"))
    )
    return counts.withColumnRenamed("kind", "level").withColumn(
        "n", col("n") * _sampling_modulus()
    )


def estimate_qualifying_matches(
    match_heroes: DataFrame, drafts: DataFrame
) -> DataFrame:
    """Return ``(draft_id, est_matches)`` by merging per-pick HLL sketches of match ids; 0 only if none qualifies."""

    def build_sketch(cue: int) -> Column:
        match_sketch = hll_sketch_agg(
            when(col("cue") == cue, col("match_id")), MATCH_SKETCH_BITS
        )
        return struct(lit(cue).alias("cue"), match_sketch.alias("sketch"))

    by_hero = (
        build_win_facts(match_heroes)
        .groupBy("hero")
        .agg(array(build_sketch(AS_ALLY), build_sketch(AS_ENEMY)).alias("both"))
    )
    sketches = materialize_lookup(by_hero.select("hero", inline("both")))

    def estimate_matches(queries: DataFrame) -> DataFrame:
        picks = explode_query_picks(
            queries.repartition(
                get_partition_count(queries.sparkSession), QUERY_ID_COLUMN
            )
        )
        union_estimate = hll_sketch_estimate(hll_union_agg("sketch"))
        return (
            picks.join(sketches, ["hero", "cue"])
            .groupBy(QUERY_ID_COLUMN)
            .agg(union_estimate.alias("est_matches"))
        )

    estimates = compute_once_per_key(
        normalize_drafts(drafts), list(ROLE_BY_LIST_COLUMN), estimate_matches
    )
    return estimates.select(
        "draft_id", coalesce("est_matches", lit(0)).alias("est_matches")
    )


def estimate_distinct_lineups(teams: DataFrame) -> DataFrame:
    """Return each hero's exact number of ``teams`` and approximate number of distinct lineups."""
    members = teams.withColumn("lineup", xxhash64("heroes")).select(
        "lineup", explode("heroes").alias("hero")
    )
    estimate = hll_sketch_estimate(hll_sketch_agg("lineup", LINEUP_SKETCH_BITS))
    team_count = count("*")
    return members.groupBy("hero").agg(
        team_count.alias("teams"), least(estimate, team_count).alias("est_lineups")
    )


def _sampling_modulus() -> Column:
    return F.pow(2, "level").cast("long")
