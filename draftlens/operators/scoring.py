"""Additive scoring of candidate heroes, shared by all recommenders that sum pairwise scores.

A draft has features (*cues*), such as "this hero is an enemy", and a score table gives each cue's contribution
to each candidate. A direct join would produce one row per draft, cue and candidate. Instead, the scores are
sent to every task as a small matrix, and drafts are ranked in a single pass. If the scores are too many or too
large for that, they are joined in blocks of 16 candidates, so one joined row updates 16 sums in generated code.
Drafts are shuffled once, by draft key, so popular heroes do not cause skew.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property, partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_min,
    array_remove,
    array_repeat,
    bit_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    expr,
    flatten,
    isnotnull,
    lit,
    map_from_entries,
    pmod,
    posexplode,
    posexplode_outer,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import ArrayType, LongType, StructType

from draftlens.functions.columns import floor_to
from draftlens.operators import matrices
from draftlens.scaling.joins import Lookup, materialize_lookup
from draftlens.scaling.workspace import get_partition_count

# Bias cue that any draft can include. A hero with a score for it is a candidate regardless of the other picks.
ALWAYS_CUE = "always"

BLOCK_SIZE = 16

# Maximum size (cues x candidates) of the score matrix that a task holds in memory.
MATRIX_CELLS = 2**21

_NARROW, _WIDE = "bigint", "decimal(38,0)"

# Sentinels for "no candidate", used because a null would force Spark to box the array before sorting it.
_MISSING_SENTINELS = {_NARROW: str(2**63 - 1), _WIDE: str(10**38 - 1)}

# Serialize the module with each task so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(matrices)


def cue(role: str, hero: Column) -> Column:
    """Build the ``role:hero`` cue. If there is only one role, the hero name can be used as the cue instead."""
    return concat(lit(f"{role}:"), hero)


def cues(role: str, heroes: Column | str) -> Column:
    """Build the ``role:hero`` cue for each element of an array of heroes."""
    return transform(heroes, lambda hero: cue(role, hero))


class ScoreSheet:
    """Lookup of integer scores built from ``(cue, name, score)`` rows. Duplicate rows count once.

    Candidates are indexed from 0 in name order. A *standing* is an integer sort key that encodes a candidate's
    total score and index, so that ascending order sorts by score descending, with ties broken by name.
    Its ``score_type`` is BIGINT, falling back to the slower DECIMAL if the scores could overflow it.
    """

    def __init__(self, scores: DataFrame) -> None:
        # Each row holds one cue's scores s0..s15 for the candidates starting at index ``block``. If the cue is
        # also the name of a candidate in that block, ``number`` is that candidate's index.
        candidate_names = scores.agg(sort_array(collect_set("name")).alias("names"))
        name_indices = candidate_names.select(
            posexplode("names").alias("candidate", "name")
        )
        cue_indices = name_indices.select(
            col("name").alias("cue"), "candidate", col("candidate").alias("number")
        )
        blocks = (
            scores.join(name_indices, "name")
            .unionByName(cue_indices, allowMissingColumns=True)
            .groupBy("cue", floor_to(col("candidate"), BLOCK_SIZE).alias("block"))
            .agg(
                F.max("number").alias("number"),
                *(
                    expr(
                        f"max(score) FILTER (WHERE candidate % {BLOCK_SIZE} = {i}) AS s{i}"
                    )
                    for i in range(BLOCK_SIZE)
                ),
            )
        )
        score_cols = [f"s{i}" for i in range(BLOCK_SIZE)]
        score_bound = expr(
            f"sum(greatest({', '.join(f'abs(double({col_name}))' for col_name in score_cols)}))"
        )
        size_metrics = {
            "candidates": F.max("number") + 1,
            "cues": approx_count_distinct("cue"),
        }
        lookup = Lookup(blocks, greatest_total=score_bound, **size_metrics)
        blocks, stats = lookup.hinted(), lookup.measured
        self._candidates = stats["candidates"]
        self._bits = self._candidates.bit_length()
        self.score_type = (
            _NARROW if stats["greatest_total"] < 2 ** (61 - self._bits) else _WIDE
        )
        cast_exprs = (
            f"cast({col_name} AS {self.score_type}) AS {col_name}"
            for col_name in score_cols
        )
        self._blocks = blocks.selectExpr("cue", "block", "number", *cast_exprs)
        cell_count = stats["cues"] * self._candidates
        self._fits_matrix = (
            lookup.is_small()
            and 0 < cell_count <= MATRIX_CELLS
            and self.score_type == _NARROW
        )

    def rank(
        self,
        drafts: DataFrame,
        key_cols: Sequence[str],
        asked: Column,
        taken: Column | None = None,
        top: int | None = None,
        keep_unanswered: bool = False,
    ) -> DataFrame:
        """Explode ``rankings`` into rows of ``key_cols`` plus ``(pos, name, score)``.

        With ``keep_unanswered``, a draft without candidates produces one row of nulls.
        """
        explode_fn = posexplode_outer if keep_unanswered else posexplode
        ranked = self.rankings(drafts, key_cols, asked, taken, top)
        ranked = ranked.select(
            *key_cols, explode_fn("ranking").alias("index", "standing")
        )
        sort_key = col("standing")
        return self.with_name(ranked, self.number(sort_key), "name").select(
            *key_cols,
            (col("index") + 1).cast("long").alias("pos"),
            "name",
            self.score(sort_key).alias("score"),
        )

    def rankings(
        self,
        drafts: DataFrame,
        key_cols: Sequence[str],
        asked: Column,
        taken: Column | None = None,
        top: int | None = None,
    ) -> DataFrame:
        """Return ``key_cols`` plus ``ranking``: the ascending sort keys of candidates scored by an ``asked`` cue.

        ``key_cols`` must uniquely identify a draft. Heroes in ``taken``, which defaults to the cues
        themselves, are excluded from the candidates.
        """
        drafts = drafts.repartition(get_partition_count(drafts.sparkSession), *key_cols)
        rank_fn = self._rank_by_matrix if self._fits_matrix else self._rank_by_join
        return rank_fn(drafts, key_cols, asked, taken, top)

    @cached_property
    def _matrix(self) -> matrices.ScoreMatrix:
        return matrices.ScoreMatrix(
            self._blocks.toArrow(),
            [f"s{i}" for i in range(BLOCK_SIZE)],
            self._candidates,
        )

    def _rank_by_matrix(
        self,
        drafts: DataFrame,
        key_cols: Sequence[str],
        asked: Column,
        taken: Column | None,
        top: int | None,
    ) -> DataFrame:
        array_cols = (
            {"asked": asked} if taken is None else {"asked": asked, "taken": taken}
        )
        cast_cols = (
            heroes.cast("array<string>").alias(name)
            for name, heroes in array_cols.items()
        )
        input_df = drafts.select(struct(*key_cols).alias("draft"), *cast_cols)
        schema = StructType([input_df.schema["draft"]]).add(
            "ranking", ArrayType(LongType())
        )
        return input_df.mapInArrow(partial(self._matrix.rank, top=top), schema).select(
            "draft.*", "ranking"
        )

    def _rank_by_join(
        self,
        drafts: DataFrame,
        key_cols: Sequence[str],
        asked: Column,
        taken: Column | None,
        top: int | None,
    ) -> DataFrame:
        all_cues = col("asked") if taken is None else concat("asked", taken)
        exploded = drafts.withColumn("asked", asked).select(
            *key_cols,
            size("asked").alias("asked"),
            posexplode_outer(all_cues).alias("index", "listed"),
        )
        is_asked = col("index") < col("asked")
        is_taken = lit(True) if taken is None else ~is_asked
        join_condition = (col("listed") == col("cue")) & (
            is_asked | isnotnull("number")
        )
        totals = (
            exploded.join(self._blocks, join_condition, "left")
            .groupBy(*key_cols, "block")
            .agg(
                bit_or(when(is_taken, expr("shiftleft(1, number - block)"))).alias(
                    "taken"
                ),
                *(
                    expr(f"sum(if(index < asked, s{i}, NULL)) AS s{i}")
                    for i in range(BLOCK_SIZE)
                ),
            )
        )
        sort_keys = array(*map(self._standing_in_block, range(BLOCK_SIZE)))
        if top == 1:
            top_keys = array(F.min(array_min(sort_keys)))
        else:
            top_keys = F.slice(
                sort_array(flatten(collect_list(sort_keys))), 1, top or self._candidates
            )
        return totals.groupBy(*key_cols).agg(
            array_remove(top_keys, expr(_MISSING_SENTINELS[self.score_type])).alias(
                "ranking"
            )
        )

    def vectors(self) -> DataFrame:
        """Return a lookup of each ``cue``, its candidate index ``number`` and its zero-filled score ``vector``."""
        scores = expr(
            f"array({', '.join(f'coalesce(s{i}, 0L)' for i in range(BLOCK_SIZE))})"
        )
        scores_by_block = map_from_entries(collect_list(struct("block", scores)))
        zeros = array_repeat(lit(0).cast(self.score_type), BLOCK_SIZE)
        block_starts = sequence(lit(0), lit(self._candidates), lit(BLOCK_SIZE))
        padded = flatten(
            transform(
                block_starts,
                lambda block: coalesce(try_element_at("by_block", block), zeros),
            )
        )
        grouped = self._blocks.groupBy("cue").agg(
            F.max("number").alias("number"), scores_by_block.alias("by_block")
        )
        return materialize_lookup(
            grouped.select(
                "cue", "number", F.slice(padded, 1, self._candidates).alias("vector")
            )
        )

    def with_name(self, rows: DataFrame, number: Column, output_col: str) -> DataFrame:
        """Look up the name of the candidate at index ``number`` and add it as ``output_col``."""
        names = self._blocks.select("number", "cue").toDF("_number", output_col)
        return (
            rows.withColumn("_number", number)
            .join(names, "_number", "left")
            .drop("_number")
        )

    def standing(self, score: Column, number: Column) -> Column:
        """Encode a candidate's total score and index as a sort key."""
        return number - score * 2**self._bits

    def score(self, sort_key: Column) -> Column:
        """Decode the total score from a sort key."""
        if self.score_type == _NARROW:
            return -shiftright(sort_key, self._bits)
        return ((self.number(sort_key) - sort_key) / 2**self._bits).cast(_WIDE)

    def number(self, sort_key: Column) -> Column:
        """Decode the candidate index from a sort key."""
        return pmod(sort_key, lit(2**self._bits)).cast("int")

    def _standing_in_block(self, offset: int) -> Column:
        is_available = f"coalesce(taken, 0) & {2**offset} = 0"
        sentinel = _MISSING_SENTINELS[self.score_type]
        return expr(
            f"coalesce(if({is_available}, block + {offset} - s{offset} * {2**self._bits}, NULL), {sentinel})"
        )
