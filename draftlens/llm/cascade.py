"""Bloom filter cascades: exact set membership as a plain column expression.

The first level encodes the member keys. The second encodes the false positives of the first, the third
encodes the member keys that are false positives of the second, and so on until a level has no false
positives. Lookups are then exact for every key used to build the cascade (Larisch et al., "CRLite", 2017).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    count,
    explode,
    forall,
    getbit,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from draftlens.llm.frames import array_literal
from draftlens.scaling.workspace import materialize_with_metrics

# Target false positive rate for every level after the first.
DEEP_LEVEL_FALSE_POSITIVE_RATE = 1 / 16

WORD_BITS = 64


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter over strings, stored as 64-bit words."""

    words: tuple[int, ...]
    hashes: int
    seed: int

    @classmethod
    def build(
        cls, keys_df: DataFrame, num_keys: int, false_positive_rate: float, seed: int
    ) -> BloomFilter:
        """Build a filter for the ``num_keys`` values of ``keys_df.key``, collecting only the bit array."""
        num_hashes = max(1, math.ceil(-math.log2(false_positive_rate)))
        words = [0] * math.ceil(num_keys * num_hashes / math.log(2) / WORD_BITS)
        exploded_df = keys_df.select(
            "key", explode(_hash_indices(num_hashes)).alias("number")
        )
        bit = _bit_index(col("key"), col("number"), seed, len(words))
        mask = call_function("shiftleft", lit(1).cast("long"), _bit_offset(bit))
        for word_index, value in (
            exploded_df.groupBy(_word_index(bit)).agg(bit_or(mask)).collect()
        ):
            words[word_index] = value
        return cls(tuple(words), num_hashes, seed)

    def may_contain(self, key: Column) -> Column:
        """Test whether ``key`` may be in the filter. False positives are possible, but false negatives are not."""
        words = array_literal(self.words, "bigint")

        def is_bit_set(hash_index: Column) -> Column:
            bit = _bit_index(key, hash_index, self.seed, len(self.words))
            return getbit(words[_word_index(bit)], _bit_offset(bit)) == 1

        return forall(_hash_indices(self.hashes), is_bit_set)


@dataclass(frozen=True)
class BloomFilterCascade:
    """An exact set membership test for keys from a known universe."""

    levels: tuple[BloomFilter, ...]

    @classmethod
    def build(
        cls,
        members_df: DataFrame,
        universe_df: DataFrame,
        member_count: int,
        universe_count: int,
    ) -> BloomFilterCascade:
        """Build a cascade that separates the distinct keys of ``members_df`` from the rest of ``universe_df``.

        Both inputs need a non-null ``key`` column. The universe may include member keys and duplicates, and
        is scanned once. ``universe_count`` may be an overestimate: it sets the first level's false positive
        rate so that there are fewer false positives than members. The cascade therefore uses about
        ``1.44 * log2(universe_count / member_count) + 5`` bits per member key.
        """
        levels: list[BloomFilter] = []
        include_df = members_df
        exclude_df = universe_df
        num_keys = member_count
        false_positive_rate = (
            member_count / max(universe_count, member_count, 1) / math.sqrt(2)
        )
        while num_keys:
            level = BloomFilter.build(
                include_df, num_keys, false_positive_rate, seed=len(levels)
            )
            false_positives_df = exclude_df.filter(
                level.may_contain(col("key"))
            ).select("key")
            if not levels:
                false_positives_df = false_positives_df.distinct().exceptAll(
                    members_df.select("key")
                )
            false_positives_df, metrics = materialize_with_metrics(
                false_positives_df, keys=count("*")
            )
            levels.append(level)
            include_df, exclude_df, num_keys, false_positive_rate = (
                false_positives_df,
                include_df,
                metrics["keys"],
                DEEP_LEVEL_FALSE_POSITIVE_RATE,
            )
        return cls(tuple(levels))

    def contains(self, key: Column) -> Column:
        """Test whether a key from the universe is a member. The first level that rejects it determines the result."""
        is_member = lit(False)
        for level in reversed(self.levels):
            is_member = level.may_contain(key) & ~is_member
        return is_member


def _hash_indices(num_hashes: int) -> Column:
    return sequence(lit(1), lit(num_hashes))


def _bit_index(key: Column, hash_index: Column, seed: int, num_words: int) -> Column:
    return pmod(xxhash64(lit(seed), hash_index, key), lit(num_words * WORD_BITS))


def _word_index(bit: Column) -> Column:
    return call_function("div", bit, lit(WORD_BITS)).cast("int")


def _bit_offset(bit: Column) -> Column:
    return (bit % WORD_BITS).cast("int")
