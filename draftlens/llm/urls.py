"""URL allowlists and blocklists, applied with Bloom filter cascades instead of a join.

A URL's *keys* are the combinations of host suffix and path prefix that a rule could match. Each cascade is
built against the keys of all pages, so it has no false positives on them. Pages are neither joined nor
shuffled, and millions of rules take only a few megabytes to ship to the executors.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    bool_or,
    call_function,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    greatest,
    isnull,
    left,
    length,
    lit,
    pmod,
    regexp_extract,
    regexp_replace,
    size,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from draftlens.functions.columns import evaluate_once
from draftlens.llm.cascade import BloomFilterCascade
from draftlens.llm.frames import array_literal
from draftlens.scaling.workspace import materialize, materialize_with_metrics

RULES_SCHEMA = "host STRING, path STRING, verdict STRING"
ALLOW, BLOCK = "allow", "block"

# Maximum number of rules per cascade. This caps its size at about 10 MB, even with a trillion keys.
RULES_PER_PASS = 2_000_000

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_RULE_MATCH_TYPE = (
    "struct<length: int, host_length: int, rule: string, blocks: boolean>"
)


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    rules_per_pass: int = RULES_PER_PASS,
) -> DataFrame:
    """Return ``(page_id, host, path, rule, verdict)`` for each ``(page_id, url)`` row of ``pages``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters lower-cased. The
    path follows it and ends at ``?`` or ``#``. A ``(host, path, verdict)`` rule matches its host and all subdomains
    if its path is a prefix of the page's path. The longest match wins; unmatched pages get ``default`` and a
    null ``rule``. Lists longer than ``rules_per_pass`` are applied in multiple passes with the same result.

    - Null or empty URLs, and URLs without ``://``, have an empty host and path. Long URLs are not truncated.
    - Ties on rule length go to the longer host. A rule listed with both verdicts blocks.
    - A null rule path is treated as empty, and a missing leading slash is added. Rules without a host or with
      a verdict other than "allow" or "block" are ignored.
    - Duplicate pages and null ids are preserved. Empty input gives an empty result.
    """
    rules, metrics = materialize_with_metrics(
        _deduplicate_rules(rules), rules=count("*")
    )
    url = coalesce(col("url").cast("string"), lit(""))
    parsed_pages = pages.select(
        "page_id",
        _lower_ascii(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
        lit(None).cast(_RULE_MATCH_TYPE).alias("fit"),
    )
    page_count = pages.count()
    num_passes = math.ceil(metrics["rules"] / rules_per_pass)
    for pass_index in range(num_passes):
        pass_rules = rules.filter(pmod(xxhash64("key"), lit(num_passes)) == pass_index)
        parsed_pages = _with_best_rule_match(
            materialize(parsed_pages) if pass_index else parsed_pages,
            page_count,
            pass_rules,
        )
    verdict = (
        when(isnull("fit"), default).when(col("fit.blocks"), BLOCK).otherwise(ALLOW)
    )
    return parsed_pages.select(
        "page_id", "host", "path", "fit.rule", verdict.alias("verdict")
    )


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    """Return one row per rule ``key``, with its host label count (``labels``), ``path_length`` and ``blocks`` flag."""
    host = _lower_ascii(col("host"))
    path = regexp_replace(coalesce("path", lit("")), "^(?=[^/])", "/")
    shape_cols = size(split(host, r"\.")).alias("labels"), length(path).alias(
        "path_length"
    )
    valid_rules = rules.filter((col("host") != "") & col("verdict").isin(ALLOW, BLOCK))
    grouped = valid_rules.groupBy(concat(host, path).alias("key"), *shape_cols)
    return grouped.agg(bool_or(col("verdict") == BLOCK).alias("blocks"))


def _with_best_rule_match(
    pages: DataFrame, page_count: int, rules: DataFrame
) -> DataFrame:
    """Update each page's best match (the ``fit`` column) if ``rules`` contains a better one."""
    count_cols = count("*").alias("rules"), count_if("blocks").alias("blocking")
    shapes = rules.groupBy("labels", "path_length").agg(*count_cols).collect()
    if not shapes:
        return pages
    keys = zip_with(
        array_literal((shape.labels for shape in shapes), "int"),
        array_literal((shape.path_length for shape in shapes), "int"),
        lambda num_labels, path_length: concat(
            _host_suffix(col("host"), num_labels), left("path", path_length)
        ),
    )
    rule_count = sum(shape.rules for shape in shapes)
    blocking_count = sum(shape.blocking for shape in shapes)
    rule_filter = BloomFilterCascade.build(
        rules,
        pages.select(explode(keys).alias("key")),
        rule_count,
        page_count * len(shapes),
    )
    block_filter = BloomFilterCascade.build(
        rules.filter("blocks"), rules, blocking_count, rule_count
    )

    def build_match(key: Column) -> Column:
        return struct(
            length(key),
            length(substring_index(key, "/", 1)),
            key,
            block_filter.contains(key),
        ).cast(_RULE_MATCH_TYPE)

    best_match = array_max(
        transform(F.filter(keys, lambda key: rule_filter.contains(key)), build_match)
    )
    return pages.select(
        "page_id",
        "host",
        "path",
        evaluate_once(greatest("fit", best_match)).alias("fit"),
    )


def _host_suffix(host: Column, num_labels: Column) -> Column:
    return call_function("substring_index", host, lit("."), -num_labels)


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
