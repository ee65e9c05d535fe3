"""Tests for URL verdicts and the underlying Bloom filter cascade. All URLs are synthetic."""

import random

from pyspark.sql.functions import col

from draftlens.llm import queries, statements
from draftlens.llm.cascade import BloomFilterCascade
from draftlens.llm.urls import BLOCK, RULES_SCHEMA, apply_url_rules
from tests.llm.support import (
    run_statement,
    has_python_operator,
    with_conflicting_columns,
)
from tests.support import sort_rows, get_physical_plan, rows, get_sample_dir

PAGES_SCHEMA = "page_id BIGINT, url STRING"


def test_sample_verdicts_match_reference_sql_without_join_or_shuffle(
    spark, saved_plans
):
    verdicts_df = queries.url_verdicts(spark, get_sample_dir("sf0.01"))
    assert rows(verdicts_df) == sort_rows(run_statement(statements.URL_VERDICTS_SQL))
    plan = get_physical_plan(verdicts_df)
    assert "Join" not in plan and "Exchange" not in plan and "html" not in plan
    assert not has_python_operator([plan, *saved_plans])


def test_cascade_is_exact_despite_first_level_false_positives(spark):
    universe_df = spark.range(30_000).select(
        "id", col("id").cast("string").alias("key")
    )
    cascade = BloomFilterCascade.build(
        universe_df.filter("id % 10 = 0"), universe_df.union(universe_df), 3_000, 30_000
    )
    key = col("key")
    assert (
        len(cascade.levels) >= 3
        and universe_df.filter(cascade.levels[0].may_contain(key)).count() > 3_500
    )
    assert rows(universe_df.filter(cascade.contains(key)), "id") == [
        (i,) for i in range(0, 30_000, 10)
    ]
    assert 64 * sum(len(level.words) for level in cascade.levels) < 12 * 3_000


def test_handles_edge_case_urls(frame):
    long_path = "/en/" + "a" * 200_000
    expected = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "http://example.com": ("example.com", "", None, "allow"),
        "http://example.com?x=/en/": ("example.com", "", None, "allow"),
        "HTTP://A.Example.COM/en/1?q#f": (
            "a.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "x://m.www.example.com/en/#/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "://É.net/fr/\nhttp://b.com/": (
            "É.net",
            "/fr/\nhttp://b.com/",
            "net/fr/",
            "block",
        ),
        "http://a.net:80/fr/": ("a.net:80", "/fr/", None, "allow"),
        "http://net/es/": ("net", "/es/", "net/es/", "block"),
        f"http://example.com{long_path}": (
            "example.com",
            long_path,
            "example.com/en/",
            "block",
        ),
    }
    pages = [*enumerate(expected), (None, "http://net/es/"), (None, "http://net/es/")]
    verdicts_df = apply_url_rules(
        with_conflicting_columns(frame(PAGES_SCHEMA, pages)),
        frame(RULES_SCHEMA, queries.URL_RULES),
    )
    assert rows(verdicts_df) == sort_rows(
        (page_id, *expected[url]) for page_id, url in pages
    )


def test_handles_tied_and_malformed_rules(frame):
    rules = [
        ("A.org", None, "allow"),
        ("org", "x", "block"),
        ("b.org", "/", "allow"),
        ("b.org", "/", "block"),
    ]
    rules += [(None, "/", "block"), ("c.org", "/", None), ("c.org", "/", "maybe")]
    pages_df = frame(
        PAGES_SCHEMA,
        enumerate(
            ["http://a.org/x", "http://b.org/", "http://c.org/", "http://c.org/xy"]
        ),
    )
    verdicts_df = apply_url_rules(
        pages_df, frame(RULES_SCHEMA, rules), default="review"
    )
    assert rows(verdicts_df, "page_id", "rule", "verdict") == [
        (0, "a.org", "allow"),
        (1, "b.org/", "block"),
        (2, None, "review"),
        (3, "org/x", "block"),
    ]


def test_multi_pass_rule_matching_equals_brute_force(frame):
    rng = random.Random(0)

    def generate_host_and_path(max_parts):
        host = ".".join(rng.choices("abcde", k=rng.randint(2, max_parts)))
        return host, "/" + "".join(rng.choices("xyz", k=rng.randrange(max_parts)))

    rules = {
        generate_host_and_path(3): rng.choice(["allow", "block"]) for _ in range(150)
    }
    pages = [generate_host_and_path(4) for _ in range(1_000)]

    def reference_verdict(host, path):
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        longest_match = max(
            matching_rules,
            key=lambda rule: (len("".join(rule)), len(rule[0])),
            default=None,
        )
        return (
            ("".join(longest_match), rules[longest_match])
            if longest_match
            else (None, "allow")
        )

    rules_df = frame(
        RULES_SCHEMA, [(*rule, verdict) for rule, verdict in rules.items()]
    )
    verdicts_df = apply_url_rules(
        frame(PAGES_SCHEMA, enumerate(f"s://{host}{path}" for host, path in pages)),
        rules_df,
        rules_per_pass=80,
    )
    assert rows(verdicts_df) == [
        (page_id, *page, *reference_verdict(*page))
        for page_id, page in enumerate(pages)
    ]


def test_handles_empty_tables(frame):
    assert (
        rows(
            apply_url_rules(
                frame(PAGES_SCHEMA, []), frame(RULES_SCHEMA, queries.URL_RULES)
            )
        )
        == []
    )
    assert rows(
        apply_url_rules(
            frame(PAGES_SCHEMA, [(1, "s://a/")]), frame(RULES_SCHEMA, []), BLOCK
        )
    ) == [(1, "a", "/", None, BLOCK)]
