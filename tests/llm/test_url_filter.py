"""Tests for the URL rule digest index against brute-force matching. Hosts and rules are synthetic."""

from __future__ import annotations

import random

import duckdb
import pytest

from tests.llm.corpora import collect_sorted_records
from tests.support import assert_same_rows
from threatsift.llm import queries
from threatsift.llm.url_filter import VERDICTS, build_rule_index
from threatsift.runtime import create_literal_df

RULES = "host string, path string, verdict string"
PAGES = "page_id long, url string"


@pytest.mark.parametrize(
    "digest_bits", [64, 3], ids=["full digests", "colliding digests"]
)
def test_applies_longest_matching_rule(spark, digest_bits):
    rng = random.Random(0)

    def generate_address(max_length: int) -> tuple[str, str]:
        host = ".".join(
            rng.choices(["a", "b", "ab", "é"], k=rng.randint(1, max_length))
        )
        return host, "".join(
            ["/", *rng.choices("xé/", k=max_length)][: rng.randint(0, max_length)]
        )

    rules = {generate_address(3): rng.choice(VERDICTS) for _ in range(40)}
    addresses = [generate_address(5) for _ in range(600)]
    rules_df = create_literal_df(
        spark, [(*rule, verdict) for rule, verdict in rules.items()], RULES
    )
    pages = create_literal_df(
        spark, enumerate(f"s://{h}{p}?q=/x" for h, p in addresses), PAGES
    )
    index = build_rule_index(rules_df, rules_per_shard=15, digest_bits=digest_bits)
    assert len(index.files) > 1

    for row, (host, path) in zip(
        collect_sorted_records(index.judge(pages), "page_id"), addresses, strict=True
    ):
        matches = [
            (h, p)
            for h, p in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        best_match = max(
            matches, key=lambda rule: (len("".join(rule)), len(rule[0])), default=None
        )
        assert (row["host"], row["path"]) == (host, path)
        assert (row["rule"], row["verdict"]) == (
            best_match and "".join(best_match),
            rules.get(best_match, "allow"),
        )


def test_handles_edge_case_urls_rules_and_conflicting_columns(spark):
    rules = [
        ("Bad.test", None, "allow"),
        ("bad.test", "", "block"),
        ("test", "ads", "block"),
    ]
    rules += [
        (None, "/", "block"),
        ("", "", "block"),
        ("test", "/", None),
        ("test", "/", "maybe"),
    ]
    expected_by_url = {
        None: ("", "", None, "allow"),
        "bad.test/x": ("", "", None, "allow"),
        "http://WWW.BAD.test#/x": ("www.bad.test", "", "bad.test", "block"),
        "http://notbad.test/?u=://bad.test": ("notbad.test", "/", None, "allow"),
        "://É.test/ads\n"
        + "x" * 10**6: ("É.test", "/ads\n" + "x" * 10**6, "test/ads", "block"),
    }
    rows = [(None, url, "clash", "clash") for url in expected_by_url] * 2
    pages = create_literal_df(spark, rows, f"{PAGES}, host string, verdict string")
    index = build_rule_index(create_literal_df(spark, rules, RULES))
    actual = (
        index.judge(pages).select("url", "host", "path", "rule", "verdict").collect()
    )
    assert [row[1:] for row in actual] == [
        expected_by_url[row.url] for row in actual
    ] and len(actual) == 10
    assert index.judge(pages.limit(0)).collect() == []


def test_uses_default_verdict_without_rules(spark):
    index = build_rule_index(create_literal_df(spark, [], RULES))
    result = index.judge(
        create_literal_df(spark, [(1, "http://a.test/")], PAGES), default="block"
    )
    assert result.select("rule", "verdict").collect() == [(None, "block")]


def test_rejects_index_exceeding_size_limit(spark):
    with pytest.raises(ValueError, match="bytes"):
        build_rule_index(
            create_literal_df(spark, queries.URL_RULES, RULES), max_index_bytes=10
        )


def test_sample_page_verdicts_match_reference_sql(spark, medium_site):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{medium_site}/pages.parquet").create_view("pages")
        expected = conn.sql(queries.URL_VERDICTS_SQL).to_arrow_table()
    assert_same_rows(queries.url_verdicts(spark, medium_site).toArrow(), expected)
