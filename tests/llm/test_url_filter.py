"""Tests for URL filtering, checked against brute-force rule matching. All URLs defined here are synthetic."""

import random
import re

import pytest

from basketlens.llm import queries, sql
from basketlens.llm.url_filter import apply_url_rules
from basketlens.sources.small import create_small_dataframe
from tests.llm.support import with_colliding_columns
from tests.support import collect_sorted_tuples, assert_same_rows, run_sql


def judged(spark, pages, rules, **options):
    pages = with_colliding_columns(
        create_small_dataframe(spark, pages, "page_id long, url string")
    )
    return apply_url_rules(
        pages,
        create_small_dataframe(
            spark, rules, "host string, path string, verdict string"
        ),
        **options,
    )


def reference_url_verdict(url, rules):
    host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
    matching_rules = [
        (len(rule_host + path_prefix), len(rule_host), rule_host + path_prefix, verdict)
        for rule_host, path_prefix, verdict in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(path_prefix)
    ]
    return (host, path, *max(matching_rules, default=(0, 0, None, "allow"))[2:])


def test_nested_rules_match_brute_force_across_range_partitions_with_hot_url(
    spark, with_options, tiny_limits
):
    with_options(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "23",
        }
    )
    rng = random.Random(1)

    def random_host_and_path():
        host_labels = rng.choices(["a", "ab", "a-b", "é"], k=rng.randint(1, 4))
        path_chars = rng.choices("/x🌶", k=4)
        return ".".join(host_labels), ("/" + "".join(path_chars))[: rng.randint(0, 5)]

    rules = [
        (*random_host_and_path(), rng.choice(["allow", "block"])) for _ in range(80)
    ]
    urls = ["http://" + "".join(random_host_and_path()) for _ in range(1_000)] + [
        "http://ab.a/x"
    ] * 500
    expected = [
        (page_id, *reference_url_verdict(url, rules))
        for page_id, url in enumerate(urls)
    ]
    assert collect_sorted_tuples(judged(spark, enumerate(urls), rules)) == expected
    assert len({row[3] for row in expected}) > 30


def test_edge_case_urls_and_rules(spark):
    rules = [
        ("Shop.test", None, "block"),
        ("shop.test", "/ok", "allow"),
        (None, "/", "block"),
        ("test", "/", None),
    ]
    pages = [
        (None, "https://user:pw@WWW.Shop.Test.:8080?q=/ok"),
        (1, None),
        (2, "shop.test/no-scheme"),
        (3, "x://shop.test/ok#://other"),
        (3, "x://shop.test/ok#://other"),
        (4, "://MYSHOP.TESTÉ/" + "a" * 100_000),
    ]
    assert collect_sorted_tuples(judged(spark, pages, rules, default="review")) == [
        (None, "www.shop.test", "", "shop.test", "block"),
        (1, "", "", None, "review"),
        (2, "", "", None, "review"),
        *[(3, "shop.test", "/ok", "shop.test/ok", "allow")] * 2,
        (4, "myshop.testÉ", "/" + "a" * 100_000, None, "review"),
    ]


@pytest.mark.parametrize("pages", [[], [(1, "http://a.test/")]])
def test_allows_all_pages_without_rules(spark, pages):
    assert collect_sorted_tuples(judged(spark, pages, []), "rule", "verdict") == [
        (None, "allow")
    ] * len(pages)


def test_query_matches_reference_sql(spark, data_dir, built_in_only):
    verdicts_df = built_in_only(queries.url_verdicts(spark, data_dir))
    assert_same_rows(verdicts_df.toArrow(), run_sql(data_dir, sql.URL_VERDICTS))
