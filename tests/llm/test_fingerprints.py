"""Tests for multiset fingerprints: equality, incremental updates and similarity estimation."""

import pytest
from pyspark.sql import functions as F

from basketlens.llm.fingerprints import (
    FINGERPRINT_DTYPE,
    delete_paragraphs,
    compute_fingerprint,
    insert_paragraphs,
    estimate_similarity,
)
from basketlens.sources.small import create_small_dataframe
from tests.llm.support import LONG_TEXT, EDGE_CASE_ROWS


def evaluate_on_pairs(spark, pairs, *columns):
    return (
        create_small_dataframe(spark, pairs, "a string, b string")
        .select(*columns)
        .collect()
    )


def make_paragraphs(start, stop):
    return "\n".join(f"Paragraph {i}" for i in range(start, stop))


def test_fingerprints_match_only_for_equal_paragraph_multisets(spark):
    equal_pairs = [
        ("x\ny\nx", "y\n\nx\nx\n"),
        (None, "\n"),
        (LONG_TEXT, "\n".join(reversed(LONG_TEXT.split("\n")))),
    ]
    unequal_pairs = [
        ("x\ny", "x\ny\nx"),
        ("x\ny", "xy"),
        ("x", "X"),
        ("x\n" * 2**16, ""),
    ]
    results = evaluate_on_pairs(
        spark,
        equal_pairs + unequal_pairs,
        compute_fingerprint(F.col("a")) == compute_fingerprint(F.col("b")),
    )
    assert [is_equal for (is_equal,) in results] == [True] * len(equal_pairs) + [
        False
    ] * len(unequal_pairs)


def test_incremental_update_matches_full_recompute(spark):
    pairs = [("x\ny", "y\nz"), (None, "x"), ("x", None), (LONG_TEXT, "x\n" * 40_000)]
    before = compute_fingerprint(F.col("a"))
    after = compute_fingerprint(F.concat_ws("\n", "a", "b"))
    checks = [
        insert_paragraphs(before, F.col("b")) == after,
        delete_paragraphs(after, F.col("b")) == before,
    ]
    checks.append(insert_paragraphs(F.lit(None).cast("binary"), F.col("a")) == before)
    assert evaluate_on_pairs(spark, pairs, *checks) == [(True, True, True)] * len(pairs)


def test_similarity_approximates_paragraph_jaccard_index(spark):
    shifts = [0, 5, 20, 50, 100]
    pairs = [
        (make_paragraphs(0, 100), make_paragraphs(shift, shift + 100))
        for shift in shifts
    ] + [(None, ""), ("x", "")]
    similarities = [
        row[0]
        for row in evaluate_on_pairs(
            spark,
            pairs,
            estimate_similarity(
                compute_fingerprint(F.col("a")), compute_fingerprint(F.col("b"))
            ),
        )
    ]
    assert similarities == pytest.approx(
        [(100 - shift) / (100 + shift) for shift in shifts] + [1, 0], abs=0.1
    )
    assert similarities[0] == 1 and min(similarities) >= 0


def test_edge_case_rows(odd_docs, no_docs):
    actual = [
        row[0] for row in odd_docs.select(compute_fingerprint(F.col("text"))).collect()
    ]
    assert (
        len(actual) == len(EDGE_CASE_ROWS)
        and actual[0] == actual[1] == bytes(FINGERPRINT_DTYPE.itemsize)
        and actual[4] == actual[5]
    )
    assert no_docs.select(compute_fingerprint(F.col("text"))).collect() == []
