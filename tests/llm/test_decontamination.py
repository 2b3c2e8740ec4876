"""Tests for positional index phrase search, checked against a brute-force scan, and for contamination detection."""

import random
from collections import Counter

import pytest

from basketlens.llm import queries, sql
from basketlens.llm.decontamination import detect_contamination, drop_contaminated
from basketlens.llm.phrase_index import document_lengths, find_phrases, build_postings
from basketlens.sources.scratch import materialize
from basketlens.sources.small import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    random_text,
    with_colliding_columns,
)
from tests.support import collect_sorted_tuples, assert_same_rows, run_sql


def make_benchmark_df(spark, rows):
    return with_colliding_columns(
        create_small_dataframe(spark, rows, "item_id long, text string")
    )


@pytest.mark.parametrize("slop, large_phrases", [(0, False), (2, True)])
def test_phrase_search_matches_brute_force(spark, request, slop, large_phrases):
    if large_phrases:
        request.getfixturevalue("tiny_limits")
    rng = random.Random(8)
    corpus = {
        doc_id: random_text(doc_id, rng.randrange(200), 9).split()
        for doc_id in range(25)
    }
    phrases = [random_text(-i, 1 + i % 5, 10).split() for i in range(1, 30)]
    term_counts = Counter(word for words in corpus.values() for word in words)
    expected = []
    for phrase_id, terms in enumerate(phrases):
        anchor = terms.index(min(terms, key=term_counts.__getitem__))
        for doc_id, words in corpus.items():
            for start in (
                pos - anchor for pos, word in enumerate(words) if word == terms[anchor]
            ):
                distance = max(
                    min(
                        (
                            abs(pos - expected_pos)
                            for pos, word in enumerate(words)
                            if word == term
                        ),
                        default=99,
                    )
                    for expected_pos, term in enumerate(terms, start)
                )
                expected += [(phrase_id, doc_id, start, len(terms), distance)] * (
                    distance <= slop
                )

    postings_df = materialize(
        build_postings(
            make_documents_df(
                spark, {doc_id: " ".join(words) for doc_id, words in corpus.items()}
            )
        )
    )
    phrases_df = create_small_dataframe(
        spark, enumerate([*phrases, [], None]), "phrase_id long, terms array<string>"
    )
    assert collect_sorted_tuples(find_phrases(postings_df, phrases_df, slop)) == sorted(
        expected
    )
    assert collect_by_doc_id(document_lengths(postings_df), "n_words") == {
        doc_id: len(words) for doc_id, words in corpus.items()
    }


def test_contamination_matches_hand_computed_results(spark):
    item_words = [f"i{i}" for i in range(15)]
    passage = " ".join(item_words[:13])
    items = [
        (10, " ".join(item_words)),
        (9, passage),
        (9, passage),
        (2, "Éa_B"),
        (3, "..."),
        (4, None),
    ]
    texts = {
        1: ", ".join(item_words).upper(),
        2: f"{passage} {random_text(1, 247)}",
        3: f"{passage} {random_text(1, 248)}",
        4: " ".join(item_words[:12]),
        5: " ".join([*item_words[2:8], "um", *item_words[8:]]),
        6: "ÉA b, éa b; Éa\x00b",
    }
    result_df = detect_contamination(
        make_documents_df(spark, texts), make_benchmark_df(spark, items)
    )
    assert collect_by_doc_id(
        result_df, "n_words", "n_hit", "items", "near_items", "contaminated"
    ) == {
        1: (15, 15, ["10", "9"], [], True),
        2: (260, 13, ["10", "9"], [], True),
        3: (261, 13, ["10", "9"], [], False),
        4: (12, 0, [], [], False),
        5: (14, 0, [], ["10"], False),
        6: (6, 4, ["2"], [], True),
    }


def test_query_matches_reference_sql(spark, data_dir, built_in_only):
    actual = (
        built_in_only(queries.benchmark_contamination(spark, data_dir))
        .drop("n_near_items")
        .toArrow()
    )
    assert_same_rows(actual, run_sql(data_dir, sql.BENCHMARK_CONTAMINATION))
    assert any(actual["contaminated"].to_pylist())


def test_edge_case_rows(spark, odd_docs):
    benchmark_df = make_benchmark_df(
        spark, [(None, "same row"), (1, EDGE_CASE_TEXTS[4][:2_000]), (2, "")]
    )
    clean_df = drop_contaminated(odd_docs, benchmark_df)
    assert clean_df.columns == odd_docs.columns
    assert collect_by_doc_id(clean_df, "text") == {
        doc_id: text for doc_id, text in EDGE_CASE_TEXTS.items() if doc_id != 5
    }


def test_empty_tables(spark, no_docs):
    assert detect_contamination(
        no_docs, make_benchmark_df(spark, [(1, "some words")])
    ).isEmpty()
    result_df = detect_contamination(
        make_documents_df(spark, {1: "some words", 2: None}),
        make_benchmark_df(spark, []),
    )
    assert collect_sorted_tuples(result_df) == [
        (1, 2, 0, [], [], False),
        (2, 0, 0, [], [], False),
    ]
