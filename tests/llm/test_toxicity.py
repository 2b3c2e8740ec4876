"""Tests for the toxicity classifier chain, including held-out accuracy. All toxic words here are synthetic."""

import random
from unittest import mock

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from basketlens.llm import queries, toxicity
from basketlens.llm.toxicity import (
    ChainSettings,
    CategoryModel,
    classify,
    fit_classifier_chain,
)
from basketlens.sources.small import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    make_documents_df,
    random_text,
    read_sample_rows,
    read_sample_texts,
    with_colliding_columns,
)
from tests.support import collect_sorted_tuples

CATEGORIES = ["insult", "threat", "severe"]
FAST_CHAIN_SETTINGS = ChainSettings(n_folds=2, max_iterations=15)


def make_labels_df(spark, rows):
    return create_small_dataframe(
        spark, rows, "doc_id long, insult int, threat int, severe int"
    )


def test_chain_predicts_held_out_documents_and_uses_earlier_categories(spark):
    rng, texts, true_labels = random.Random(6), {}, {}
    for doc_id in range(900):
        is_insult = rng.random() < 0.4
        is_threat = rng.random() < 0.4
        toxic_words = [f"Blorp{rng.randrange(10)}!"] * is_insult + [
            f"zap{rng.randrange(10)}"
        ] * is_threat
        texts[doc_id], true_labels[doc_id] = " ".join(
            [random_text(doc_id, 20, 300), *toxic_words]
        ), (is_insult, is_threat, is_insult and is_threat)
    labels_df = make_labels_df(
        spark, [(doc_id, *map(int, true_labels[doc_id])) for doc_id in range(600)]
    )
    chain = fit_classifier_chain(
        make_documents_df(spark, texts), labels_df, CATEGORIES, FAST_CHAIN_SETTINGS
    )
    predictions = collect_by_doc_id(
        classify(make_documents_df(spark, texts), chain),
        *(f"is_{name}" for name in CATEGORIES),
    )
    assert (
        np.mean(
            [predictions[doc_id] == true_labels[doc_id] for doc_id in range(600, 900)]
        )
        > 0.97
    )
    # Each earlier model condenses many word features into one score, so the last model relies on the first two.
    assert chain[-1].earlier["insult"] > 1 and chain[-1].earlier["threat"] > 1


def make_toxic_corpus():
    """Return a corpus where every fourth text has one of 15 synthetic insults, and a long insult padded with other words."""
    texts = {
        doc_id: random_text(doc_id, 20, 300)
        + f" blorp{doc_id % 15}" * (doc_id % 4 == 0)
        for doc_id in range(900)
    }
    return texts, " ".join(["blorp0", *(f"filler{i}" for i in range(1_500))])


@pytest.mark.parametrize("ending", ["", " reply{}"], ids=["exact", "near"])
def test_detects_all_insults_when_long_duplicates_are_a_third_of_training_set(
    spark, ending
):
    texts, long_text = make_toxic_corpus()
    duplicates = {
        doc_id: long_text + ending.format(doc_id) for doc_id in range(1_000, 1_300)
    }
    labels_df = make_labels_df(
        spark,
        [
            (doc_id, int(doc_id % 4 == 0 or doc_id in duplicates), 0, 0)
            for doc_id in [*range(600), *duplicates]
        ],
    )
    docs_df = make_documents_df(spark, texts | duplicates)
    predictions = collect_by_doc_id(
        classify(docs_df, fit_classifier_chain(docs_df, labels_df, ["insult"])),
        "is_insult",
    )
    assert [doc_id for doc_id in range(600, 900) if predictions[doc_id]] == list(
        range(600, 900, 4)
    )
    assert all(predictions[doc_id] for doc_id in duplicates)


def test_duplicates_do_not_add_weight_or_count_toward_sample_limit(spark):
    texts, _ = make_toxic_corpus()
    duplicates = dict.fromkeys(range(1_000, 1_300), texts[0])
    docs_df = make_documents_df(spark, texts | duplicates)

    def fit_and_score(train_ids):
        labels_df = make_labels_df(
            spark, [(doc_id, int(doc_id % 4 == 0), 0, 0) for doc_id in train_ids]
        )
        return collect_by_doc_id(
            classify(
                docs_df,
                fit_classifier_chain(
                    docs_df, labels_df, ["insult"], ChainSettings(max_labelled=200)
                ),
            ),
            "p_insult",
        )

    assert fit_and_score([*range(200), *duplicates]) == pytest.approx(
        fit_and_score(range(200))
    )


def test_large_vocabulary_is_not_truncated(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "_WORDS_PER_TASK", 2_000)
    texts = {
        doc_id: f"blorp{doc_id % 700}" if doc_id < 1_400 else f"kind{doc_id % 700}"
        for doc_id in range(7_000)
    }
    docs_df = make_documents_df(
        spark, {doc_id: f"{text} note{doc_id}" for doc_id, text in texts.items()}
    ).repartition(4)
    [model] = fit_classifier_chain(
        docs_df,
        make_labels_df(
            spark, [(doc_id, int(doc_id < 1_400), 0, 0) for doc_id in texts]
        ),
        ["insult"],
    )
    assert collect_by_doc_id(
        classify(make_documents_df(spark, texts), [model]), "is_insult"
    ) == {doc_id: doc_id < 1_400 for doc_id in texts}
    assert np.count_nonzero(model.weights) == 700 + 700 + 7_000


def reference_log_ratios(doc_term_matrix, is_positive):
    """Compute damped log ratios from a binary document-term matrix. Chi-squared is n times the squared correlation."""
    positive_freq, negative_freq = (
        doc_term_matrix[mask].mean(axis=0) + 1 / is_positive.sum()
        for mask in (is_positive, ~is_positive)
    )
    chi_squared = (
        len(doc_term_matrix)
        * np.array(
            [np.corrcoef(column, is_positive)[0, 1] for column in doc_term_matrix.T]
        )
        ** 2
    )
    return (
        np.abs(np.log(positive_freq / negative_freq))
        * chi_squared
        / (chi_squared + 2 * np.log(doc_term_matrix.shape[1]))
    )


def test_category_model_matches_mllib_logistic_regression(spark):
    texts = {doc_id: random_text(doc_id, 8, 30) for doc_id in range(300)}
    docs_df = make_documents_df(spark, texts)
    labels_df = make_labels_df(
        spark,
        [
            (doc_id, int(("w7" in text) != (doc_id % 5 == 0)), 0, 0)
            for doc_id, text in texts.items()
        ],
    )
    [model] = fit_classifier_chain(
        docs_df, labels_df, ["insult"], ChainSettings(penalty=0.01)
    )
    vectorizer = CountVectorizerModel.from_vocabulary(
        [f"w{i}" for i in range(30)], "words", "holds", binary=True
    )
    train_df = vectorizer.transform(
        docs_df.join(labels_df, "doc_id").withColumn("words", F.split("text", " "))
    ).coalesce(1)
    doc_ids, labels, doc_term_matrix = map(
        np.array,
        zip(*train_df.select("doc_id", "insult", vector_to_array("holds")).collect()),
    )
    # Rotation leaves L2-regularized predictions unchanged and balances the feature scales so that MLlib converges.
    rotation = np.linalg.qr(np.random.default_rng(0).normal(size=(30, 30))).Q
    features = (
        doc_term_matrix * reference_log_ratios(doc_term_matrix, labels == 1)
    ) @ rotation
    train_df = create_small_dataframe(
        spark,
        zip(doc_ids, labels, features),
        "doc_id long, insult int, features array<double>",
    )
    train_df = train_df.withColumn("features", array_to_vector("features")).coalesce(1)
    mllib_model = LogisticRegression(
        labelCol="insult", regParam=0.01, standardization=False
    ).fit(train_df)
    expected = collect_by_doc_id(
        mllib_model.transform(train_df), vector_to_array("probability")[1]
    )
    assert collect_by_doc_id(classify(docs_df, [model]), "p_insult") == pytest.approx(
        expected, abs=0.005
    )


def test_later_models_train_on_out_of_fold_probabilities(spark):
    rng = random.Random(7)
    docs_df = make_documents_df(
        spark, {doc_id: random_text(doc_id, 40, 1_000) for doc_id in range(200)}
    )
    random_labels_df = make_labels_df(
        spark, [(doc_id, *[rng.randrange(2)] * 3) for doc_id in range(200)]
    )
    original_fit_link = toxicity._fit_link
    out_of_fold_correct = []

    def spy_fit_link(train_df, word_counts, categories, *args):
        if len(categories) == 1:
            return original_fit_link(train_df, word_counts, categories, *args)
        out_of_fold_correct.extend(
            train_df.selectExpr("int(p_insult > 0.5) = targets[0]").collect()
        )
        return CategoryModel(categories[-1], 0.0)

    with mock.patch.object(toxicity, "_fit_link", spy_fit_link):
        chain = fit_classifier_chain(
            docs_df,
            random_labels_df,
            CATEGORIES[:2],
            ChainSettings(n_folds=2, max_iterations=8),
        )
    scored_df = classify(docs_df, chain, threshold=0.5).join(random_labels_df, "doc_id")
    train_accuracy = scored_df.selectExpr("avg(int(int(is_insult) = insult))").first()[
        0
    ]
    assert (
        train_accuracy > 0.95
        and len(out_of_fold_correct) == 200
        and np.mean(out_of_fold_correct) < 0.65
    )


def test_query_scores_every_document(spark, data_dir):
    predictions = collect_by_doc_id(
        queries.toxicity_scores(spark, data_dir), "is_toxic", "is_spam"
    )
    assert predictions.keys() == read_sample_texts(data_dir).keys()
    labels = read_sample_rows(data_dir, "labels")
    assert (
        np.mean(
            [
                predictions[row["doc_id"]] == (row["toxic"], 1 - row["quality"])
                for row in labels
            ]
        )
        > 0.95
    )


def test_edge_case_rows_and_labels(spark, odd_docs):
    label_rows = [
        (1, 0, 1, None),
        (4, 0, 1, None),
        (5, 1, 1, None),
        (5, 0, None, None),
        (None, 1, 1, 1),
        (99, 1, 0, 1),
    ]
    chain = fit_classifier_chain(
        odd_docs,
        with_colliding_columns(make_labels_df(spark, label_rows)),
        CATEGORIES,
        FAST_CHAIN_SETTINGS,
    )
    scored_rows = collect_sorted_tuples(
        classify(odd_docs, chain), "doc_id", "p_insult", "p_threat", "p_severe"
    )
    p_insult = {doc_id: probability for doc_id, probability, *_ in scored_rows}
    # Predictions for the three labelled documents average to the base rate, and words seen in only one are still learned.
    assert np.mean([p_insult[1], p_insult[4], p_insult[5]]) == pytest.approx(
        1 / 3, abs=1e-3
    )
    assert (
        p_insult[4] < p_insult[1] < FAST_CHAIN_SETTINGS.threshold < p_insult[5]
        and p_insult[1] < p_insult[None] < p_insult[5]
    )
    assert [p_insult[doc_id] for doc_id in (-7, 2, 3, 6)] == [p_insult[1]] * 4
    assert [row[2:] for row in scored_rows] == [(1, 0)] * len(EDGE_CASE_ROWS)


def test_empty_tables(spark, no_docs):
    assert classify(
        no_docs,
        fit_classifier_chain(
            no_docs, make_labels_df(spark, []), CATEGORIES[:2], FAST_CHAIN_SETTINGS
        ),
    ).isEmpty()
