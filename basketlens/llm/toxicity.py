"""Score documents for several kinds of harmful content with a classifier chain (Read et al., 2011).

Each category has a logistic regression model whose features are the document's words and the predicted
probabilities of the preceding categories. Training uses out-of-fold predictions for those probabilities,
so downstream models weight them by how well they generalise to unseen text.

Every word in the labelled texts is a feature. Instead of feature selection, each word gets its own
regularisation strength, which decreases as the word's association with the category grows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.functions.matrices import from_matrix
from basketlens.llm.batches import release_memory
from basketlens.llm.corpus import (
    deduplicate_documents,
    sample_labelled_documents,
    unique_column_name,
)
from basketlens.llm.expressions import null_to_empty
from basketlens.llm.sparse_logistic import fit_logistic
from basketlens.session import run_concurrently
from basketlens.sources.scratch import scratch_tables

# A token is a run of letters and digits, or a run of symbols.
_TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+|[^\s\p{L}\p{M}\p{N}]+"
# Target number of words per training task, at 4 bytes each. Only affects speed and memory usage.
_WORDS_PER_TASK = 16 << 20


@dataclass(frozen=True)
class ChainSettings:
    # Maximum number of distinct labelled texts to train on.
    max_labelled: int = 30_000
    n_folds: int = 3
    # L2 (ridge) regularisation strength. Unlike lasso, ridge keeps words that merely co-occur with others.
    penalty: float = 3e-5
    # Maximum number of L-BFGS iterations. Training stops early on convergence.
    max_iterations: int = 300
    # Minimum probability to flag a document. At 0.25, a false negative costs three times as much as a false positive.
    threshold: float = 0.25
    seed: int = 0


@dataclass(frozen=True)
class CategoryModel:
    """Logistic regression model for one category, with weights for words and preceding categories' probabilities."""

    category: str
    intercept: float
    words: pa.Array = field(default_factory=lambda: pa.array([], pa.string()))
    weights: pa.Array = field(default_factory=lambda: pa.array([], pa.float64()))
    earlier: Mapping[str, float] = field(default_factory=dict)


@dataclass(frozen=True)
class _Vocabulary:
    """All words in the sample. Words occurring in exactly the same texts get equal weights, so are fitted as a group."""

    words: pa.Array
    groups: np.ndarray
    # Document frequency of each group, by category, fold and class.
    counts: np.ndarray


def classify(
    docs: DataFrame,
    chain: Sequence[CategoryModel],
    threshold: float = ChainSettings.threshold,
) -> DataFrame:
    """Return each row's doc_id with a probability ``p_<category>`` and a flag ``is_<category>`` per category.

    Texts are not truncated and no shuffle is needed. Null text is treated as empty. Duplicate rows
    and rows with a null id are scored normally, and extra columns are ignored.
    """
    scored = _add_probabilities(docs.select("doc_id", _words()), chain)
    flags = {
        f"is_{model.category}": F.col(f"p_{model.category}") >= threshold
        for model in chain
    }
    return scored.drop("words").withColumns(flags)


def fit_classifier_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    settings: ChainSettings = ChainSettings(),
) -> list[CategoryModel]:
    """Fit one model per category, in order. ``categories`` names the 0/1 columns of ``labels``.

    Texts are deduplicated, and conflicting labels resolve to the maximum. A null label excludes the text
    from that category only, and labels for unknown documents are ignored. A category with a single class
    always predicts that class, and one with no labels predicts 0. Ids are handled as in ``deduplicate_documents``.
    """
    spark = docs.sparkSession
    docs = deduplicate_documents(docs.select("doc_id", "text"))
    fold = F.pmod(F.xxhash64(F.lit(settings.seed), "text"), settings.n_folds)
    chain: list[CategoryModel] = []
    with scratch_tables(spark) as store:
        deduplicated_labels = store(
            _deduplicate_labels_by_text(docs, labels, categories)
        )
        sample = sample_labelled_documents(
            docs, deduplicated_labels, settings.max_labelled, settings.seed
        )
        rows = store(sample.select("doc_id", fold.alias("fold"), "targets", _words()))
        vocabulary = _build_vocabulary(rows, len(categories), settings.n_folds)
        release_memory()
        rows = store(_with_word_groups(rows, vocabulary))
        for index, category in enumerate(categories):
            fit = partial(
                _fit_link, rows, vocabulary, categories[: index + 1], settings
            )
            # The last model has no downstream models, so it needs no out-of-fold predictions.
            folds = range(settings.n_folds if category != categories[-1] else 0)
            model, *fold_models = run_concurrently(
                spark, [partial(fit, held_out) for held_out in (None, *folds)]
            )
            chain.append(model)
            if fold_models:
                scored_folds = [
                    _add_probabilities(
                        rows.filter(F.col("fold") == held_out), [fold_models[held_out]]
                    )
                    for held_out in folds
                ]
                rows = store(reduce(DataFrame.unionByName, scored_folds))
    return chain


def _words() -> Column:
    return F.array_distinct(
        F.regexp_extract_all(F.lower(null_to_empty("text")), F.lit(_TOKEN_PATTERN), 0)
    ).alias("words")


def _add_probabilities(rows: DataFrame, chain: Sequence[CategoryModel]) -> DataFrame:
    """Add ``p_<category>`` for each model. Rows must have distinct ``words`` and any upstream probabilities."""
    broadcast_weights = rows.sparkSession.sparkContext.broadcast(
        [(model.words, model.weights) for model in chain]
    )

    def sum_word_weights(words: pa.Array) -> pa.Array:
        encoded = pc.dictionary_encode(words.flatten())
        row_indices = pc.list_parent_indices(words).to_numpy()
        totals = np.zeros((len(words), len(broadcast_weights.value)))
        for index, (model_words, weights) in enumerate(broadcast_weights.value):
            word_weights = weights.take(
                pc.index_in(encoded.dictionary, model_words)
            ).fill_null(0.0)
            totals[:, index] = np.bincount(
                row_indices, word_weights.take(encoded.indices).to_numpy(), len(words)
            )
        release_memory()
        return from_matrix(totals)

    rows = rows.withColumn(
        "totals", F.arrow_udf(sum_word_weights, "array<double>")("words")
    )
    for index, model in enumerate(chain):
        log_odds = model.intercept + F.col("totals")[index]
        for name, weight in model.earlier.items():
            log_odds += weight * F.col(f"p_{name}")
        rows = rows.withColumn(f"p_{model.category}", 1 / (1 + F.exp(-log_odds)))
    return rows.drop("totals")


def _deduplicate_labels_by_text(
    docs: DataFrame, labels: DataFrame, categories: Sequence[str]
) -> DataFrame:
    """Return the lowest ``doc_id`` and the ``targets`` per distinct labelled text. Shuffles digests instead of texts."""
    labelled = labels.select("doc_id", *categories).dropna(
        "all", subset=list(categories)
    )
    digest_col = unique_column_name(labelled, "digest")
    digests = docs.select(
        "doc_id", F.unhex(F.sha2(null_to_empty("text"), 256)).alias(digest_col)
    )
    targets = F.array(*(F.max(F.col(name).cast("int")) for name in categories))
    by_text = digests.join(labelled, "doc_id").groupBy(digest_col)
    return by_text.agg(F.min("doc_id").alias("doc_id"), targets.alias("targets")).drop(
        digest_col
    )


def _build_vocabulary(rows: DataFrame, n_categories: int, n_folds: int) -> _Vocabulary:
    count_exprs = [
        F.count_if(
            (F.col("fold") == fold) & (F.col("targets")[category] == target)
        ).cast("int")
        for category in range(n_categories)
        for fold in range(n_folds)
        for target in (0, 1)
    ]
    by_word = rows.select(
        "doc_id", "fold", "targets", F.explode("words").alias("word")
    ).groupBy("word")
    words, doc_set_hashes, *count_columns = (
        by_word.agg(F.bit_xor(F.xxhash64("doc_id")), *count_exprs).toArrow().columns
    )
    _, first_indices, groups = np.unique(
        doc_set_hashes.to_numpy(), return_index=True, return_inverse=True
    )
    group_counts = np.array(
        [column.to_numpy()[first_indices] for column in count_columns]
    )
    return _Vocabulary(
        words.combine_chunks(),
        groups,
        group_counts.reshape(n_categories, n_folds, 2, len(first_indices)),
    )


def _with_word_groups(rows: DataFrame, vocabulary: _Vocabulary) -> DataFrame:
    """Add ``present``, the distinct group ids of each row's ``words``."""
    broadcast_vocab = rows.sparkSession.sparkContext.broadcast(
        (vocabulary.words, pa.array(vocabulary.groups, pa.int32()))
    )

    def lookup_group_ids(words: pa.Array) -> pa.Array:
        vocab_words, groups = broadcast_vocab.value
        return pa.ListArray.from_arrays(
            words.offsets, groups.take(pc.index_in(words.values, vocab_words))
        )

    return rows.withColumn(
        "present",
        F.array_distinct(F.arrow_udf(lookup_group_ids, "array<int>")("words")),
    )


def _fit_link(
    rows: DataFrame,
    vocabulary: _Vocabulary,
    categories: Sequence[str],
    settings: ChainSettings,
    held_out: int | None,
) -> CategoryModel:
    """Fit the last category's model, excluding the held-out fold from both training and the per-word penalties."""
    *upstream, category = categories
    folds = [fold for fold in range(settings.n_folds) if fold != held_out]
    training = rows.withColumn("label", F.col("targets")[len(upstream)])
    training = training.filter(F.col("fold").isin(folds) & F.col("label").isin(0, 1))
    n_neg, n_pos = training.agg(
        *(F.count_if(F.col("label") == target) for target in (0, 1))
    ).first()
    if not n_neg or not n_pos:
        return CategoryModel(category, np.inf if n_pos else -np.inf)

    neg_counts, pos_counts = vocabulary.counts[len(upstream), folds].sum(
        axis=0, dtype=float
    )
    group_sizes = np.bincount(vocabulary.groups)
    # A group's weight is the sum of its words' equal weights, so its prior scale grows with the square root of its size.
    scales = np.append(
        np.ones(len(upstream)),
        _word_prior_scales(neg_counts, pos_counts, group_sizes, n_neg, n_pos)
        * np.sqrt(group_sizes),
    )
    inputs = training.withColumn("dense", F.array(*(f"p_{name}" for name in upstream)))
    inputs = inputs.coalesce(
        1 + int((neg_counts + pos_counts).sum() // _WORDS_PER_TASK)
    ).sortWithinPartitions("doc_id")
    coefficients = fit_logistic(
        inputs, scales, settings.penalty * (n_neg + n_pos), settings.max_iterations
    )
    intercept, upstream_weights, group_weights = np.split(
        coefficients, [1, 1 + len(upstream)]
    )
    weights = pa.array((group_weights / group_sizes)[vocabulary.groups])
    return CategoryModel(
        category,
        intercept.item(),
        vocabulary.words,
        weights,
        dict(zip(upstream, upstream_weights.tolist())),
    )


def _word_prior_scales(
    neg_counts: np.ndarray,
    pos_counts: np.ndarray,
    group_sizes: np.ndarray,
    n_neg: int,
    n_pos: int,
) -> np.ndarray:
    """Compute the prior scale of a word's weight for each group from its document frequencies.

    The scale is the absolute log ratio of the word's frequency in positive and negative texts (after Wang and
    Manning, 2012), shrunk smoothly when its chi-squared statistic could arise by chance in a vocabulary of
    this size. With a uniform penalty, uninformative words would outweigh the predictive ones.
    """
    doc_freq = neg_counts + pos_counts
    n_texts = n_neg + n_pos
    log_ratio = np.log((pos_counts + 1) / (neg_counts * n_pos / n_neg + 1))
    variance = np.maximum(doc_freq * (n_texts - doc_freq), 1) * n_neg * n_pos / n_texts
    chi_squared = (pos_counts * n_neg - neg_counts * n_pos) ** 2 / variance
    noise_threshold = 2 * np.log(max(group_sizes[doc_freq > 0].sum(), 2))
    return np.abs(log_ratio) * chi_squared / (chi_squared + noise_threshold)
