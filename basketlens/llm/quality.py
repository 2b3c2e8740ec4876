"""Select documents that resemble a target by importance resampling (Xie et al., 2023).

Two bag-of-n-gram models are estimated over hashed unigrams and bigrams, one from the target and one
from the whole raw corpus. A document's weight is the ratio of its likelihoods under the two. Adding
Gumbel noise to the log weights and taking the top k gives a weighted sample without replacement.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.batches import concat_bytes, split_batches, span_indices
from basketlens.llm.corpus import (
    deduplicate_documents,
    sample_labelled_documents,
    exclude_documents,
)
from basketlens.llm.expressions import uniform_from_key
from basketlens.operators.ranks import rank_values
from basketlens.sources.scratch import materialize

_SPACE, _WORD, _SYMBOL = range(3)
_BYTE_CLASSES = np.array(
    [
        (
            _SPACE
            if byte <= 32
            else _WORD if byte >= 128 or chr(byte).isalnum() else _SYMBOL
        )
        for byte in range(256)
    ],
    np.uint8,
)
# A token's hash is the sum of its bytes, each weighted by the multiplier for its position.
_POSITION_MULTIPLIERS = np.random.PCG64(0).random_raw(64) | np.uint64(1)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_REPEAT_TOKEN_HASH = np.uint64(1)


@dataclass(frozen=True)
class ResamplingSettings:
    n_buckets: int = 1 << 14
    # Average pseudocount per bucket for the target model, distributed according to the raw model.
    smoothing: float = 1.0
    # Maximum number of high-quality documents used to fit the target model.
    max_target_documents: int = 1_000_000
    # Fraction of documents to select. If None, use the fraction of labelled documents that are high quality.
    keep_share: float | None = None
    seed: int = 0


def resample(
    docs: DataFrame,
    labels: DataFrame,
    settings: ResamplingSettings = ResamplingSettings(),
) -> DataFrame:
    """Return doc_id, n_grams, log_weight, ``sampling_key`` and a ``keep`` flag for each document.

    The target set is the documents whose ``quality`` in ``labels`` is 1. Null labels and labels of unknown
    documents are ignored, and a document with several labels uses the lowest. If the target set is empty,
    all weights are equal; if there are no labels, all documents are kept by default. Null or empty text has
    log weight 0. Documents tied at the selection threshold are all kept. Ids are handled as in
    ``deduplicate_documents``, and extra columns are ignored.
    """
    return _select_by_importance(deduplicate_documents(docs), labels, settings)


def drop_rejected(
    docs: DataFrame,
    labels: DataFrame,
    settings: ResamplingSettings = ResamplingSettings(),
) -> DataFrame:
    """Return the documents selected by ``resample``, preserving all columns."""
    docs = deduplicate_documents(docs)
    return exclude_documents(
        docs, _select_by_importance(docs, labels, settings).filter(~F.col("keep"))
    )


def _select_by_importance(
    docs: DataFrame, labels: DataFrame, settings: ResamplingSettings
) -> DataFrame:
    valid_labels = labels.dropna(subset=["doc_id", "quality"]).groupBy("doc_id")
    valid_labels = valid_labels.agg(
        F.min(F.col("quality").cast("int")).alias("quality")
    )
    valid_labels = materialize(
        valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    target_docs = sample_labelled_documents(
        docs,
        valid_labels.filter("quality = 1"),
        settings.max_target_documents,
        settings.seed + 1,
    )
    log_ratios = compute_log_ratios(
        count_ngrams(target_docs, settings.n_buckets),
        count_ngrams(docs, settings.n_buckets),
        settings,
    )

    gumbel_noise = -F.log(-F.log(uniform_from_key(F.col("doc_id"), settings.seed)))
    weighted_docs = materialize(
        compute_importance_weights(docs, log_ratios).withColumn(
            "sampling_key", F.col("log_weight") + gumbel_noise
        )
    )
    keep_fraction = settings.keep_share
    if keep_fraction is None:
        keep_fraction = valid_labels.selectExpr(
            "coalesce(avg(int(quality = 1)), 1)"
        ).first()[0]
    threshold = _kth_largest(
        weighted_docs, "sampling_key", round(keep_fraction * weighted_docs.count())
    )
    return weighted_docs.withColumn("keep", F.col("sampling_key") >= threshold)


def count_ngrams(docs: DataFrame, n_buckets: int) -> np.ndarray:
    """Count the n-grams in each hash bucket across all documents."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_buckets, np.int64)
        for batch in split_batches(batches):
            counts += np.bincount(
                hash_ngrams(batch["text"], n_buckets)[1], minlength=n_buckets
            )
        nonempty_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"bucket": nonempty_buckets, "n": counts[nonempty_buckets]}
        )

    partition_counts = docs.select("text").mapInArrow(
        count_partition, "bucket long, n long"
    )
    totals = partition_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(totals["bucket"].to_numpy(), totals["n"].to_numpy(), n_buckets)


def compute_log_ratios(
    target_counts: np.ndarray, raw_counts: np.ndarray, settings: ResamplingSettings
) -> np.ndarray:
    """Return the log ratio of target probability to raw probability for each bucket."""
    raw_probs = (raw_counts + 1) / (raw_counts + 1).sum()
    smoothed_counts = (
        target_counts + settings.smoothing * settings.n_buckets * raw_probs
    )
    return np.log(smoothed_counts / smoothed_counts.sum() / raw_probs)


def compute_importance_weights(docs: DataFrame, log_ratios: np.ndarray) -> DataFrame:
    """Return each document's n-gram count and log weight, the sum of its n-grams' log ratios."""

    def sum_log_ratios(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            row_indices, buckets = hash_ngrams(batch["text"], len(log_ratios))
            n_grams = np.bincount(row_indices, minlength=len(batch))
            log_weights = np.bincount(
                row_indices, log_ratios[buckets], len(batch)
            ).astype(np.float64)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_grams": n_grams,
                    "log_weight": log_weights,
                }
            )

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(
        sum_log_ratios, "doc_id long, n_grams long, log_weight double"
    )


def hash_ngrams(texts: pa.Array, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash bucket of every unigram and bigram.

    A token is a case-sensitive run of either alphanumeric characters or symbols. A token that repeats the
    previous one is replaced with a sentinel hash, so keyword stuffing is detectable even for rare words.
    """
    data, offsets = concat_bytes(texts, lead=b" ")
    byte_classes = _BYTE_CLASSES[data]
    run_starts = np.flatnonzero(
        np.concatenate([[True], byte_classes[1:] != byte_classes[:-1]])
    )
    positions = span_indices(
        np.zeros_like(run_starts), np.diff(run_starts, append=len(data))
    )
    run_hashes = np.add.reduceat(
        _POSITION_MULTIPLIERS[positions & (len(_POSITION_MULTIPLIERS) - 1)] * data,
        run_starts,
    )

    is_token = byte_classes[run_starts] != _SPACE
    token_hashes = run_hashes[is_token]
    row_indices = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(run_starts[is_token], offsets))
    )
    is_same_row = row_indices[1:] == row_indices[:-1]
    token_hashes[1:][
        is_same_row & (token_hashes[1:] == token_hashes[:-1])
    ] = _REPEAT_TOKEN_HASH
    unigrams = _mix_hash(token_hashes)
    bigrams = _mix_hash(unigrams[:-1] * _GOLDEN_RATIO + unigrams[1:])[is_same_row]
    buckets = (np.concatenate([unigrams, bigrams]) >> 32) * np.uint64(n_buckets) >> 32
    return np.concatenate([row_indices, row_indices[1:][is_same_row]]), buckets.astype(
        np.int64
    )


def _mix_hash(values: np.ndarray) -> np.ndarray:
    return (values ^ (values >> 29)) * _GOLDEN_RATIO


def _kth_largest(df: DataFrame, column: str, k: int) -> float:
    """Return the k-th largest value in ``column``, or infinity for k = 0.

    Uses exact ranks over range partitions because k may be close to the corpus size.
    """
    ranks = rank_values(
        df.select(F.lit(0).alias("measure"), (-F.col(column)).alias("value"))
    )
    negated_value = ranks.filter(F.col("n_below") < k).agg(F.max("value")).first()[0]
    return np.inf if negated_value is None else -negated_value
