"""Language identification using prediction by partial matching (PPM; Cleary and Witten, 1984; Moffat, 1990).

Each language has a tree of byte contexts with next-byte counts. A byte is encoded in the longest context
in which it was observed, after an escape from each longer context (method C, with exclusion). Counts are
frozen after training, and a text is assigned the language that encodes it in the fewest bits.

An n-gram (``gram``) is a byte plus the preceding ``order`` bytes, packed into a big-endian integer.
Shifting an n-gram yields its context, and masking yields the same byte in a shorter context.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.llm.batches import concat_bytes, split_batches
from basketlens.llm.expressions import null_to_empty
from basketlens.operators.joins import join_dimension
from basketlens.sources.scratch import materialize, scratch_tables

UNDETERMINED = "und"
# This byte never occurs in UTF-8, so it can pad the contexts at the start of a text.
START_BYTE = 0xFF
# Large slices are more efficient, since each distinct n-gram is looked up only once per slice.
_SLICE_BYTES = 2 << 20


@dataclass(frozen=True)
class LanguageSettings:
    # Maximum context length in bytes, at most 6.
    order: int = 3
    # Models with up to this many n-grams are broadcast. Larger ones stay in a table and give the same results.
    max_grams: int = 1_000_000

    def __post_init__(self) -> None:
        if not 0 <= self.order <= 6:
            raise ValueError(
                "order must be from 0 to 6, for a gram to fit into a signed 64-bit number"
            )


@dataclass(frozen=True)
class ContextLevel:
    """The contexts of a single length and the n-grams that extend them, both sorted."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    n_symbols: np.ndarray
    # Total count of each context's symbols in the next shorter context, where they are excluded after an escape.
    excluded: np.ndarray


@dataclass(frozen=True)
class ContextTree:
    """Frozen PPM statistics for one language, with one level per context length starting at 0."""

    levels: list[ContextLevel]

    @classmethod
    def grow(
        cls, ngrams: np.ndarray, ngram_counts: np.ndarray, order: int
    ) -> ContextTree:
        levels: list[ContextLevel] = []
        for length in range(order + 1):
            grams, gram_idx = np.unique(
                _last_bytes(ngrams, length + 1), return_inverse=True
            )
            counts = np.bincount(gram_idx, ngram_counts)
            contexts, context_idx, n_symbols = np.unique(
                grams >> 8, return_inverse=True, return_counts=True
            )
            backoff_counts = np.zeros(len(grams))
            if levels:
                backoff_counts = levels[-1].counts[
                    _search_sorted(levels[-1].grams, _last_bytes(grams, length))[0]
                ]
            totals = np.bincount(context_idx, counts)
            excluded = np.bincount(context_idx, backoff_counts)
            levels.append(
                ContextLevel(grams, counts, contexts, totals, n_symbols, excluded)
            )
        return cls(levels)

    def code_lengths(self, grams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, including escapes."""
        bits, excluded_count, excluded_symbols = np.zeros((3, len(grams)))
        pending = np.ones(len(grams), bool)
        for length, level in reversed(list(enumerate(self.levels))):
            rows = np.flatnonzero(pending)
            context_idx, context_found = _search_sorted(
                level.contexts, _last_bytes(grams[rows] >> 8, length)
            )
            rows = rows[context_found]
            context_idx = context_idx[context_found]
            gram_idx, gram_found = _search_sorted(
                level.grams, _last_bytes(grams[rows], length + 1)
            )
            # If all of a context's symbols are excluded, the escape probability is 1.
            escapes = np.maximum(
                level.n_symbols[context_idx] - excluded_symbols[rows], 1
            )
            denominator = level.totals[context_idx] - excluded_count[rows] + escapes
            bits[rows] += np.log2(
                denominator / np.where(gram_found, level.counts[gram_idx], escapes)
            )
            excluded_count[rows], excluded_symbols[rows] = (
                level.excluded[context_idx],
                level.n_symbols[context_idx],
            )
            pending[rows[gram_found]] = False
        bits[pending] += np.log2(256 - excluded_symbols[pending])
        return bits


@dataclass(frozen=True)
class LanguageModel:
    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return a matrix of code lengths in bits, with one row per text and one column per language."""
        bits = np.zeros((len(texts), len(self.trees)))
        for rows, grams in _iter_ngrams(texts, self.order):
            encoded = pc.dictionary_encode(grams)
            unique_grams = encoded.dictionary.to_numpy()
            indices = encoded.indices.to_numpy()
            starts = np.flatnonzero(np.diff(rows, prepend=-1))
            for column, tree in enumerate(self.trees.values()):
                bits[rows[starts], column] += np.add.reduceat(
                    tree.code_lengths(unique_grams).take(indices), starts
                )
        return bits


@dataclass(frozen=True)
class DistributedLanguageModel:
    """A model too large to broadcast. ``counts`` holds the count ``n`` for each ``lang`` and ``gram``."""

    order: int
    languages: list[str]
    counts: DataFrame


def fit_language_model(
    docs: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageModel | DistributedLanguageModel:
    """Fit a model by counting n-grams per ``lang``. Rows with a null lang or text are skipped; duplicates all count."""
    order = settings.order

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in pc.unique(batch["lang"]):
                for _, grams in _iter_ngrams(
                    batch["text"].filter(pc.equal(batch["lang"], lang)), order
                ):
                    unique_grams, counts = pc.value_counts(grams).flatten()
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(lang, len(counts)),
                            "gram": unique_grams,
                            "n": counts,
                        }
                    )

    partial_counts = (
        docs.select("lang", "text")
        .dropna()
        .mapInArrow(count_ngrams, "lang string, gram long, n long")
    )
    with scratch_tables(docs.sparkSession) as store:
        counts = store(
            partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
        )
        if counts.count() > settings.max_grams:
            languages = sorted(
                row.lang for row in counts.select("lang").distinct().collect()
            )
            return DistributedLanguageModel(order, languages, materialize(counts))
        local_counts = counts.toArrow()
    trees = {}
    for lang in sorted(pc.unique(local_counts["lang"]).to_pylist()):
        lang_counts = local_counts.filter(pc.equal(local_counts["lang"], lang))
        trees[lang] = ContextTree.grow(
            lang_counts["gram"].to_numpy(), lang_counts["n"].to_numpy(), order
        )
    return LanguageModel(order, trees)


def identify_languages(
    docs: DataFrame, model: LanguageModel | DistributedLanguageModel
) -> DataFrame:
    """Predict each row's language from its text, returning doc_id, ``lang_pred``, ``score`` and ``code_bits``.

    The score is the language's posterior probability under a uniform prior. Ties are broken by language
    name. A text that is null or has no letters gets ``und``, score 0 and a null code length, as do all
    texts if the model has no languages. Duplicate rows and rows with a null id are scored like any
    other, and extra columns are ignored.
    """
    is_distributed = isinstance(model, DistributedLanguageModel)
    is_classifiable = null_to_empty("text").rlike(r"\p{L}") & F.lit(
        is_distributed or bool(model.trees)
    )
    texts = docs.select(
        F.col("doc_id").cast("long"), is_classifiable.alias("sure"), "text"
    )
    predictions = (
        _predict_with_join(texts, model)
        if is_distributed
        else _predict_with_broadcast(texts, model)
    )
    return predictions.select(
        "doc_id",
        F.when(F.col("sure"), F.col("lang")).otherwise(UNDETERMINED).alias("lang_pred"),
        F.when(F.col("sure"), F.col("score")).otherwise(0.0).alias("score"),
        F.when(F.col("sure"), F.col("bits")).alias("code_bits"),
    )


def _predict_with_broadcast(texts: DataFrame, model: LanguageModel) -> DataFrame:
    broadcast_model = texts.sparkSession.sparkContext.broadcast(_serialize_model(model))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_model = _deserialize_model(*broadcast_model.value)
        languages = pa.array(list(local_model.trees) or [UNDETERMINED])
        for batch in split_batches(batches, _SLICE_BYTES):
            bits = (
                local_model.code_lengths(batch["text"])
                if local_model.trees
                else np.zeros((len(batch), 1))
            )
            min_bits = bits.min(axis=1)
            prediction = {
                "lang": languages.take(bits.argmin(axis=1)),
                "score": 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1),
            }
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "sure": batch["sure"],
                    **prediction,
                    "bits": min_bits,
                }
            )

    return texts.mapInArrow(
        predict, "doc_id long, sure boolean, lang string, score double, bits double"
    )


def _predict_with_join(texts: DataFrame, model: DistributedLanguageModel) -> DataFrame:
    """Predict languages by computing each distinct n-gram's code length once per language, then summing per row."""
    order = model.order

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _SLICE_BYTES):
            for rows, grams in _iter_ngrams(batch["text"], order):
                pairs = pa.table({"row": batch["row"].take(rows), "gram": grams})
                counts = pairs.group_by(["row", "gram"], use_threads=False).aggregate(
                    [([], "count_all")]
                )
                yield from counts.select(["row", "gram", "count_all"]).to_batches()

    with scratch_tables(texts.sparkSession) as store:
        # doc_id may be duplicated or null, so add a surrogate key. Materialize it to keep it stable across reads.
        keyed_texts = store(texts.withColumn("row", F.monotonically_increasing_id()))
        gram_counts = store(
            keyed_texts.select("row", "text").mapInArrow(
                count_ngrams, "row long, gram long, count_all long"
            )
        )
        code_lengths = store(
            _build_code_length_table(
                store(gram_counts.select("gram").distinct()), model, store
            )
        )
        bits_per_lang = [
            F.sum(F.col("count_all") * F.col("bits")[i])
            for i in range(len(model.languages))
        ]
        row_totals = (
            join_dimension(gram_counts, code_lengths, ["gram"])
            .groupBy("row")
            .agg(F.array(*bits_per_lang).alias("each"))
        )
        predictions = row_totals.withColumn("bits", F.array_min("each")).select(
            "row",
            F.lit(model.languages)[F.array_position("each", F.col("bits")) - 1].alias(
                "lang"
            ),
            (
                1
                / F.aggregate(
                    "each",
                    F.lit(0.0),
                    lambda acc, bits: acc + 2 ** (F.col("bits") - bits),
                )
            ).alias("score"),
            "bits",
        )
        return materialize(
            keyed_texts.drop("text").join(predictions, "row", "left").drop("row")
        )


def _build_code_length_table(
    grams: DataFrame,
    model: DistributedLanguageModel,
    store: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return each ``gram`` with its ``bits`` per language. This is the DataFrame equivalent of ``ContextTree``."""

    def explode_context_lengths(df: DataFrame) -> DataFrame:
        df = df.withColumn(
            "length", F.explode(F.sequence(F.lit(0), F.lit(model.order)))
        )
        df = df.withColumn(
            "suffix", F.expr("gram & (shiftleft(1L, 8 * length + 8) - 1)")
        )
        return df.withColumn("context", F.shiftright("suffix", 8))

    def make_state(
        bits: Column, count: Column, symbols: Column, is_coded: Column
    ) -> Column:
        return F.struct(
            bits.alias("bits"),
            count.alias("count"),
            symbols.alias("symbols"),
            is_coded.alias("coded"),
        )

    def merge_level(acc: Column, level: Column) -> Column:
        escapes = F.greatest(level["n_symbols"] - acc["symbols"], F.lit(1))
        bits = acc["bits"] + F.log2(
            (level["total"] - acc["count"] + escapes) / F.coalesce(level["n"], escapes)
        )
        updated = make_state(
            bits, level["excluded"], level["n_symbols"], level["n"].isNotNull()
        )
        return F.when(acc["coded"], acc).otherwise(updated)

    def finish(acc: Column) -> Column:
        return acc["bits"] + F.when(acc["coded"], 0.0).otherwise(
            F.log2(256 - acc["symbols"])
        )

    suffix_keys = ["lang", "length", "suffix"]
    context_keys = ["lang", "length", "context"]
    suffix_counts = store(
        explode_context_lengths(model.counts)
        .groupBy(suffix_keys)
        .agg(F.sum("n").alias("n"))
    )
    backoff_counts = suffix_counts.selectExpr(
        "lang", "length + 1 AS length", "suffix AS rest", "n AS n_shorter"
    )
    split_suffixes = suffix_counts.selectExpr(
        "*",
        "suffix >> 8 AS context",
        "suffix & (shiftleft(1L, 8 * length) - 1) AS rest",
    )
    aggregations = (
        F.sum("n").alias("total"),
        F.count("*").alias("n_symbols"),
        F.sum("n_shorter").alias("excluded"),
    )
    contexts = store(
        join_dimension(split_suffixes, backoff_counts, ["lang", "length", "rest"])
        .groupBy(context_keys)
        .agg(*aggregations)
    )

    queries = explode_context_lengths(
        grams.withColumn("lang", F.explode(F.lit(model.languages)))
    )
    # The inner join drops unseen contexts. Every language has the empty context, so no n-gram is lost.
    matched = join_dimension(
        join_dimension(queries, contexts, context_keys, "inner"),
        suffix_counts,
        suffix_keys,
    )
    levels = F.sort_array(
        F.collect_list(F.struct("length", "n", "total", "n_symbols", "excluded")),
        asc=False,
    )
    zero = F.lit(0).cast("long")
    bits = F.aggregate(
        levels, make_state(F.lit(0.0), zero, zero, F.lit(False)), merge_level, finish
    )
    code_lengths = matched.groupBy("gram", "lang").agg(bits.alias("bits"))
    return code_lengths.groupBy("gram").agg(
        F.sort_array(F.collect_list(F.struct("lang", "bits")))["bits"].alias("bits")
    )


def _serialize_model(model: LanguageModel) -> tuple[int, dict]:
    """Convert the model to plain containers: broadcasts omit class definitions, and executors may lack this package."""
    return model.order, {
        lang: [vars(level) for level in tree.levels]
        for lang, tree in model.trees.items()
    }


def _deserialize_model(order: int, trees: dict) -> LanguageModel:
    return LanguageModel(
        order,
        {
            lang: ContextTree([ContextLevel(**level) for level in levels])
            for lang, levels in trees.items()
        },
    )


def _iter_ngrams(texts: pa.Array, order: int) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Yield the row index and n-gram of every byte, in chunks of bounded size regardless of text length."""
    data, offsets = concat_bytes(texts, lead=bytes([START_BYTE]) * order)
    for start in range(order, len(data), 2 * _SLICE_BYTES):
        stop = min(start + 2 * _SLICE_BYTES, len(data))
        packed = np.zeros((stop - start, 8), np.uint8)
        for lag in range(order + 1):
            packed[:, lag] = data[start - lag : stop - lag]
        rows = np.repeat(
            np.arange(len(texts), dtype=np.int32), np.diff(offsets.clip(start, stop))
        )
        if (is_text := data[start:stop] != START_BYTE).any():
            yield rows[is_text], pa.array(packed.view("<i8").ravel()[is_text])


def _last_bytes(grams: np.ndarray, n: int) -> np.ndarray:
    return grams & ((1 << 8 * n) - 1)


def _search_sorted(
    keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary search the sorted keys, returning each value's index and a mask of the values found."""
    indices = np.searchsorted(keys, values).clip(max=len(keys) - 1)
    return indices, keys[indices] == values
