"""Tokenize documents and cut them into pieces that fit a training sequence."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from basketlens.llm.batches import concat_bytes, split_batches, span_indices
from basketlens.llm.corpus import deduplicate_documents

TOKEN_DTYPE = np.dtype("<u4")
# A task forgets the words it has encoded once they take about this much memory.
CACHE_BYTES = 40 << 20
_WORDS_PER_BATCH = 256
_SLICE_BYTES = 3 << 20


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The file of a tokenizer in a folder, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, end_id: int, piece_tokens: int
) -> DataFrame:
    """A row per piece: doc_id, ``piece`` from 0, its ``start`` in the document, ``length`` and ``ids``.

    A document is the ids of its whole text and then ``end_id``, so a null or empty text is that id
    alone. Only a document longer than ``piece_tokens`` is cut, and only its first piece may be shorter.
    ``ids`` holds little-endian unsigned 32-bit numbers. The tokenizer file is read here and sent to the
    executors. Document ids are treated as in ``distinct_documents``, and further columns are ignored.
    """
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for portion in split_batches(batches, _SLICE_BYTES):
            encoder = encoder or Encoder(definition.value)
            ids, offsets = encoder.encode(portion["text"])
            ids, sizes = np.insert(ids, offsets[1:], end_id), np.diff(offsets) + 1
            n_pieces = -(-sizes // piece_tokens)
            rows = np.repeat(np.arange(len(sizes)), n_pieces)
            pieces = span_indices(np.zeros_like(sizes), n_pieces)
            ends = sizes[rows] - (n_pieces[rows] - 1 - pieces) * piece_tokens
            lengths = np.minimum(ends, piece_tokens)
            contents = pa.array(
                [piece.tobytes() for piece in np.split(ids, np.cumsum(lengths)[:-1])],
                pa.binary(),
            )
            columns = [
                portion["doc_id"].take(rows),
                pieces.astype(np.int32),
                ends - lengths,
                lengths,
                contents,
            ]
            yield pa.record_batch(
                columns, names=["doc_id", "piece", "start", "length", "ids"]
            )

    texts = deduplicate_documents(docs.select(F.col("doc_id").cast("long"), "text"))
    return texts.mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids binary"
    )


class Encoder:
    """Gives the ids of a ``tokenizers`` tokenizer, without the special tokens that it would add.

    A plain byte-level tokenizer never merges across words. For those, each distinct word goes through
    the tokenizer once and is looked up from then on, which is many times faster.
    """

    def __init__(self, definition: str, cache_bytes: int = CACHE_BYTES) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = (
            _token_bytes(self._tokenizer)
            if _supports_word_splitting(self._tokenizer)
            else None
        )
        self._cache_bytes = cache_bytes
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and the offsets at which the texts start and the last ends."""
        if self._token_bytes is None:
            return self._tokenize(texts.fill_null("").to_pylist())
        data, offsets = concat_bytes(texts)
        is_bound = np.append(_find_word_starts(data), True)
        is_bound[offsets] = True
        bounds = np.flatnonzero(is_bound)
        entries = self._look_up(_split_at_offsets(data, bounds))
        found = pa.LargeListArray.from_arrays(self._offsets, self._ids).take(entries)
        return (
            found.values.to_numpy(),
            found.offsets.to_numpy()[np.searchsorted(bounds, offsets)],
        )

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._ids, self._offsets = np.empty(0, TOKEN_DTYPE), np.zeros(1, np.int64)

    def _look_up(self, words: pa.Array) -> pa.Array:
        """The cache entry of each word, after encoding those that are new."""
        if (
            self._words.nbytes + self._ids.nbytes + self._offsets.nbytes
            > self._cache_bytes
        ):
            self._forget()
        coded = pc.dictionary_encode(words)
        # The cache is searched for in the portion and not the reverse, which keeps the hash table small.
        places = pc.index_in(self._words, coded.dictionary)
        entries = np.full(len(coded.dictionary), -1)
        entries[places.drop_null().to_numpy()] = pc.indices_nonzero(
            places.is_valid()
        ).to_numpy()
        if len(new := np.flatnonzero(entries < 0)):
            entries[new] = len(self._words) + np.arange(len(new))
            self._learn(coded.dictionary.take(new))
        return pc.take(entries, coded.indices)

    def _learn(self, words: pa.Array) -> None:
        """Encode words as running text wherever they would part again, and divide the ids by their bytes."""
        data, offsets = concat_bytes(words)
        runs_on = np.append(_find_word_starts(data), False)[offsets]
        runs_on[::_WORDS_PER_BATCH] = False
        ids, _ = self._tokenize(_split_at_offsets(data, offsets[~runs_on]).to_pylist())
        ends = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), offsets[1:], side="right"
        )
        self._words = pa.concat_arrays([self._words, words])
        self._ids, self._offsets = np.append(self._ids, ids), np.append(
            self._offsets, len(self._ids) + ends
        )

    def _tokenize(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # The other cores belong to other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encodings = (
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
            for text in texts
        )
        found = [np.array(encoding.ids, TOKEN_DTYPE) for encoding in encodings]
        return np.concatenate(found), np.cumsum([0, *map(len, found)])


def _split_at_offsets(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_string(),
        len(bounds) - 1,
        [None, pa.py_buffer(bounds), pa.py_buffer(data)],
    )


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Marks bytes before which the byte-level pattern always splits, whatever stands further away.

    These are a space or line break after a character that can't be white space, and a full stop or
    comma after an ASCII letter.
    """
    starts = np.zeros(len(data), bool)
    earlier = data[:-2]
    before = data[1:-1]
    here = data[2:]
    # No character from U+00C0 to U+07FF, which have these first bytes, is white space.
    after_visible = ((before > 0x20) & (before < 0x7F)) | (
        (earlier >= 0xC3) & (earlier <= 0xDF)
    )
    after_letter = ((before | 0x20) >= ord("a")) & ((before | 0x20) <= ord("z"))
    starts[2:] = after_visible & ((here == ord(" ")) | (here == ord("\n")))
    starts[2:] |= after_letter & ((here == ord(".")) | (here == ord(",")))
    return starts


def _supports_word_splitting(tokenizer: Tokenizer) -> bool:
    """Whether the tokens spell out a text byte for byte, and stay the same if it is cut at ``_word_starts``."""
    splitter = tokenizer.pre_tokenizer
    model = tokenizer.model
    if (
        tokenizer.normalizer is not None
        or not isinstance(splitter, ByteLevel)
        or not isinstance(model, BPE)
    ):
        return False
    adds_text = (
        splitter.add_prefix_space
        or model.continuing_subword_prefix
        or model.end_of_word_suffix
    )
    loses_text = any(
        tokenizer.token_to_id(byte) is None for byte in ByteLevel.alphabet()
    )
    spans_words = not splitter.use_regex or any(
        token.lstrip
        or token.rstrip
        or token.single_word
        or set(token.content) & set(" \n.,")
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    return not (adds_text or loses_text or spans_words or model.dropout)


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray:
    """How many bytes each id stands for. A byte-level vocabulary spells every byte as one character."""
    sizes = {number: len(token) for token, number in tokenizer.get_vocab().items()}
    sizes |= {
        number: len(token.content.encode())
        for number, token in tokenizer.get_added_tokens_decoder().items()
    }
    return np.array([sizes.get(number, 0) for number in range(max(sizes) + 1)])
