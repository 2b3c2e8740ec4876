"""Group near-duplicate documents by SimHash, using covering locality-sensitive hashing (Pagh, 2016).

Fingerprints are deduplicated first, then assigned to one bucket per bit mask. The masks guarantee that
any two fingerprints within the Hamming radius share at least one bucket, so there are no false negatives.
Buckets emit spanning forests rather than all matching pairs, and oversized buckets are split into blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.batches import to_utf8_bytes, split_batches, release_memory
from basketlens.llm.components import connected_components, union_sets
from basketlens.llm.corpus import deduplicate_documents, exclude_documents
from basketlens.operators.joins import join_dimension, salted_join
from basketlens.sources.scratch import materialize

FINGERPRINT_BITS = 64
SHINGLE_SEED = 42
_SHINGLES_PER_BATCH = 1 << 15


@dataclass(frozen=True)
class SimHashSettings:
    shingle_words: int = 4
    # Maximum Hamming distance between matching fingerprints. Each extra bit doubles the number of masks.
    max_distance: int = 4
    # Larger buckets are split into blocks of about this many fingerprints, which are compared two blocks at a time.
    block_size: int = 1024


def find_near_duplicate_groups(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return doc_id, the 64-bit ``fingerprint`` and ``component_id`` for each document.

    ``component_id`` is the lowest doc_id in the document's connected component. Null, empty and blank
    texts have fingerprint 0 and are matched like any other. Ids are handled as in
    ``deduplicate_documents``, and extra columns are ignored.
    """
    return group_fingerprints(
        compute_simhashes(deduplicate_documents(docs), settings.shingle_words), settings
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep the document with the lowest id in each group from ``find_near_duplicate_groups``, preserving all columns."""
    docs = deduplicate_documents(docs)
    groups = group_fingerprints(
        compute_simhashes(docs, settings.shingle_words), settings
    )
    return exclude_documents(
        docs, materialize(groups.filter("doc_id != component_id").select("doc_id"))
    )


def compute_simhashes(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return each row's doc_id and the SimHash of its full text as a signed ``fingerprint``."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            fingerprints = [
                simhash(text, shingle_words) for text in to_utf8_bytes(batch["text"])
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "fingerprint": pa.array(fingerprints, pa.int64()),
                }
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        hash_batches, "doc_id long, fingerprint long"
    )


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash: the bits set in more than half of the shingles' XXH64 hashes, counting duplicates.

    Text is split on ASCII whitespace, and only ASCII letters are lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle.
    """
    words = text.lower().split()
    shifted_words = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_digest, map(b" ".join, zip(*shifted_words)), repeat(SHINGLE_SEED)
    )
    votes = np.zeros(FINGERPRINT_BITS, np.int64)
    while digests := b"".join(islice(hashes, _SHINGLES_PER_BATCH)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(
            -1, FINGERPRINT_BITS
        )
        votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(bits)
    return int.from_bytes(np.packbits(votes > 0).tobytes(), signed=True)


def build_covering_masks(radius: int) -> list[int]:
    """Build signed bit masks such that any set of ``radius`` bits is excluded by at least one mask.

    Each bit position is assigned a non-zero vector over GF(2) with ``radius + 1`` coordinates. A vector's
    mask keeps the bits that aren't orthogonal to it, which is about half of them. The vectors of ``radius``
    bits can't span the space, so some non-zero vector is orthogonal to all of them.
    """
    vectors = range(1, 2 ** (radius + 1))
    mask_bits = [
        [
            (vectors[bit % len(vectors)] & vector).bit_count() % 2
            for bit in range(FINGERPRINT_BITS)
        ]
        for vector in vectors
    ]
    return [
        int.from_bytes(np.packbits(bits).tobytes(), signed=True) for bits in mask_bits
    ]


def group_fingerprints(
    fingerprints: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Add ``component_id`` to a DataFrame of doc_id and fingerprint."""
    fingerprints = materialize(fingerprints)
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    cells = (
        _assign_cells(distinct_fingerprints, settings)
        .repartition("cell")
        .sortWithinPartitions("cell", "node")
    )
    edges = cells.mapInArrow(
        partial(_spanning_edges, radius=settings.max_distance), "node long, parent long"
    )
    groups = distinct_fingerprints.join(connected_components(edges), "node", "left")
    groups = groups.select(
        "fingerprint", F.coalesce("root", "node").alias("component_id")
    )
    return salted_join(fingerprints, groups, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def _assign_cells(
    distinct_fingerprints: DataFrame, settings: SimHashSettings
) -> DataFrame:
    """Assign fingerprints to bounded-size cells (block pairs) so that any two in the same bucket share a cell."""
    bucket_keys = [
        F.xxhash64(F.lit(mask_index), F.col("fingerprint").bitwiseAND(mask))
        for mask_index, mask in enumerate(build_covering_masks(settings.max_distance))
    ]
    buckets = distinct_fingerprints.withColumn(
        "bucket", F.explode(F.array(*bucket_keys))
    )
    block_counts = buckets.groupBy("bucket").agg(
        F.ceil(F.count("*") / settings.block_size).alias("n_blocks")
    )
    oversized_buckets = materialize(block_counts.filter("n_blocks > 1"))
    n_blocks = F.coalesce("n_blocks", F.lit(1))
    block_pairs = join_dimension(buckets, oversized_buckets, ["bucket"]).select(
        "*",
        F.pmod(F.xxhash64("fingerprint"), n_blocks).alias("own"),
        F.explode(F.sequence(F.lit(0), n_blocks - 1)).alias("other"),
    )
    cell = F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other"))
    return block_pairs.select(cell.alias("cell"), "node", "fingerprint")


def _spanning_edges(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield an edge from each node to the smallest node reachable in its cell. Input must be sorted by cell and node."""
    for cells, nodes, fingerprints in _rebatch_by_cell(batches):
        roots = np.arange(len(cells))
        rows = np.arange(len(cells))
        for lag in count(1):
            rows = rows[rows >= lag]
            rows = rows[cells[rows] == cells[rows - lag]]
            if not len(rows):
                break
            matched_rows = rows[
                np.bitwise_count(
                    (fingerprints[rows] ^ fingerprints[rows - lag]).view(np.uint64)
                )
                <= radius
            ]
            union_sets(roots, matched_rows, matched_rows - lag)
        has_parent = nodes != nodes[roots]
        yield pa.record_batch(
            {"node": nodes[has_parent], "parent": nodes[roots[has_parent]]}
        )
    release_memory()


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield the columns as NumPy arrays, rebatched so that no cell spans two batches."""
    remainder = np.empty((3, 0), np.int64)
    for batch in filter(len, batches):
        columns = np.hstack(
            [remainder, [column.to_numpy() for column in batch.columns]]
        )
        complete_cells, remainder = np.hsplit(
            columns, [np.searchsorted(columns[0], columns[0, -1])]
        )
        yield complete_cells
    yield remainder
