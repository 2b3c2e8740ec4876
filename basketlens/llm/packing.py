"""Pack document pieces into training sequences using hierarchical best-fit bin packing.

Pieces are hash-partitioned into groups of bounded size, and each group is packed by best-fit decreasing.
Nearly full bins are final. Underfilled bins become items at the next level of the tree, where another
best-fit pass merges them with bins from neighbouring groups. Packing uses only lengths, never tokens.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.sources.scratch import materialize, scratch_tables

_PLACEMENT_SCHEMA = "group long, item long, bin long, offset long, open_fill long"


@dataclass(frozen=True)
class PackingSettings:
    # Maximum number of tokens per sequence.
    capacity: int = 1024
    # Approximate number of items packed together in a task, at every level.
    group_items: int = 50_000
    # Number of groups whose open bins are merged into one group at the next level.
    fan_in: int = 8
    # Fill ratio at which a bin is final.
    nearly_full: float = 0.98

    def __post_init__(self) -> None:
        if not 2 <= self.fan_in <= self.group_items:
            raise ValueError("fan_in must be from 2 to group_items")


def pack_pieces(
    pieces: DataFrame, settings: PackingSettings = PackingSettings()
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``. Pieces in a sequence are contiguous from offset 0.

    All rows are packed, including duplicates. Existing columns with these two names are replaced, and
    the rest are preserved. Both are null if ``length`` is null, below 1 or above the capacity.
    """
    passthrough_cols = [
        F.col(f"`{name}`") for name in pieces.drop("sequence_id", "offset").columns
    ]
    # Materialize so that the generated item ids are stable across reads.
    keyed_pieces = materialize(
        pieces.select(
            F.monotonically_increasing_id().alias("item"),
            F.struct(*passthrough_cols).alias("row"),
        )
    )
    items = keyed_pieces.select(
        "item", F.col("row.length").cast("long").alias("length")
    )
    full_bins = items.filter(F.col("length") == settings.capacity).selectExpr(
        "item", "item AS bin", "0L AS offset"
    )
    placements = _assign_bins(
        items.filter(F.col("length").between(1, settings.capacity - 1)), settings
    ).unionByName(full_bins)
    packed = keyed_pieces.join(placements, "item", "left")
    return packed.select("row.*", F.col("bin").alias("sequence_id"), "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence, with sequence_id, ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            ids.alias("ids"),
            F.expr("pieces.doc_id AS doc_ids"),
            F.expr("pieces.offset AS offsets"),
        )
    )


def _assign_bins(items: DataFrame, settings: PackingSettings) -> DataFrame:
    """Assign each item a ``bin`` and ``offset``. A bin's id is the id of its first item."""

    def pack_group(group: pa.Table) -> pa.Table:
        return _pack_group(group, settings)

    n_groups = max(1, math.ceil(items.count() / settings.group_items))
    items = items.withColumn("group", F.pmod(F.xxhash64("item"), n_groups))
    with scratch_tables(items.sparkSession) as store:
        levels = [
            store(items.groupBy("group").applyInArrow(pack_group, _PLACEMENT_SCHEMA))
        ]
        while n_groups > 1:
            n_groups = math.ceil(n_groups / settings.fan_in)
            open_bins = levels[-1].filter("open_fill IS NOT NULL")
            items = open_bins.selectExpr(
                f"group DIV {settings.fan_in} AS group", "item", "open_fill AS length"
            )
            levels.append(
                store(
                    items.groupBy("group").applyInArrow(pack_group, _PLACEMENT_SCHEMA)
                )
            )

        placements = levels.pop().select("item", "bin", "offset")
        for level in reversed(levels):
            joined = level.join(
                placements.toDF("bin", "outer_bin", "outer_offset"), "bin", "left"
            )
            placements = joined.selectExpr(
                "item",
                "coalesce(outer_bin, bin) AS bin",
                "offset + zeroifnull(outer_offset) AS offset",
            )
        return materialize(placements)


def _pack_group(group: pa.Table, settings: PackingSettings) -> pa.Table:
    """Pack one group's items into bins. Each open bin's total length is stored as ``open_fill`` on its first item."""
    group = group.sort_by([("length", "descending"), ("item", "ascending")])
    items = group["item"].to_numpy()
    lengths = group["length"].to_numpy()
    bin_ids, offsets = pack_best_fit(lengths.tolist(), settings.capacity)
    fills = np.bincount(bin_ids, lengths, len(items)).astype(np.int64)
    underfilled = np.flatnonzero(
        (fills > 0) & (fills < settings.nearly_full * settings.capacity)
    )
    # Best fit leaves at most one bin half empty, and two bins over half full can't be merged. Only the
    # emptiest bins benefit from another pass, and promoting just those also bounds the next group's size.
    emptiest = underfilled[
        np.argsort(fills[underfilled], kind="stable")[
            : settings.group_items // settings.fan_in
        ]
    ]
    open_fills = pa.array(fills, mask=~np.isin(np.arange(len(items)), emptiest))
    return pa.table(
        {
            "group": group["group"],
            "item": items,
            "bin": items[bin_ids],
            "offset": offsets,
            "open_fill": open_fills,
        }
    )


def pack_best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Place each item, in order, in the fullest bin that fits it. Return bin ids (first item's index) and offsets."""
    free_sizes: list[int] = []
    bins_by_free_size: dict[int, list[int]] = {}
    bin_ids, offsets = [], []
    for index, length in enumerate(lengths):
        bin_id, free_size = index, capacity
        if (best_fit_idx := bisect_left(free_sizes, length)) < len(free_sizes):
            free_size = free_sizes[best_fit_idx]
            bin_id = bins_by_free_size[free_size].pop()
            if not bins_by_free_size[free_size]:
                del bins_by_free_size[free_size], free_sizes[best_fit_idx]
        bin_ids.append(bin_id)
        offsets.append(capacity - free_size)
        if free_size - length not in bins_by_free_size:
            insort(free_sizes, free_size - length)
        bins_by_free_size.setdefault(free_size - length, []).append(bin_id)
    return bin_ids, offsets
