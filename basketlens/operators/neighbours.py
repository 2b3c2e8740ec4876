"""Exact k-nearest-neighbour search for low-dimensional data.

Points are partitioned into tiles of equal count (sort-tile-recursive packing; Leutenegger, Lopez and
Edgington, 1997). Each point first searches its own tile to bound the distance to its neighbours,
then searches only the tiles within that radius. Each task processes at most one tile of candidates at a time.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.matrices import to_matrix
from basketlens.functions.numeric import to_double_array, uniform_hash
from basketlens.operators.joins import join_dimension, salt_hot_keys, salted_join
from basketlens.sources.scratch import materialize

POINTS_PER_TILE = 1_000
_SEARCHES_PER_TASK = 100_000
_QUERIES_PER_BATCH = 128
# Upper bound on the jitter added during tiling, which lets equal coordinates be split across tiles.
_EPSILON = 1e-9
_MATCH_SCHEMA = pa.schema(
    [("site", pa.int64()), ("neighbour_id", pa.int64()), ("distance", pa.float64())]
)


@dataclass(frozen=True)
class _AxisSplit:
    """A split along one axis, holding the ``bounds`` that divide each parent ``tile`` into slabs."""

    axis: int
    n_slabs: int
    bounds: DataFrame


def find_nearest_neighbours(
    table: DataFrame,
    key: str,
    axes: Sequence[str],
    k: int,
    points_per_tile: int = POINTS_PER_TILE,
) -> DataFrame:
    """Return each row's ``k`` nearest other rows by Euclidean distance, breaking ties by lowest key."""
    points = materialize(
        table.select(F.col(key).alias("id"), to_double_array(axes).alias("position"))
    )
    # Rows at the same position (a site) share one search. Only a site's k + 1 lowest ids can be neighbours.
    id_rank = F.row_number().over(Window.partitionBy("position").orderBy("id"))
    candidates = materialize(
        points.withColumn("seniority", id_rank).filter(F.col("seniority") <= k + 1)
    )
    nearest = _find_site_neighbours(candidates, len(axes), k + 1, points_per_tile)

    neighbours = F.slice(
        F.filter("nearest", lambda match: match["neighbour_id"] != F.col("id")), 1, k
    )
    ranked = salted_join(points, nearest, ["position"], "inner").select(
        "id", F.posexplode(neighbours)
    )
    return ranked.select(
        F.col("id").alias(key),
        (F.col("pos") + 1).alias("neighbour_rank"),
        "col.neighbour_id",
        "col.distance",
    )


def _find_site_neighbours(
    candidates: DataFrame, n_axes: int, n_wanted: int, points_per_tile: int
) -> DataFrame:
    """Return each site's ``position`` with its ``nearest`` candidates sorted by distance, including its own rows."""
    tiled, splits = _assign_tiles(candidates, n_axes, points_per_tile)
    sites = tiled.filter("seniority = 1").selectExpr("id AS site", "position", "tile")
    local_matches = materialize(
        _search_tiles(
            sites.withColumn("reach", F.lit(math.inf)), tiled, ["tile"], n_wanted
        )
    )

    radius = F.when(F.count("*") >= n_wanted, F.max("distance")).otherwise(math.inf)
    sites_with_radius = sites.join(
        local_matches.groupBy("site").agg(radius.alias("reach")), "site"
    )
    queries = materialize(_find_tiles_in_radius(sites_with_radius, splits))
    cross_tile_matches = _search_tiles(
        *salt_hot_keys(queries, tiled, ["tile"], _SEARCHES_PER_TASK), n_wanted
    )

    distance_rank = F.row_number().over(
        Window.partitionBy("site").orderBy("distance", "neighbour_id")
    )
    nearest = (
        local_matches.unionByName(cross_tile_matches)
        .withColumn("place", distance_rank)
        .filter(F.col("place") <= n_wanted)
        .groupBy("site")
        .agg(
            F.sort_array(F.collect_list(F.struct("distance", "neighbour_id"))).alias(
                "nearest"
            )
        )
    )
    return sites.join(nearest, "site").select("position", "nearest")


def _slab_index(value: Column) -> Column:
    return F.size(F.filter("bounds", lambda bound: bound < value))


def _assign_tiles(
    points: DataFrame, n_axes: int, points_per_tile: int
) -> tuple[DataFrame, list[_AxisSplit]]:
    """Add ``tile`` by splitting each non-constant axis in turn at its quantiles. Also return the splits."""
    variation_exprs = [
        F.expr(f"min(position[{axis}]) < max(position[{axis}])")
        for axis in range(n_axes)
    ]
    n_points, *axis_varies = points.agg(F.count("*"), *variation_exprs).first()
    axes = [axis for axis in range(n_axes) if axis_varies[axis]]

    tiled = points.withColumn("tile", F.lit(0).cast("long"))
    splits = []
    tiles_needed = n_points / points_per_tile
    for depth, axis in enumerate(axes):
        if tiles_needed <= 1:
            break
        n_slabs = math.ceil(tiles_needed ** (1 / (len(axes) - depth)))
        tiled = tiled.withColumn(
            "nudged",
            F.col("position")[axis] + _EPSILON * uniform_hash("tile", axis, "id"),
        )
        quantiles = F.percentile_approx(
            "nudged", [slab / n_slabs for slab in range(1, n_slabs)]
        )
        split = _AxisSplit(
            axis,
            n_slabs,
            materialize(tiled.groupBy("tile").agg(quantiles.alias("bounds"))),
        )
        child_tile = F.col("tile") * n_slabs + _slab_index(F.col("nudged"))
        tiled = (
            join_dimension(tiled, split.bounds, ["tile"])
            .withColumn("tile", child_tile)
            .drop("bounds", "nudged")
        )
        splits.append(split)
        tiles_needed /= n_slabs
    return materialize(tiled), splits


def _find_tiles_in_radius(sites: DataFrame, splits: Sequence[_AxisSplit]) -> DataFrame:
    """Return one row per site and tile within its search radius (``reach``), excluding the site's own tile."""
    radius, slab = F.col("reach"), F.col("slab")
    queries = sites.selectExpr(
        "site", "position", "reach", "tile AS home", "0L AS tile", "0D AS squared_gap"
    )
    for split in splits:
        value = F.col("position")[split.axis]
        slabs = F.sequence(
            _slab_index(value - radius - 2 * _EPSILON),
            _slab_index(value + radius + 2 * _EPSILON),
        )
        slab_distance = F.greatest(
            F.get("bounds", slab - 1) - value, value - F.get("bounds", slab)
        )
        gap = F.greatest(slab_distance - 2 * _EPSILON, F.lit(0.0))
        queries = (
            join_dimension(queries, split.bounds, ["tile"], "inner")
            .withColumn("slab", F.explode(slabs))
            .withColumns(
                {
                    "tile": F.col("tile") * split.n_slabs + slab,
                    "squared_gap": F.col("squared_gap") + gap * gap,
                }
            )
            .filter(F.col("squared_gap") <= radius * radius)
            .drop("bounds", "slab")
        )
    return queries.filter("tile != home").drop("home", "squared_gap")


def _search_tiles(
    sites: DataFrame, candidates: DataFrame, keys: Sequence[str], n_wanted: int
) -> DataFrame:
    """Find each site's ``n_wanted`` nearest candidates per tile, including ties, within its search radius."""

    def search_tile(queries: pa.Table, tile_points: pa.Table) -> pa.Table:
        if not len(queries) or not len(tile_points):
            return _MATCH_SCHEMA.empty_table()
        ids = tile_points["id"].to_numpy()
        positions = to_matrix(tile_points["position"])
        kth = min(n_wanted, len(ids)) - 1
        matches = []
        for batch in queries.combine_chunks().to_batches(_QUERIES_PER_BATCH):
            axis_coords = zip(to_matrix(batch["position"]).T, positions.T)
            distances = np.sqrt(
                sum(
                    np.subtract.outer(query, point) ** 2 for query, point in axis_coords
                )
            )
            max_distance = np.minimum(
                np.partition(distances, kth)[:, kth], batch["reach"].to_numpy()
            )
            query_idx, point_idx = np.nonzero(distances <= max_distance[:, None])
            match_columns = [
                batch["site"].take(query_idx),
                ids[point_idx],
                distances[query_idx, point_idx],
            ]
            matches.append(pa.table(match_columns, schema=_MATCH_SCHEMA))
        return pa.concat_tables(matches)

    candidate_points = candidates.select(
        *(F.col(name).alias(name) for name in (*keys, "id", "position"))
    )
    cogrouped = sites.groupBy(*keys).cogroup(candidate_points.groupBy(*keys))
    return cogrouped.applyInArrow(
        search_tile, "site long, neighbour_id long, distance double"
    )
