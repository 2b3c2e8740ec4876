"""A keyed table that supports frequent small upserts without a full rewrite."""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.sources.files import StoragePath
from basketlens.sources.store import VersionedStore, Version


class KeyedTable:
    """A merge-on-read table of Parquet layers, oldest first. Reads return the latest row for each key.

    An upsert writes the changed rows as a new layer and compacts it with preceding layers only while they are
    at most twice its accumulated size. Layer sizes therefore shrink geometrically, a read opens a logarithmic
    number of layers, and the base layer is rewritten only once the changes reach about half its size.
    """

    def __init__(self, store: VersionedStore, key: str) -> None:
        self.store = store
        self.key = key

    def upsert(self, changes_df: DataFrame, tag: str) -> None:
        """Insert or replace rows. ``changes_df`` must have at most one row per key."""
        previous_layers = (
            [] if self.store.is_empty() else self.layers(self.store.latest())
        )
        with self.store.new_version(tag) as version:
            table_name, delta_df = "changes", version.write("changes", changes_df)
            layers, n_rows = list(previous_layers), delta_df.count()
            while layers and layers[-1]["n_rows"] <= 2 * n_rows:
                n_rows += layers.pop()["n_rows"]
            if dfs_to_compact := [
                self._read_layer(layer) for layer in previous_layers[len(layers) :]
            ]:
                table_name, n_rows = (
                    "folded",
                    version.write(
                        "folded", self._overlay([*dfs_to_compact, delta_df])
                    ).count(),
                )
            layers.append(
                {"version": version.number, "table": table_name, "n_rows": n_rows}
            )
            StoragePath(version.spark, version.path("layers.json")).create(
                json.dumps(layers)
            )
        self.store.expire(in_use=[layer["version"] for layer in layers])

    def read(self) -> DataFrame:
        return self._overlay(
            [self._read_layer(layer) for layer in self.layers(self.store.latest())]
        )

    def layers(self, version: Version) -> list[dict]:
        """Return the manifest for a commit: each layer's version, table name and row count."""
        return json.loads(
            StoragePath(version.spark, version.path("layers.json")).read()
        )

    def _read_layer(self, layer: dict) -> DataFrame:
        return self.store.version(layer["version"]).read(layer["table"])

    def _overlay(self, layer_dfs: Sequence[DataFrame]) -> DataFrame:
        base_df, *delta_dfs = layer_dfs
        if not delta_dfs:
            return base_df
        indexed_dfs = [
            df.withColumn("layer", F.lit(index)) for index, df in enumerate(delta_dfs)
        ]
        recency_rank = F.row_number().over(
            Window.partitionBy(self.key).orderBy(F.desc("layer"))
        )
        latest_df = (
            reduce(DataFrame.unionByName, indexed_dfs)
            .withColumn("age", recency_rank)
            .filter("age = 1")
        )
        return base_df.join(latest_df, self.key, "left_anti").unionByName(
            latest_df.drop("layer", "age")
        )
