"""Exact global ranks without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.operators.joins import join_dimension, salted_join
from basketlens.sources.scratch import materialize


def rank_values(observations: DataFrame) -> DataFrame:
    """Count the lower (``n_below``) and total (``n_all``) observations for each distinct (``measure``, ``value``).

    Equal values are pre-aggregated, so a heavily skewed value becomes a single row. The distinct values
    are range-partitioned, and each partition's running count is offset by the totals of the preceding ones.
    """
    counts = observations.groupBy("measure", "value").count()
    # Range boundaries are sampled, so materialize to give both consumers the same partitioning.
    partitioned_df = materialize(
        counts.repartitionByRange("measure", "value").withColumn(
            "range", F.spark_partition_id()
        )
    )
    measure_window = Window.partitionBy("measure")
    offsets = (
        partitioned_df.groupBy("measure", "range")
        .agg(F.sum("count").alias("count"))
        .select(
            "measure",
            "range",
            (
                F.sum("count").over(measure_window.orderBy("range")) - F.col("count")
            ).alias("offset"),
            F.sum("count").over(measure_window).alias("n_all"),
        )
    )
    local_rank = F.sum("count").over(
        Window.partitionBy("measure", "range").orderBy("value")
    ) - F.col("count")
    return join_dimension(partitioned_df, offsets, ["measure", "range"]).select(
        "measure", "value", (F.col("offset") + local_rank).alias("n_below"), "n_all"
    )


def compute_percent_ranks(
    df: DataFrame, key: str, measures: Sequence[str]
) -> DataFrame:
    """Compute ``<measure>_rank`` for each row and measure: the fraction of all rows with a strictly lower value."""
    observations = df.select(
        key, F.posexplode(F.array(*measures)).alias("measure", "value")
    )
    percent_ranks = rank_values(observations).selectExpr(
        "measure", "value", "n_below / n_all AS fraction"
    )
    ranked_df = salted_join(observations, percent_ranks, ["measure", "value"], "inner")
    return ranked_df.groupBy(key).agg(
        *(
            F.expr(f"max(fraction) FILTER (WHERE measure = {index}) AS `{name}_rank`")
            for index, name in enumerate(measures)
        )
    )


def assign_contiguous_folds(df: DataFrame, key: str, n_folds: int) -> DataFrame:
    """Add a 0-based ``fold`` by splitting the unique key into equal-sized ranges; the first folds take the remainder."""
    key_ranks = rank_values(
        df.select(F.lit(0).alias("measure"), F.col(key).alias("value"))
    )
    fold_starts = [
        f"{fold} * (n_all DIV {n_folds}) + least({fold}, n_all % {n_folds})"
        for fold in range(1, n_folds)
    ]
    boundary_rows = (
        key_ranks.filter(f"n_below IN ({', '.join(fold_starts)})")
        .select("value")
        .collect()
    )
    boundary_flags = [(F.col(key) >= row.value).cast("int") for row in boundary_rows]
    return df.withColumn("fold", sum(boundary_flags, F.lit(0)))
