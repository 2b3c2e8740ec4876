"""Mergeable totals (sums and counts) for computing shares.

Means can't be re-aggregated, but sums and counts can. Order lines are therefore aggregated once per order,
and baskets, shopper profiles, late-arriving lines and new batches all reuse those totals without
rescanning the lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from basketlens.schema import CATEGORIES, ORDER_GAP_COLUMN

# The column that counts each measure's non-null lines. Flags from one table are null together, so they share one.
_COUNT_COLUMN_BY_MEASURE = {
    ORDER_GAP_COLUMN: "n_with_gap",
    "reordered": "n_with_reorder_flag",
    "organic": "n_with_product",
    "popular": "n_with_product",
    **dict.fromkeys(CATEGORIES, "n_with_aisle"),
}


def total_column_names(measures: Sequence[str]) -> list[str]:
    """Return the names of the count and sum columns for the given measures."""
    count_columns = dict.fromkeys(
        _COUNT_COLUMN_BY_MEASURE[measure] for measure in measures
    )
    return ["n_lines", *count_columns, *(f"sum_{measure}" for measure in measures)]


def line_total_exprs(measures: Sequence[str]) -> list[Column]:
    """Return aggregate expressions that compute totals from order lines."""
    measure_by_count_column = {
        _COUNT_COLUMN_BY_MEASURE[measure]: measure for measure in measures
    }
    return [
        F.expr("count(*) AS n_lines"),
        *(
            F.expr(f"count({measure}) AS {count_column}")
            for count_column, measure in measure_by_count_column.items()
        ),
        *(F.expr(f"sum({measure}) AS sum_{measure}") for measure in measures),
    ]


def gap_total_exprs() -> dict[str, Column]:
    """Return the order gap's count and sum expressions for an aggregated order, weighted by its line count."""
    return {
        _COUNT_COLUMN_BY_MEASURE[ORDER_GAP_COLUMN]: F.expr(
            f"IF({ORDER_GAP_COLUMN} IS NULL, 0, n_lines)"
        ),
        f"sum_{ORDER_GAP_COLUMN}": F.expr(f"{ORDER_GAP_COLUMN} * n_lines"),
    }


def merge_total_exprs(measures: Sequence[str], where: str = "true") -> list[Column]:
    """Return aggregate expressions that sum the totals of rows matching a SQL predicate."""
    return [
        F.expr(f"sum({name}) FILTER (WHERE {where}) AS {name}")
        for name in total_column_names(measures)
    ]


def has_all_measures(measures: Sequence[str]) -> Column:
    """Return true where every measure has at least one non-null value."""
    return F.expr(
        " AND ".join(
            dict.fromkeys(
                f"{_COUNT_COLUMN_BY_MEASURE[measure]} > 0" for measure in measures
            )
        )
    )


def means(measures: Sequence[str]) -> list[Column]:
    """Return each measure's mean over the lines where it is non-null, or null if there are none."""
    return [
        F.expr(f"try_divide(sum_{name}, {_COUNT_COLUMN_BY_MEASURE[name]}) AS {name}")
        for name in measures
    ]
