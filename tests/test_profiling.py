"""Test that approximate aggregates stay within their error bounds and the histogram handles a single distinct size."""

import numpy as np

from basketlens.operators import profiling
from basketlens.plans import baskets, catalogue
from basketlens.sources.small import create_small_dataframe
from tests.support import collect_sorted_tuples, to_indexed_pandas, sql_to_pandas


def test_approx_shopper_reach_is_close_to_exact_count(spark, any_dir):
    lines_pdf = sql_to_pandas(any_dir, "enriched_lines", "order_id").dropna(
        subset=["user_id", "aisle_id"]
    )
    exact_counts = lines_pdf.groupby("aisle_id").user_id.agg(["size", "nunique"])
    result = to_indexed_pandas(
        catalogue.approx_shopper_reach(spark, any_dir), "aisle_id"
    )
    assert list(result.index) == list(exact_counts.index) and list(
        result.n_lines
    ) == list(exact_counts["size"])
    np.testing.assert_allclose(
        result.approx_shoppers, exact_counts["nunique"], rtol=0.03
    )


def test_approx_percentiles_are_observed_sizes_within_rank_error(spark, any_dir):
    sizes = sql_to_pandas(any_dir, "order_sizes", "order_id").order_size
    result = collect_sorted_tuples(baskets.approx_order_size_quantiles(spark, any_dir))
    assert [row[0] for row in result] == [10, 25, 50, 75, 90, 99]
    for percentile, size, n_orders in result:
        assert n_orders == len(sizes) and (sizes == size).any()
        assert (
            100 * (sizes < size).mean() - 0.1
            <= percentile
            <= 100 * (sizes <= size).mean() + 0.1
        )


def test_single_order_size_falls_in_middle_histogram_bin(spark):
    histogram = collect_sorted_tuples(
        profiling.size_histogram(
            create_small_dataframe(spark, [(4,)] * 3, "order_size long"), 20
        )
    )
    assert (histogram[0][1], histogram[-1][2]) == (3.5, 4.5)
    assert [row for row in histogram if row[3]] == [(11, 4.0, 4.05, 3)]
