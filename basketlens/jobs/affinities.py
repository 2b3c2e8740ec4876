"""Shopper affinities, updated incrementally with each data delivery."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from basketlens.operators import baskets, shoppers, tallies
from basketlens.schema import ORDER_GAP_COLUMN, STREAMING_SHARE_COLUMNS
from basketlens.sources.store import VersionedStore
from basketlens.sources.tables import SalesTables

logger = logging.getLogger(__name__)

_MEASURES = (ORDER_GAP_COLUMN, *STREAMING_SHARE_COLUMNS)


class AffinityTable:
    """Stores per-user sums and counts, so new order lines can be merged without reprocessing history."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.store = VersionedStore(spark, root)

    def merge(self, delivery_id: str, delivery: SalesTables) -> bool:
        """Merge a delivery's order lines idempotently. Returns False if its ID was already merged.

        The ID is committed atomically with the table, so a failure leaves either both or neither.
        """
        if self.store.has_applied(delivery_id):
            logger.info("Delivery %r has been merged already", delivery_id)
            return False
        order_totals = baskets.aggregate_running_shares(
            delivery.lines, delivery.catalogue
        )
        user_totals = shoppers.aggregate_user_totals(
            order_totals.join(baskets.clean_orders(delivery.orders), "order_id"),
            _MEASURES,
        )
        if not self.store.is_empty():
            combined_totals = self.store.read("tallies").unionByName(user_totals)
            user_totals = combined_totals.groupBy("user_id").agg(
                *tallies.merge_total_exprs(_MEASURES)
            )
        self.store.replace("tallies", user_totals, tag=delivery_id)
        return True

    def read(self) -> DataFrame:
        """Return each user's order line count, mean gap between orders and shares."""
        return shoppers.compute_affinities(self.store.read("tallies"), _MEASURES)
