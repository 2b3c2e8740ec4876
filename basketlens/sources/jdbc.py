"""JDBC access to a copy of the order types, for applications that query them from a SQL database."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class OrderTypeDatabase:
    """JDBC table of order types. ``properties`` holds the credentials. The driver JAR must be on Spark's classpath."""

    url: str
    table: str = "ordertypes"
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)

    def write(self, order_types: DataFrame, append: bool = False) -> None:
        """Overwrite or append to the table, creating it if it does not exist.

        There is only one row per order type, so one connection inserts them in a single transaction.
        """
        properties = {"truncate": "true", "numPartitions": "1", **self.properties}
        order_types.write.jdbc(
            self.url, self.table, "append" if append else "overwrite", properties
        )

    def read(self, spark: SparkSession, label: int | None = None) -> DataFrame:
        """Read the order types, optionally filtered by ``label``. The filter is pushed down to the database."""
        order_types = spark.read.jdbc(
            self.url, self.table, properties=dict(self.properties)
        )
        return (
            order_types
            if label is None
            else order_types.filter(F.col("label") == label)
        )
