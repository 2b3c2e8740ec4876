"""Z-score standardization using the mean and population standard deviation. Constant columns become 0."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.numeric import to_double_array, to_sql_double


def _moments_by_position(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the mean and standard deviation per group and index (``place``) of the ``values`` array.

    Constant values get a standard deviation of exactly 0, which floating-point summation wouldn't guarantee.
    """
    exploded_df = df.select(*by, F.posexplode("values").alias("place", "value"))
    return exploded_df.groupBy(*by, "place").agg(
        F.expr("avg(value) AS mean"),
        F.expr("IF(min(value) = max(value), 0, stddev_pop(value)) AS deviation"),
    )


def moments_by_group(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the element-wise ``means`` and standard ``deviations`` of the ``values`` array per group."""
    sorted_moments = F.sort_array(
        F.collect_list(F.struct("place", "mean", "deviation"))
    )
    group_moments = (
        _moments_by_position(df, by).groupBy(*by).agg(sorted_moments.alias("places"))
    )
    return group_moments.selectExpr(
        *by, "places.mean AS means", "places.deviation AS deviations"
    )


@dataclass(frozen=True)
class Scaling:
    """A standard scaler: per-column means and standard deviations that can be reused on other DataFrames."""

    columns: Sequence[str]
    means: Sequence[float]
    deviations: Sequence[float]

    @classmethod
    def identity(cls, columns: Sequence[str]) -> Scaling:
        """Return a scaler that leaves values unchanged."""
        return cls(columns, [0.0] * len(columns), [1.0] * len(columns))

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Scaling:
        """Fit the scaler in a single pass. The columns must not contain missing values."""
        moments = _moments_by_position(
            df.select(to_double_array(columns).alias("values")), by=[]
        ).collect()
        if not moments:
            return cls.identity(columns)
        _, means, deviations = map(list, zip(*sorted(moments)))
        return cls(columns, means, deviations)

    def apply(self, df: DataFrame, into: Sequence[str] | None = None) -> DataFrame:
        """Standardize the columns in place, or into new columns with the given names."""
        scaled_exprs = {
            output_name: (
                f"(`{name}` - {to_sql_double(mean)}) * {to_sql_double(1 / stddev)}"
                if stddev
                else "0D"
            )
            for output_name, name, mean, stddev in zip(
                into or self.columns, self.columns, self.means, self.deviations
            )
        }
        output_exprs = {name: f"`{name}`" for name in df.columns} | scaled_exprs
        return df.selectExpr(
            *(f"{expr} AS `{name}`" for name, expr in output_exprs.items())
        )


def standardize(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Standardize columns using their own means and standard deviations."""
    return Scaling.fit(df, columns).apply(df)
