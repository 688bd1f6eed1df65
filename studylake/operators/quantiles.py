"""Exact quantiles of day counts without collecting a group's rows.

Rows are first counted by group and value, which distributes skewed groups across the cluster. This reduces each
group to one row per distinct day count, which is bounded by the date range.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studylake.functions.text import ColumnOrName


def histogram(
    rows: DataFrame, keys: Sequence[ColumnOrName], value: ColumnOrName
) -> DataFrame:
    """Return the `frequency` of each value in each group."""
    return rows.groupBy(*keys, value).agg(F.count("*").alias("frequency"))


def quantile(value: ColumnOrName, q: float) -> Column:
    """Return an aggregate for quantile `q` over a `histogram`, using linear interpolation and ignoring nulls."""
    return F.percentile(value, q, F.col("frequency"))
