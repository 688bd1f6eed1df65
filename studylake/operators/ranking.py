"""Top-ranked row selection, globally or per key. Each task reduces its own rows before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from studylake.functions.text import ColumnOrName


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    select_fn,
    rank: ColumnOrName,
    extra_aggs: Sequence[Column],
) -> DataFrame:
    values = F.struct(*[name for name in df.columns if name not in keys])
    aggregated = df.groupBy(*keys).agg(
        select_fn(values, rank).alias("_row"), *extra_aggs
    )
    original_cols = [name if name in keys else f"_row.{name}" for name in df.columns]
    return aggregated.select(*original_cols, *aggregated.columns[len(keys) + 1 :])


def last_per_key(
    df: DataFrame, keys: Sequence[str], rank: ColumnOrName, *extra_aggs: Column
) -> DataFrame:
    """Return the row with the maximum `rank` per key, plus any `extra_aggs` computed over all rows of that key."""
    return _select_row_per_key(df, keys, F.max_by, rank, extra_aggs)


def first_per_key(
    df: DataFrame, keys: Sequence[str], rank: ColumnOrName, *extra_aggs: Column
) -> DataFrame:
    """Return the row with the minimum `rank` per key, plus any `extra_aggs` computed over all rows of that key."""
    return _select_row_per_key(df, keys, F.min_by, rank, extra_aggs)


def top_k(
    df: DataFrame, k: int, *order_by: ColumnOrName, rank: str = "rank"
) -> DataFrame:
    """Return the first `k` rows sorted by `order_by`, ranked from 1."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn(rank, F.row_number().over(Window.orderBy(*order_by)))
    )


def top_k_per_key(
    df: DataFrame,
    keys: Sequence[str],
    k: int,
    *order_by: ColumnOrName,
    rank: str = "rank",
) -> DataFrame:
    """Return the first `k` rows per key sorted by `order_by`, ranked from 1.

    Spark plans this as a window group limit: each task shuffles at most `k` rows per key, regardless of skew.
    """
    ranked = df.withColumn(
        rank, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(F.col(rank) <= k)
