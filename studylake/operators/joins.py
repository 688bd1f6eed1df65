"""Join helpers for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_KEY_HASH = "_key_hash"


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows`, whose keys may be skewed, to `lookup`, which has few rows per key.

    Adaptive query execution broadcasts `lookup` if it is small at runtime, and otherwise splits skewed partitions
    across tasks. Splitting requires both sides to come directly from a shuffle, which is not true of a side
    just aggregated by the same keys. Adding the key hash as an extra join key forces that shuffle.

    When every row has a match, prefer a `left` join: it prevents Spark from broadcasting `rows` instead.
    """
    key_hash = F.xxhash64(*keys)
    joined = rows.withColumn(_KEY_HASH, key_hash).join(
        lookup.withColumn(_KEY_HASH, key_hash), [*keys, _KEY_HASH], how
    )
    return joined.drop(_KEY_HASH)


def never_broadcast(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a side far larger than Spark estimates, e.g. exploded rows or compressed payloads."""
    return rows.hint("merge")
