"""Fuzzy matching of strings that differ by a typo, using shared signatures instead of pairwise comparison."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from studylake.functions.text import ColumnOrName, as_column
from studylake.operators.joins import lookup_join, never_broadcast
from studylake.operators.ranking import first_per_key


def with_edit_signatures(df: DataFrame, text_col: str) -> DataFrame:
    """Return one row per `signature` of `text_col`. Two strings share one iff their edit distance is at most 1.

    A signature is a 128-bit hash of the prefix and suffix around one position, which is a code point or the gap
    between two. Strings that share a signature can differ only at that position.
    """
    position = F.col("_place")
    prefix = F.substring(text_col, 1, F.shiftright(position, 1))
    suffix = F.substr(F.col(text_col), F.shiftright(position + 1, 1) + 1)
    return (
        df.withColumn("_place", F.explode(F.sequence(F.lit(0), 2 * F.length(text_col))))
        .select(*df.columns, prefix.alias("_head"), suffix.alias("_tail"))
        .select(
            *df.columns,
            F.struct(
                F.xxhash64("_head", "_tail"), F.xxhash64(F.lit(1), "_tail", "_head")
            ).alias("signature"),
        )
    )


def find_single_edit_links(df: DataFrame, text_col: str) -> DataFrame:
    """Return edges (`source`, `target`) connecting all distinct values of `text_col` that are one edit apart.

    Strings that share a signature (at most one per character of the alphabet) are each linked to their minimum.
    """
    min_text = F.min(text_col).over(Window.partitionBy("signature"))
    edges = with_edit_signatures(df.select(text_col), text_col).select(
        F.col(text_col).alias("source"), min_text.alias("target")
    )
    return edges.filter(F.col("source") != F.col("target"))


def deletions(word: ColumnOrName) -> Column:
    """Return an array of `word` and all of its single-character deletions."""
    word = as_column(word)
    positions = F.sequence(F.lit(0), F.length(word))
    return F.transform(
        positions,
        lambda pos: F.concat(F.substring(word, 1, pos), F.substr(word, pos + 2)),
    )


def find_best_match(
    queries: DataFrame, reference: DataFrame, keys: Sequence[str], id_col: str
) -> DataFrame:
    """Match `queries` to `reference` on `form` and return the lowest `rank` per `keys`, with the matching `id_col`.

    Both inputs have `form` and `rank` columns, and their ranks are summed. If the lowest rank maps to several ids,
    the match is ambiguous and is dropped. Forms shared by many ids are aggregated before the join.
    """
    forms = reference.groupBy("form", F.col("rank").alias("listed_rank")).agg(
        F.min(id_col).alias("low"), F.max(id_col).alias("high")
    )
    candidates = lookup_join(queries, never_broadcast(forms), ["form"])
    per_rank = candidates.groupBy(
        *keys, (F.col("rank") + F.col("listed_rank")).alias("rank")
    )
    matches = per_rank.agg(
        F.when(F.min("low") == F.max("high"), F.min("low")).alias(id_col)
    )
    return first_per_key(matches, keys, "rank").dropna(subset=id_col)
