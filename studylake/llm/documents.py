"""Helpers for reading, keying, filtering and sampling documents."""

import os
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from studylake.errors import require_setting
from studylake.operators.joins import lookup_join
from studylake.scratch import scratch_scope
from studylake.session import configure, session_settings, get_unset_settings
from studylake.sources.tables import repartition_if_small

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Maximum number of 64-bit rows in the `filter_by_keys` bitmap, regardless of the number of keys.
_BITMAP_ROWS = 2**18


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table from `data_dir`."""
    return read_corpus(spark, f"{data_dir}/documents.parquet")


def read_corpus(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table of documents, repartitioning if needed to use all cores."""
    return repartition_if_small(configure(spark).read.parquet(path), path)


def get_tokenizer_path(name: str) -> str:
    """Return the path of a vocabulary file in the directory set by the `TOKENIZER_DIR` environment variable."""
    return os.path.join(
        require_setting("TOKENIZER_DIR", os.environ.get("TOKENIZER_DIR")), name
    )


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only. Avoids `translate`, which does a lookup for every character."""
    runs = F.regexp_extract_all(text, F.lit("[A-Z]+|[^A-Z]+"), 0)
    lowered = F.transform(
        runs,
        lambda run: F.when((run >= "A") & (run < "["), F.lower(run)).otherwise(run),
    )
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.concat_ws("", lowered)
    )


def is_in_fold(fold: int, n_folds: int = 5) -> Column:
    """Check whether the CRC-32 of the `doc_id` string modulo `n_folds` equals `fold`. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def document_key() -> Column:
    """Build a compact, non-null key that distinguishes documents even if ids repeat. Sorts by id, nulls last."""
    doc_id = F.col("doc_id").cast("bigint")
    return F.struct(
        doc_id.isNull().alias("has_no_id"),
        doc_id.alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text"),
    )


def join_on_document_key(docs: DataFrame, attributes: DataFrame) -> DataFrame:
    """Left-join `attributes`, which must have one row per document `key`, onto `docs`."""
    join_key = _make_temp_column_name()
    keyed_docs = docs.withColumn(join_key, document_key()).drop(
        *attributes.drop("key").columns
    )
    return lookup_join(
        keyed_docs, attributes.withColumnRenamed("key", join_key), [join_key], "left"
    ).drop(join_key)


def select_documents(docs: DataFrame, selected_keys: DataFrame) -> DataFrame:
    """Return one row of `docs` per document whose `key` is in `selected_keys`. Shuffles the texts once."""
    join_key = _make_temp_column_name()
    deduplicated = docs.withColumn(join_key, document_key()).dropDuplicates([join_key])
    return deduplicated.join(
        selected_keys.select(F.col("key").alias(join_key)), join_key, "left_semi"
    ).drop(join_key)


def filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return exactly the rows of `df` whose `key` is in `keys`. Intended for selective filters on wide rows.

    A broadcast bitmap of key hashes prunes most non-matching rows before the shuffle. Its size is bounded, so beyond
    about ten million keys a growing share of false positives reaches the exact semi join.
    """
    bit_index = F.pmod(F.xxhash64("key"), F.lit(64 * _BITMAP_ROWS))
    row = F.shiftright(bit_index, 6)
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), (bit_index % 64).cast("int")
    )
    bitmap = keys.groupBy(row.alias(_make_temp_column_name())).agg(
        F.bit_or(mask).alias(_make_temp_column_name())
    )
    bitmap_row, bits = map(F.col, bitmap.columns)
    candidates = df.join(
        F.broadcast(bitmap),
        (row == bitmap_row) & (bits.bitwiseAND(mask) != 0),
        "left_semi",
    )
    return candidates.join(keys, "key", "left_semi")


def sample_training_documents(
    docs: DataFrame, eligible: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Return a deterministic sample of `eligible`, with `text` joined from `docs` on `doc_id`.

    The sample is capped at `max_rows` rows and `max_bytes` of text. Only the sampled ids are broadcast, and only
    their texts are shuffled.
    """
    id_hash = F.xxhash64("doc_id")
    selected = (
        eligible.orderBy(id_hash, *eligible.columns)
        .limit(max_rows)
        .distinct()
        .withColumnRenamed("doc_id", "drawn_id")
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).filter(
        F.octet_length("text") <= max_bytes
    )
    sample = texts.join(
        F.broadcast(selected), F.col("doc_id").eqNullSafe(F.col("drawn_id"))
    ).drop("drawn_id")
    sort_keys = [id_hash, *sample.columns]
    running_window = Window.orderBy(*sort_keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    sample = (
        sample.orderBy(*sort_keys)
        .limit(max_rows)
        .withColumn("n_bytes", F.sum(F.octet_length("text")).over(running_window))
    )
    return sample.filter(F.col("n_bytes") <= max_bytes).drop("n_bytes")


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a `scratch_scope` that also cleans up each step's shuffle files as soon as its table is written."""
    cleanup_settings = get_unset_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )
    with session_settings(configure(spark), cleanup_settings), scratch_scope(
        spark
    ) as persist_result:
        yield persist_result


def _make_temp_column_name() -> str:
    return f"key_{uuid.uuid4().int}"
