"""Exact deduplication using the block naming algorithm of Karp, Miller and Rosenberg (1972).

Texts are split into fixed-size blocks. The blocks are sorted, and equal blocks get the same id (the `name` column)
from their sort position. Adjacent ids are then paired and the pairs get ids in the same way, until each document has
a single id. Two texts get the same id if and only if they are equal: hashes are used only for partitioning.
"""

import json
import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from studylake.llm.arrays import bind_once
from studylake.llm.documents import (
    join_on_document_key,
    document_key,
    select_documents,
    lower_ascii,
    text_or_empty,
    workspace,
)
from studylake.operators.joins import lookup_join
from studylake.scratch import materialize

BLOCK_BYTES = 1024
# To limit skew, copies of a block are salted into runs of 1/10,000 of all blocks, subject to a minimum run size.
_MAX_RUNS = 10_000
_LEAST_RUN_ROWS = 200


def mark_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add `keep_id` (the id retained from the row's duplicate group), `group_size` and `kept` to every row.

    Texts are compared in full after ASCII lowercasing, with null treated as empty. The largest id is retained; a null
    id is retained only if the group has no other. Repeated rows get the same values and each counts towards
    `group_size`. Other columns pass through, and empty input gives empty output.
    """
    return join_on_document_key(docs, _find_duplicates(docs, block_bytes))


def drop_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return the rows that `mark_duplicates` flags as `kept`, unchanged. Repeated rows are returned once."""
    return select_documents(docs, _find_duplicates(docs, block_bytes).filter("kept"))


def normalized_text() -> Column:
    """Return the text normalized for comparison: ASCII-lowercased, with null as empty."""
    return lower_ascii(text_or_empty())


def _find_duplicates(docs: DataFrame, block_bytes: int) -> DataFrame:
    with workspace(docs.sparkSession) as persist_result:
        content_ids = materialize(
            _compute_content_ids(_split_into_blocks(docs, block_bytes))
        )
        groups = content_ids.groupBy("identity").agg(
            F.max(F.struct("key.doc_id", "key")).alias("keeper"),
            F.sum("n_rows").alias("group_size"),
        )
        return persist_result(
            lookup_join(content_ids, groups, ["identity"], "left").selectExpr(
                "key",
                "keeper.doc_id AS keep_id",
                "group_size",
                "key = keeper.key AS kept",
            )
        )


def _split_into_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Explode documents into blocks with `position`, `value` and `width` (block count). Empty texts have one block."""

    def split_text(text: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.length(text), F.lit(1)), F.lit(block_bytes)
        )
        return F.transform(starts, lambda start: F.substring(text, start, block_bytes))

    split_docs = docs.select(
        document_key().alias("key"),
        bind_once(normalized_text().cast("binary"), split_text).alias("blocks"),
    )
    with_counts = split_docs.withColumns(
        {"width": F.size("blocks"), "n_rows": F.lit(1)}
    )
    return with_counts.select(
        "key", "width", "n_rows", F.posexplode("blocks").alias("position", "value")
    )


def _compute_content_ids(blocks: DataFrame) -> DataFrame:
    """Compute `identity` and `n_rows` per document `key`. Each level halves the items and drops finished documents."""
    max_width, n_runs = _compute_block_stats(blocks)
    items = blocks.withColumn("n_runs", n_runs)
    levels = []
    for level in range((max_width - 1).bit_length() + 1):
        levels.append(_assign_run_ids(items).withColumn("level", F.lit(level)))
        items = _pair_adjacent_ids(_unify_run_ids(levels[-1]).filter("width > 1"))
    finished = _unify_run_ids(reduce(DataFrame.unionByName, levels)).filter("width = 1")
    return finished.groupBy("key", F.struct("name", "level").alias("identity")).agg(
        F.sum("n_rows").alias("n_rows")
    )


def _compute_block_stats(blocks: DataFrame) -> tuple[int, Column]:
    """Return the maximum width and each block's number of salted runs. Fewer than `_MAX_RUNS` values need salting."""
    block_hash = F.xxhash64("value")
    counts = blocks.groupBy(block_hash.alias("route")).agg(
        F.count("*").alias("n"), F.max("width").alias("width")
    )
    counts = materialize(counts)
    n_blocks, max_width = counts.agg(F.sum("n"), F.max("width")).fillna(1).first()
    rows_per_run = max(math.ceil(n_blocks / _MAX_RUNS), _LEAST_RUN_ROWS)
    runs_by_hash = {
        hashed: math.ceil(n / rows_per_run)
        for hashed, n, _ in counts.filter(F.col("n") > rows_per_run).collect()
    }
    runs_lookup = F.from_json(F.lit(json.dumps(runs_by_hash)), "map<string, int>")
    return max_width, F.when(
        block_hash.isin(*runs_by_hash), runs_lookup[block_hash.cast("string")]
    ).otherwise(1)


def _assign_run_ids(items: DataFrame) -> DataFrame:
    """Sort the items and replace each `value` with an id (`name`): the first row id in its run of equal values.

    Frequent values are salted across several runs. The first item of each such run retains the value in `head`.
    """
    run_keys = ["value", "run"]
    salted = items.withColumn(
        "run", F.pmod(F.xxhash64("key", "position"), F.col("n_runs"))
    )
    indexed = (
        salted.repartition(*run_keys)
        .sortWithinPartitions(*run_keys)
        .withColumn("place", F.monotonically_increasing_id())
    )
    with_ids = indexed.withColumn(
        "name", F.min("place").over(Window.partitionBy(*run_keys))
    )
    is_head = (F.col("n_runs") > 1) & (F.col("place") == F.col("name"))
    head = F.when(is_head, F.col("value").cast("string").cast("binary"))
    return materialize(with_ids.withColumn("head", head).drop("value", "run", "place"))


def _unify_run_ids(items: DataFrame) -> DataFrame:
    """Assign all runs of a value their minimum id. Only the run heads are shuffled to compute that minimum."""
    min_id = F.min("name").over(Window.partitionBy("head", "level"))
    canonical_ids = items.filter(F.col("head").isNotNull()).select(
        "name", "level", min_id.alias("agreed")
    )
    return items.join(canonical_ids, ["name", "level"], "left").withColumn(
        "name", F.coalesce("agreed", "name")
    )


def _pair_adjacent_ids(items: DataFrame) -> DataFrame:
    """Pair each id at an even position with the next, if any. A pair is at most as frequent as its rarer element."""
    is_left = F.col("position") % 2 == 0
    left, right = (F.max(F.when(side, F.col("name"))) for side in (is_left, ~is_left))
    pairs = items.groupBy("key", F.shiftright("position", 1).alias("pair")).agg(
        F.struct(left.alias("left"), right.alias("right")).alias("value"),
        F.shiftright(F.max("width") + 1, 1).alias("width"),
        F.sum(F.when(is_left, F.col("n_rows"))).alias("n_rows"),
        F.min("n_runs").alias("n_runs"),
    )
    return pairs.withColumnRenamed("pair", "position")
