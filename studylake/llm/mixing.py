"""Mix sources to target weights using weighted fair queueing.

Each source queues its documents in shuffled order, once per epoch. A document's virtual finish time is its source's
cumulative word count up to and including that document, divided by the source's target. Sorting by finish time
interleaves the sources proportionally throughout the stream, which is then truncated at the word budget.
"""

from collections.abc import Mapping, Sequence
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from studylake.errors import SettingError
from studylake.llm.documents import WORD_PATTERN, document_key, text_or_empty, workspace
from studylake.operators.joins import lookup_join, never_broadcast
from studylake.scratch import materialize

Weights = Mapping[str | None, float] | Sequence[float]


class MixPlan(NamedTuple):
    """A sampling plan for a source mix, without the document text.

    `rows` holds every input row with its `size` and its source's `source_size` and `target`. `draws` holds one record
    for each time a row is sampled, with its `epoch`, `finish_time` and the stream's cumulative word count (`end`).
    """

    rows: DataFrame
    draws: DataFrame

    def report(self) -> DataFrame:
        """Return each row's `doc_id`, `size`, `source_size`, `target`, `taken` (total words sampled) and `source`."""
        sampled_words = self.draws.groupBy("serial").agg(F.sum("size").alias("taken"))
        report_df = self.rows.join(sampled_words, "serial", "left").fillna(0, "taken")
        return report_df.select(
            "key.doc_id", "size", "source_size", "target", "taken", "queue.source"
        )

    def stream(self, docs: DataFrame) -> DataFrame:
        """Return one row of `docs` per draw, in stream order. `docs` must be the input the plan was built from."""
        keyed_docs = docs.select(
            document_key().alias("key"),
            _source_sort_key().alias("queue"),
            F.struct("*").alias("row"),
        )
        sampled_docs = never_broadcast(
            keyed_docs.dropDuplicates(["key", "queue"])
        ).join(self.draws, ["key", "queue"])
        return sampled_docs.orderBy("end").select("row.*")


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget_ratio: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> MixPlan:
    """Plan a stream of whole documents with at most `budget_ratio` times the word count of `docs`.

    `weights` maps each `source` to its weight, defaulting to 0. A sequence of weights is assigned round-robin to the
    sources in code point order. The budget is split by weight, with each source capped at `max_epochs` times its size
    and the excess redistributed to the others. A source falls short of its target by less than one document.

    A null source is treated as its own source and sorts last. Null or empty texts have size 0 and are never sampled;
    long texts are never truncated. Duplicate rows are queued separately, and ties are broken by source and id, so the
    result is deterministic. Other columns are only passed through by `MixPlan.stream`. Empty input gives an empty mix.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or min(weight_values) < 0
        or budget_ratio < 0
        or max_epochs < 1
    ):
        raise SettingError(
            "A mix needs weights and a budget that are not negative, and at least one epoch."
        )

    with workspace(docs.sparkSession) as persist:
        word_count = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("bigint")
        doc_sizes = docs.select(
            document_key().alias("key"),
            _source_sort_key().alias("queue"),
            word_count.alias("size"),
        )
        doc_sizes = materialize(
            doc_sizes.withColumn("serial", F.monotonically_increasing_id())
        )
        sources = materialize(
            _assign_source_weights(
                doc_sizes.groupBy("queue").agg(F.sum("size").alias("source_size")),
                weights,
            )
        )
        n_words, total_weight = (
            sources.agg(F.sum("source_size"), F.sum("weight")).fillna(0).first()
        )
        budget = budget_ratio * n_words

        rows = persist(
            lookup_join(
                doc_sizes,
                _compute_source_targets(sources, total_weight, budget, max_epochs),
                ["queue"],
                "left",
            )
        )
        draws = _with_running_sums(
            _compute_finish_times(rows, max_epochs, seed),
            [],
            ["finish_time", "queue"],
            end=F.col("size"),
        )
        return MixPlan(rows, persist(draws.filter(F.col("end") <= budget)))


def _source_sort_key() -> Column:
    """Build a non-null key from `source` that sorts null sources last."""
    source = F.col("source").cast("string")
    return F.struct(source.isNull().alias("has_no_source"), source.alias("source"))


def _assign_source_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        map_entries = [
            (F.lit(source), F.lit(float(weight)))
            for source, weight in weights.items()
            if source is not None
        ]
        mapped_weight = F.create_map(*chain.from_iterable(map_entries)).cast(
            "map<string, double>"
        )[F.col("queue.source")]
        weight = F.when(F.col("queue.has_no_source"), weights.get(None)).otherwise(
            mapped_weight
        )
        return sources.withColumn("weight", F.coalesce(weight, F.lit(0.0)))
    ranked_sources = _with_running_sums(sources, [], ["queue"], rank=F.lit(1))
    weight_index = ((F.col("rank") - 1) % len(weights)).cast("int")
    return ranked_sources.select(
        "queue",
        "source_size",
        F.lit(list(map(float, weights)))[weight_index].alias("weight"),
    )


def _compute_source_targets(
    sources: DataFrame, total_weight: float, budget: float, max_epochs: int
) -> DataFrame:
    """Compute each source's `target` by water-filling: its weight times a shared level, capped at its capacity.

    Sources saturate in order of capacity per unit weight. Removing them in that order and redistributing the budget
    raises the level while the removed sources are saturated and lowers it afterwards, so the final level is the
    maximum of the candidate levels.
    """
    capacity = F.col("source_size") * max_epochs
    weight = F.col("weight")
    active_sources = sources.filter(weight > 0).withColumn("full_at", capacity / weight)
    active_sources = _with_running_sums(
        active_sources, [], ["full_at", "queue"], capacities=capacity, weights=weight
    )
    candidate_levels = F.try_divide(
        budget - F.col("capacities") + capacity,
        total_weight - F.col("weights") + weight,
    )
    level = active_sources.agg(F.max(candidate_levels)).first()[0] or 0.0
    return sources.select(
        "queue", "source_size", F.least(capacity, weight * level).alias("target")
    )


def _compute_finish_times(rows: DataFrame, max_epochs: int, seed: int) -> DataFrame:
    """Compute each candidate draw's finish time. A source's epochs are sequential and shuffled independently."""
    draws = rows.filter("size > 0 AND target > 0").withColumn(
        "epoch", F.explode(F.lit(list(range(max_epochs))))
    )
    draws = draws.withColumn("shuffled", F.xxhash64(F.lit(seed), "epoch", "key"))
    queued_draws = _with_running_sums(
        draws, ["queue"], ["epoch", "shuffled", "key", "serial"], queued=F.col("size")
    )
    return queued_draws.selectExpr(
        "key", "queue", "serial", "size", "epoch", "queued / target AS finish_time"
    )


def _with_running_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    **values: Column
) -> DataFrame:
    """Add a running sum of each of `values` per group. `order_cols` must be unique within a group.

    To scale to groups of any size, rows are range-partitioned and each partition is offset by the totals of the
    preceding ones. The partitions are materialized because sampled range boundaries would differ between evaluations.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*group_cols, *order_cols).withColumn(
            "slice", F.spark_partition_id()
        )
    )
    partition_totals = partitioned_df.groupBy(*group_cols, "slice").agg(
        *[F.sum(value).alias(name) for name, value in values.items()]
    )
    offset_window = (
        Window.partitionBy(*group_cols)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = partition_totals.withColumns(
        {name: F.coalesce(F.sum(name).over(offset_window), F.lit(0)) for name in values}
    )
    partition_window = (
        Window.partitionBy(*group_cols, "slice")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sums = {
        name: F.col(name) + F.sum(value).over(partition_window)
        for name, value in values.items()
    }
    return (
        partitioned_df.join(offsets, [*group_cols, "slice"], "left")
        .withColumns(running_sums)
        .drop("slice")
    )
