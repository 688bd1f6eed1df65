"""Monitoring jobs for the delivery stream."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from studylake.functions.study import has_study_id, parse_update_date
from studylake.plans.loading import to_bronze_rows
from studylake.scratch import materialize
from studylake.sources.published import PublishedTable
from studylake.streaming.base import StreamJob, deduplicate_stream

# Maps each run metric to the aggregate function that merges its partial results.
_RUN_AGGREGATIONS = {
    "n_deliveries": F.sum,
    "n_keyless": F.sum,
    "n_studies": F.sum,
    "first_fetched_at": F.min,
    "last_fetched_at": F.max,
    "newest_update": F.max,
}
_MICROS_PER_HOUR = 3_600_000_000


def run_monitor(feed: DataFrame, folder: str) -> StreamJob:
    """Build a job that tracks exact counts, fetch times and the latest update date for each ingestion run.

    Structured Streaming does not support exact distinct counts, so each row is exploded into a delivery fact and
    a study fact, which are deduplicated and counted in the first micro-batch that contains them.
    """
    spark = feed.sparkSession
    table = PublishedTable(spark, f"{folder}/table")

    def merge_batch(new_facts: DataFrame, batch_id: int) -> None:
        batch_metrics = new_facts.groupBy("ingestion_run_id").agg(
            F.count("delivery_id").alias("n_deliveries"),
            F.count_if(~F.col("is_keyed")).alias("n_keyless"),
            F.count("nct_id").alias("n_studies"),
            F.min("fetched_at").alias("first_fetched_at"),
            F.max("fetched_at").alias("last_fetched_at"),
            F.max("update_date").alias("newest_update"),
        )
        partial_metrics = materialize(batch_metrics, spark)
        if table.exists():
            partial_metrics = partial_metrics.unionByName(table.read())
        agg_exprs = [
            agg_func(name).alias(name) for name, agg_func in _RUN_AGGREGATIONS.items()
        ]
        table.replace(
            partial_metrics.groupBy("ingestion_run_id").agg(*agg_exprs), batch_id
        )

    return StreamJob(
        deduplicate_stream(_explode_run_facts(feed)), folder, merge_batch, table.read
    )


def _explode_run_facts(feed: DataFrame) -> DataFrame:
    """Explode each feed row into a (run, delivery) row and a (run, study) row."""
    update_date = F.when(has_study_id(), parse_update_date()).alias("update_date")
    delivery = F.struct(
        "delivery_id", "fetched_at", has_study_id().alias("is_keyed"), update_date
    )
    is_study_fact = F.col("is_about_study")
    return (
        to_bronze_rows(feed)
        .withColumn("is_about_study", F.explode(F.lit([True, False])))
        .select(
            "ingestion_run_id",
            F.when(is_study_fact & has_study_id(), F.col("nct_id")).alias("nct_id"),
            F.when(~is_study_fact, delivery).alias("delivery"),
        )
        .select("ingestion_run_id", "nct_id", "delivery.*")
    )


def feed_gaps(feed: DataFrame, folder: str, hours: int = 26) -> StreamJob:
    """Build a job that tracks gaps longer than `hours` between fetch times. Late rows can split or close a gap.

    Such a gap cannot fit in a tumbling window of that length, so state holds only each window's first and last time.
    """
    table = PublishedTable(feed.sparkSession, f"{folder}/table")
    windows = feed.groupBy(F.window("fetched_at", f"{hours} hours")).agg(
        F.min("fetched_at").alias("first"), F.max("fetched_at").alias("last")
    )
    gap_micros = F.unix_micros("gap_end") - F.unix_micros("gap_start")

    def write_gaps(all_windows: DataFrame, _: int) -> None:
        previous_fetch_time = F.lag("last").over(Window.orderBy("first"))
        intervals = all_windows.select(
            previous_fetch_time.alias("gap_start"), F.col("first").alias("gap_end")
        )
        gaps = intervals.filter(gap_micros > hours * _MICROS_PER_HOUR)
        table.replace(gaps.withColumn("gap_hours", gap_micros / _MICROS_PER_HOUR))

    return StreamJob(windows, folder, write_gaps, table.read, output_mode="complete")
