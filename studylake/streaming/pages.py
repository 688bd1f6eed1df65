"""Streaming jobs for API responses in the landing folder; see `studylake.sources.landing.stream_pages`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studylake.functions.text import normalize_text
from studylake.jobs.ingest import append_to_bronze
from studylake.plans.pages import classify_pages
from studylake.sources.bronze import BronzeTable
from studylake.sources.published import PublishedTable
from studylake.streaming.base import StreamJob, build_upsert_job


def build_page_ingest_job(
    pages: DataFrame, bronze: BronzeTable, folder: str
) -> StreamJob:
    """Build a job that ingests pages into Bronze, one run per UTC fetch date. Invalid pages go to `<folder>/rejected`.

    The run ID is derived from the page, never from processing time, so replaying a batch is idempotent.
    """
    rejected_table = PublishedTable(bronze.spark, f"{folder}/rejected")
    pages_with_metadata = pages.withColumns(
        {
            "extracted_at": F.col("fetched_at"),
            "ingestion_run_id": F.date_format("fetched_at", "yyyyMMdd'T000000Z'"),
        }
    )

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        append_to_bronze(
            batch,
            bronze,
            lambda rejected_pages: rejected_table.append(rejected_pages, batch_id),
        )

    return StreamJob(
        pages_with_metadata, folder, ingest_batch, bronze.read, output_mode="append"
    )


def fetch_health(
    pages: DataFrame, folder: str, length: str = "1 hour", slide: str = "15 minutes"
) -> StreamJob:
    """Build a job that counts pages, HTTP errors, malformed bodies and studies per sliding window and condition."""
    # Drop the parsed body before the sliding window duplicates each row.
    classified = classify_pages(pages).select(
        "fetched_at",
        normalize_text("query_cond").alias("condition"),
        "outcome",
        "n_studies",
    )
    metrics = {
        "n_pages": F.count("*"),
        "n_http_errors": F.count_if(F.col("outcome") == "http_error"),
        "n_malformed": F.count_if(F.col("outcome") == "malformed"),
        "n_studies": F.sum(F.coalesce("n_studies", F.lit(0))),
    }
    window_metrics = (
        classified.groupBy(F.window("fetched_at", length, slide), "condition")
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
        .select(F.col("window.start").alias("window_start"), "condition", *metrics)
    )
    return build_upsert_job(window_metrics, folder, ["window_start", "condition"])
