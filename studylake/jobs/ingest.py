"""Ingest fetched responses and feed deliveries into Bronze, in the lake or in a database."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studylake.functions.study import has_study_id
from studylake.operators.joins import lookup_join, never_broadcast
from studylake.plans import loading
from studylake.plans.pages import INPUT_ORDER, explode_studies
from studylake.plans.validation import with_type_violations
from studylake.schema import BRONZE_KEY
from studylake.scratch import materialize, scratch_scope
from studylake.sources.bronze import BronzeTable, bronze_create
from studylake.sources.database import Database
from studylake.sources.landing import read_pages
from studylake.sources.published import PublishedTable, publish

log = logging.getLogger(__name__)

Sink = Callable[[DataFrame], None]


@dataclass(frozen=True)
class LoadReport:
    """Record counts by outcome for a single load."""

    found: int
    inserted: int
    missing_key: int
    rejected_pages: int = 0

    @property
    def skipped(self) -> int:
        """The number of studies not inserted, for any reason."""
        return self.found - self.inserted

    @property
    def duplicate(self) -> int:
        """The number of keyed studies that were already loaded or duplicated within the run."""
        return self.skipped - self.missing_key

    def __str__(self) -> str:
        return (
            f"{self.found} found, {self.inserted} inserted, {self.skipped} skipped ({self.missing_key} without "
            f"an id, {self.duplicate} duplicate), {self.rejected_pages} pages rejected"
        )


def append_to_bronze(
    pages: DataFrame,
    bronze: BronzeTable,
    reject_sink: Sink | None = None,
    log_outcomes: Sink | None = None,
) -> LoadReport:
    """Atomically append the studies in `pages` to Bronze. `pages` needs the columns from `with_run_metadata`.

    Duplicates, studies without an id and studies already loaded for the run are skipped, so the load is
    idempotent. Any rejected pages go to `reject_sink`, and each study's outcome goes to `log_outcomes` after
    the commit. Response bodies are exploded once. Deduplication and id assignment use only the key columns,
    and a single join adds the payloads back.
    """
    rejection = F.when(~F.col("is_good"), F.struct(*pages.columns, "outcome")).alias(
        "rejected"
    )
    studies = explode_studies(
        pages, ["ingestion_run_id", "extracted_at", rejection], keep_empty=True
    )
    with scratch_scope(bronze.spark):
        rows = materialize(loading.to_bronze_rows(studies), bronze.spark)
        counts = [
            F.count("position"),
            F.count_if(has_study_id()),
            F.count("rejected.outcome"),
        ]
        run_bounds = [
            F.coalesce(agg_func("ingestion_run_id"), F.lit(""))
            for agg_func in (F.min, F.max)
        ]
        n_found, n_keyed, n_rejected, first_run, last_run = rows.agg(
            *counts, *run_bounds
        ).first()
        if n_rejected and reject_sink:
            reject_sink(rows.filter(F.col("rejected").isNotNull()).select("rejected.*"))
        keys = rows.dropna(subset="position").select(*INPUT_ORDER, *BRONZE_KEY)
        existing = bronze.read_runs(first_run, last_run)
        n_inserted = _append_new_records(rows, keys, existing, bronze) if n_keyed else 0
        if log_outcomes:
            log_outcomes(loading.with_load_outcome(keys, existing, INPUT_ORDER))
    report = LoadReport(n_found, n_inserted, n_found - n_keyed, n_rejected)
    log.info("Load into %s: %s", bronze.name, report)
    return report


def _append_new_records(
    rows: DataFrame, keys: DataFrame, existing: DataFrame, bronze: BronzeTable
) -> int:
    """Assign record ids and append the first keyed row per (study, run), excluding pairs in `existing`."""
    new_keys = loading.drop_already_loaded(
        loading.deduplicate_keep_first(keys.filter(has_study_id())), existing
    )
    ids = loading.record_ids(
        new_keys.select(*INPUT_ORDER),
        loading.count_studies_per_page(keys),
        bronze.last_record_id(),
    )
    return bronze.append(rows.join(materialize(ids), INPUT_ORDER), check=False)


def load_files(
    spark: SparkSession,
    input_path: str,
    table: str,
    path: str,
    run_time: datetime | None = None,
    *,
    run_id: str | None = None,
    log_outcomes: bool = False,
) -> LoadReport:
    """Load the response files in `input_path` into the Bronze `table` as one run, creating it at `path` if needed.

    Pass `run_id` to resume an earlier run. HTTP errors and malformed or empty files are recorded with their file
    names in `<path>/rejected_pages`. If `log_outcomes` is set, each study's outcome is written to `<path>/outcomes`.
    """
    pages = loading.with_run_metadata(read_pages(spark, input_path), run_id, run_time)
    reject_sink, outcome_sink = (
        PublishedTable(spark, f"{path}/{name}").append
        for name in ("rejected_pages", "outcomes")
    )
    return append_to_bronze(
        pages,
        bronze_create(spark, table, path),
        reject_sink,
        outcome_sink if log_outcomes else None,
    )


def import_history(history: DataFrame, bronze: BronzeTable, reject_sink: Sink) -> int:
    """Backfill historical rows into Bronze, enforcing its constraints, and return the number of duplicates.

    The row with the lowest record id per (study, run) is kept. Duplicates are sent to `reject_sink`.
    """
    with scratch_scope(bronze.spark):
        key_stats = history.groupBy(*BRONZE_KEY).agg(
            F.min("record_id").alias("first_id"), F.count("*").alias("n")
        )
        duplicate_keys = materialize(key_stats.filter("n > 1").drop("n"))
        joined = lookup_join(history, duplicate_keys, BRONZE_KEY, "left")
        is_duplicate = (F.col("record_id") > F.col("first_id")).eqNullSafe(True)
        duplicates = materialize(joined.filter(is_duplicate).select(*history.columns))
        if n_duplicates := duplicates.count():
            reject_sink(duplicates)
            log.warning(
                "%d rows repeat a study within a run and were set aside", n_duplicates
            )
        bronze.append(joined.filter(~is_duplicate))
    return n_duplicates


def convert_pages_to_feed(
    pages: DataFrame, run_time: datetime | None = None
) -> DataFrame:
    """Convert the studies in valid pages to a single-run feed, assigning delivery ids in input order."""
    studies = materialize(
        loading.with_run_metadata(
            explode_studies(pages, ["fetched_at"]), extracted_at=run_time
        )
    )
    numbered = loading.record_ids(
        studies, loading.count_studies_per_page(studies), start=0
    )
    return numbered.select(
        F.col("record_id").alias("delivery_id"),
        "ingestion_run_id",
        "fetched_at",
        "study",
    )


def write_bronze_jdbc(
    feed: DataFrame, database: Database, extracted_at: datetime | None = None
) -> LoadReport:
    """Atomically insert the first keyed delivery per (study, run), skipping pairs already in the database.

    The database assigns the record ids. It also sets the load timestamp unless `extracted_at` is given.
    """
    spark = feed.sparkSession
    database.create_table(spark)
    with scratch_scope(spark):
        deliveries = _get_delivery_keys(feed)
        n_found, n_keyed = deliveries.agg(
            F.count("*"), F.count_if(has_study_id())
        ).first()
        rows = _join_payloads(
            loading.deduplicate_keep_first(
                deliveries.filter(has_study_id()), ["delivery_id"]
            ),
            feed,
        )
        if extracted_at:
            rows = rows.withColumn("extracted_at", F.lit(loading.to_utc(extracted_at)))
        n_inserted = database.insert(rows)
    report = LoadReport(n_found, n_inserted, n_found - n_keyed)
    log.info("Load into the database table %s: %s", database.table, report)
    return report


def route_deliveries(feed: DataFrame, bronze: DataFrame, folder: str) -> DataFrame:
    """Publish every delivery with its payload and `outcome`, partitioned into `route=kept` and `route=rejected`."""
    with scratch_scope(feed.sparkSession):
        deliveries = _get_delivery_keys(feed)
        outcomes = _join_payloads(
            loading.with_load_outcome(
                deliveries, loading.filter_to_run_range(bronze, deliveries)
            ),
            feed,
        )
        route = F.when(F.col("outcome") == "inserted", "kept").otherwise("rejected")
        return publish(
            outcomes.withColumn("route", route), folder, partition_by=["route"]
        )


def quarantine_deliveries(feed: DataFrame, folder: str) -> DataFrame:
    """Publish every delivery unchanged with its `violations`, partitioned by `route` (`passed` or `quarantine`)."""
    validated = with_type_violations(feed.dropDuplicates(["delivery_id"]), "study")
    route = F.when(F.array_size("violations") > 0, "quarantine").otherwise("passed")
    return publish(validated.withColumn("route", route), folder, partition_by=["route"])


def _get_delivery_keys(feed: DataFrame) -> DataFrame:
    """Return the distinct parsed deliveries, dropping payloads to keep downstream shuffles small."""
    return materialize(loading.to_bronze_rows(feed).drop("source_payload").distinct())


def _join_payloads(deliveries: DataFrame, feed: DataFrame) -> DataFrame:
    """Join payloads back onto the deliveries. Redeliveries are exact duplicates, so any one can be used."""
    payloads = feed.groupBy("delivery_id").agg(F.first("study").alias("source_payload"))
    return deliveries.join(never_broadcast(payloads), "delivery_id")
