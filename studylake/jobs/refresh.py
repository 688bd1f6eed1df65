"""Run the end-to-end pipeline, from fetched responses to Gold."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studylake.errors import ConstraintError
from studylake.jobs.gold import build_dashboard
from studylake.jobs.ingest import append_to_bronze
from studylake.jobs.silver import SilverLayer
from studylake.plans.gold import build_overview
from studylake.plans.loading import RUN_ID_FORMAT, to_utc, with_run_metadata
from studylake.plans.quality import run_bronze_checks, run_silver_checks
from studylake.sources.bronze import BronzeTable
from studylake.sources.published import PublishedTable, publish

log = logging.getLogger(__name__)

# Null ids do not count as distinct values, so this check also fails if an id is missing.
_BLOCKING_CHECK = "silver_id_unique"


def refresh(
    pages: DataFrame,
    bronze: BronzeTable,
    folder: str,
    run_time: datetime | None = None,
    *,
    dashboard: bool = False,
    rebuild: bool = False,
) -> DataFrame:
    """Load `pages` into Bronze as one run, update Silver, validate both, then publish and return the Gold overview.

    If `dashboard` is set, the dashboard tables are published too. If `rebuild` is set, Silver and the quality checks
    are recomputed from all of Bronze instead of only the new rows. Every stage is atomic and the load skips rows
    already written by its run, so a failed job can be rerun with the same arguments.
    """
    run_time = to_utc(run_time)
    run_id = run_time.strftime(RUN_ID_FORMAT)
    rejected = PublishedTable(bronze.spark, f"{folder}/rejected_pages/{run_id}")
    append_to_bronze(
        with_run_metadata(pages, run_id, run_time), bronze, rejected.replace
    )

    silver = SilverLayer(bronze.spark, f"{folder}/silver")
    silver.update(bronze.read(), rebuild)
    studies = silver.studies()

    totals = _update_bronze_check_totals(
        bronze, PublishedTable(bronze.spark, f"{folder}/quality/bronze_totals"), rebuild
    )
    _publish_and_enforce_checks(
        totals.union(run_silver_checks(studies)), f"{folder}/quality/report"
    )
    if dashboard:
        build_dashboard(studies, f"{folder}/gold", run_time.date())
    return publish(build_overview(studies, run_id), f"{folder}/gold/overview")


def _update_bronze_check_totals(
    bronze: BronzeTable, totals: PublishedTable, rebuild: bool
) -> DataFrame:
    """Update and return cumulative Bronze check results, persisted in `totals` so each row is checked only once."""
    last_id = bronze.last_record_id()
    if rebuild or not totals.exists():
        totals.replace(
            run_bronze_checks(bronze.read()).withColumn(
                "last_record_id", F.lit(last_id).cast("bigint")
            )
        )
    elif (watermark := totals.read().first().last_record_id) < last_id:
        new_rows = bronze.read_after(watermark)
        run_bounds = new_rows.agg(
            F.min("ingestion_run_id"), F.max("ingestion_run_id")
        ).first()
        results = run_bronze_checks(
            new_rows,
            bronze.read_runs(*run_bounds).filter(F.col("record_id") <= watermark),
        )
        grouped = results.union(totals.read().drop("last_record_id")).groupBy(
            "check_name"
        )
        sums = [F.sum(name).alias(name) for name in ("n_checked", "n_failed")]
        totals.replace(
            grouped.agg(*sums, F.lit(last_id).cast("bigint").alias("last_record_id"))
        )
    return totals.read().drop("last_record_id")


def _publish_and_enforce_checks(report: DataFrame, folder: str) -> None:
    """Publish one result row per check. Raise only for duplicate or null Silver ids, which would miscount studies."""
    results = publish(report, folder).collect()
    failures = {
        result.check_name: result.n_failed for result in results if result.n_failed
    }
    log.info("Rows that failed a quality test: %s", failures)
    if _BLOCKING_CHECK in failures:
        raise ConstraintError(
            f"Gold was not published: {failures[_BLOCKING_CHECK]} Silver ids are repeated or missing."
        )
