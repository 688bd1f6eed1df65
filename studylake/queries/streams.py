"""Queries that backfill a streaming job from a static table and return the job's output table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studylake.queries import inputs
from studylake.queries.sql import DELIVERED_CTES, FETCHED_CTES, STORED_CTES
from studylake.scratch import create_scratch_folder
from studylake.sources import landing
from studylake.streaming import monitoring, pages, studies, watches
from studylake.streaming.base import StreamJob

JobFactory = Callable[[DataFrame, str], StreamJob]


def _backfill_with_restart(
    rows: DataFrame,
    order_col: str,
    write_batch: Callable,
    read_stream: Callable,
    make_job: JobFactory,
) -> DataFrame:
    """Backfill `rows` in two batches split on `order_col`, restarting the job from its checkpoint in between."""
    spark = rows.sparkSession
    landing_path = create_scratch_folder(spark, "arrivals")
    job = make_job(
        read_stream(spark, landing_path), create_scratch_folder(spark, "stream")
    )
    min_id, max_id = rows.agg(F.min(order_col), F.max(order_col)).first()
    is_first_batch = F.col(order_col) <= ((min_id or 0) + (max_id or 0)) // 2
    for batch_filter in (is_first_batch, ~is_first_batch):
        write_batch(rows.filter(batch_filter), landing_path)
        job.catch_up()
    return job.read()


def _run_page_stream(spark: SparkSession, data: str, make_job: JobFactory) -> DataFrame:
    return _backfill_with_restart(
        inputs.pages(spark, data),
        "page_id",
        landing.save_pages,
        landing.stream_pages,
        make_job,
    )


def _run_feed_stream(spark: SparkSession, data: str, make_job: JobFactory) -> DataFrame:
    feed = inputs.feed(spark, data)
    return _backfill_with_restart(
        feed,
        "delivery_id",
        landing.save_deliveries,
        landing.stream_deliveries,
        make_job,
    )


def stream_page_ingest(spark: SparkSession, data: str) -> DataFrame:
    """Ingest each landed API response into Bronze exactly once, deriving its run ID from the fetch date."""
    bronze = inputs.create_empty_bronze(spark)
    return _run_page_stream(
        spark,
        data,
        lambda stream, folder: pages.build_page_ingest_job(stream, bronze, folder),
    )


def stream_fetch_health(spark: SparkSession, data: str) -> DataFrame:
    """Count HTTP errors, malformed responses and received studies over one-hour sliding windows."""
    return _run_page_stream(spark, data, pages.fetch_health)


STREAM_FETCH_HEALTH_SQL = f"""WITH {FETCHED_CTES}
SELECT time_bucket(INTERVAL 15 MINUTE, fetched_at) - to_minutes(15 * back) AS window_start, condition,
    count(*) AS n_pages, count(*) FILTER (outcome = 'http_error') AS n_http_errors,
    count(*) FILTER (outcome = 'malformed') AS n_malformed, coalesce(sum(n_studies), 0)::BIGINT AS n_studies
FROM checked, range(4) quarters(back) GROUP BY window_start, condition"""


def stream_current_studies(spark: SparkSession, data: str) -> DataFrame:
    """Return the latest version of each study in the feed."""
    return _run_feed_stream(spark, data, studies.latest_studies)


STREAM_CURRENT_STUDIES_SQL = f"""WITH {DELIVERED_CTES}
SELECT nct_id, delivery_id, update_date AS last_update_date, brief_title, overall_status, lead_sponsor_name,
    min(fetched_at) OVER (PARTITION BY nct_id) AS first_fetched_at
FROM keyed QUALIFY row_number() OVER (PARTITION BY nct_id ORDER BY update_date DESC NULLS LAST, delivery_id DESC) = 1"""


def stream_active_countries(spark: SparkSession, data: str) -> DataFrame:
    """Count active studies and sites per country, applying the feed's status and location changes on top of Silver."""
    silver = inputs.silver(spark, data, "overall_status", "locations")
    return _run_feed_stream(
        spark,
        data,
        lambda stream, folder: studies.active_countries(stream, silver, folder),
    )


STREAM_ACTIVE_COUNTRIES_SQL = f"""WITH {STORED_CTES}, {DELIVERED_CTES},
holding AS (
    FROM (FROM silver UNION ALL BY NAME FROM keyed)
    QUALIFY row_number()
        OVER (PARTITION BY nct_id ORDER BY update_date DESC NULLS LAST, delivery_id DESC NULLS LAST) = 1
)
SELECT country, count(DISTINCT nct_id) AS n_studies, count(*) AS n_sites
FROM (SELECT nct_id, overall_status, unnest(countries) AS country FROM holding)
WHERE overall_status IN ('RECRUITING', 'NOT_YET_RECRUITING', 'ENROLLING_BY_INVITATION', 'ACTIVE_NOT_RECRUITING')
    AND country IS NOT NULL
GROUP BY country"""


def stream_status_alerts(spark: SparkSession, data: str) -> DataFrame:
    """Emit one alert for each feed update whose status differs from the status in Silver."""
    silver = inputs.silver(spark, data, "overall_status")
    return _run_feed_stream(
        spark,
        data,
        lambda stream, folder: studies.status_alerts(stream, silver, folder),
    )


STREAM_STATUS_ALERTS_SQL = f"""WITH {STORED_CTES}, {DELIVERED_CTES}
SELECT DISTINCT nct_id, keyed.update_date, keyed.overall_status AS new_status, silver.overall_status AS old_status,
    record_id AS stored_record_id
FROM keyed JOIN silver USING (nct_id)
WHERE keyed.update_date > coalesce(silver.update_date, '-infinity') AND new_status <> coalesce(old_status, '')"""


def stream_run_monitor(spark: SparkSession, data: str) -> DataFrame:
    """Report exact counts and source freshness for each ingestion run in the feed."""
    return _run_feed_stream(spark, data, monitoring.run_monitor)


STREAM_RUN_MONITOR_SQL = f"""WITH {DELIVERED_CTES}
SELECT ingestion_run_id, count(*) AS n_deliveries, count(*) - count(nullif(nct_id, '')) AS n_keyless,
    count(DISTINCT nullif(nct_id, '')) AS n_studies, min(fetched_at) AS first_fetched_at,
    max(fetched_at) AS last_fetched_at, max(update_date) FILTER (nct_id <> '') AS newest_update
FROM delivered GROUP BY ingestion_run_id"""


def stream_feed_gaps(spark: SparkSession, data: str) -> DataFrame:
    """Detect outages in the daily feed, defined as gaps of more than 26 hours between fetches."""
    return _run_feed_stream(spark, data, monitoring.feed_gaps)


STREAM_FEED_GAPS_SQL = """
SELECT lag(fetched_at) OVER (ORDER BY fetched_at) AS gap_start, fetched_at AS gap_end,
    (epoch_us(gap_end) - epoch_us(gap_start)) / 3600000000 AS gap_hours
FROM study_feed QUALIFY gap_hours > 26"""


def stream_watch_digest(spark: SparkSession, data: str) -> DataFrame:
    """Return the delivery count and latest delivery for each watchlist entry since it was added."""
    watchlist = inputs.watches(spark, data)
    return _run_feed_stream(
        spark,
        data,
        lambda stream, folder: watches.watch_digest(stream, watchlist, folder),
    )


STREAM_WATCH_DIGEST_SQL = f"""WITH {DELIVERED_CTES}
SELECT watch_id, nct_id, count(*) OVER (PARTITION BY watch_id) AS n_deliveries, delivery_id AS last_delivery_id,
    fetched_at AS last_fetched_at, overall_status AS last_status
FROM study_watches JOIN keyed USING (nct_id) WHERE watched_since IS NULL OR watched_since <= fetched_at
QUALIFY row_number() OVER (PARTITION BY watch_id ORDER BY fetched_at DESC, delivery_id DESC) = 1"""
