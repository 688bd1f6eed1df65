"""Tests for streaming jobs with out-of-order rows, late redeliveries and batch replay after a failure."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from studylake.plans.silver import to_silver_studies
from studylake.queries import inputs, streams
from studylake.schema import BRONZE_SCHEMA, FEED_SCHEMA, PAGE_SCHEMA
from studylake.sources import landing
from studylake.sources.published import PublishedTable
from studylake.streaming import monitoring, pages, studies, watches
from studylake.streaming.base import StreamJob
from tests.support.compare import assert_matches_sql, assert_rows
from tests.support.failures import stopping_at
from tests.support.tables import START, make_bronze_row, make_delivery_row, study

FEED_JOBS = {
    "latest_studies": (studies.latest_studies, [], streams.STREAM_CURRENT_STUDIES_SQL),
    "active_countries": (
        studies.active_countries,
        [inputs.silver],
        streams.STREAM_ACTIVE_COUNTRIES_SQL,
    ),
    "status_alerts": (
        studies.status_alerts,
        [inputs.silver],
        streams.STREAM_STATUS_ALERTS_SQL,
    ),
    "run_monitor": (monitoring.run_monitor, [], streams.STREAM_RUN_MONITOR_SQL),
    "watch_digest": (
        watches.watch_digest,
        [inputs.watches],
        streams.STREAM_WATCH_DIGEST_SQL,
    ),
}


@pytest.fixture
def arrivals(tmp_path_factory) -> str:
    return str(tmp_path_factory.mktemp("arrivals"))


def fail_batch_before_commit(job: StreamJob) -> None:
    """Run one micro-batch that writes its output but fails before the checkpoint commit, so Spark will replay it."""
    original_handler = job.handler

    def write_then_fail(batch_df, batch_id):
        original_handler(batch_df, batch_id)
        raise RuntimeError("stopped by the test")

    job.handler = write_then_fail
    with pytest.raises(Exception, match="stopped by the test"):
        job.catch_up()


@pytest.mark.parametrize("name", FEED_JOBS)
def test_feed_jobs_handle_out_of_order_rows_redeliveries_and_replays(
    spark, odd_data, arrivals, tmp_path, name
):
    job_factory, static_readers, expected_sql = FEED_JOBS[name]

    def create_job() -> StreamJob:
        static_dfs = [reader(spark, odd_data) for reader in static_readers]
        return job_factory(
            landing.stream_deliveries(spark, arrivals), *static_dfs, str(tmp_path)
        )

    feed_df = inputs.feed(spark, odd_data)
    bucket = F.pmod(F.hash("delivery_id"), F.lit(3))
    landing.save_deliveries(feed_df.filter(bucket != 0), arrivals)
    create_job().catch_up()
    landing.save_deliveries(feed_df.filter(bucket != 1), arrivals)
    fail_batch_before_commit(create_job())
    job = create_job()
    job.catch_up()
    assert_matches_sql(job.read(), expected_sql, odd_data)


def test_zero_count_country_is_removed_despite_failure_between_writes(
    spark, arrivals, tmp_path
):
    active_study = {"nct_id": "A", "overall_status": "RECRUITING"}
    bronze_df = spark.createDataFrame(
        [make_bronze_row(1, "r1", **active_study, locations=[{"country": "X"}])],
        BRONZE_SCHEMA,
    )
    update_df = spark.createDataFrame(
        [make_delivery_row(1, "r2", **active_study, locations=[{"country": "Y"}] * 2)],
        FEED_SCHEMA,
    )
    landing.save_deliveries(update_df, arrivals)
    job = studies.active_countries(
        landing.stream_deliveries(spark, arrivals),
        to_silver_studies(bronze_df),
        str(tmp_path),
    )
    assert_rows(job.read(), [("X", 1, 1)])
    with stopping_at(PublishedTable, "upsert"):
        job.catch_up()
    job.catch_up()
    assert_rows(job.read(), [("Y", 1, 2)])


def test_late_row_splits_or_closes_gap_while_stream_is_running(
    spark, arrivals, tmp_path
):
    job = monitoring.feed_gaps(
        landing.stream_deliveries(spark, arrivals), str(tmp_path)
    )
    query = job.start("100 milliseconds")
    try:
        for hour_offsets, expected_gaps in [
            ((0, 26, 106), [80]),
            ((54,), [28, 52]),
            ((28, 80), []),
        ]:
            rows = [
                (hour, "r1", START + timedelta(hours=hour), None)
                for hour in hour_offsets
            ]
            landing.save_deliveries(spark.createDataFrame(rows, FEED_SCHEMA), arrivals)
            query.processAllAvailable()
            assert (
                sorted(row.gap_hours for row in job.read().collect()) == expected_gaps
            )
    finally:
        query.stop()
