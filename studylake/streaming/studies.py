"""Jobs that track studies in the delivery stream; see `studylake.sources.landing.stream_deliveries`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studylake.functions.study import parse_update_date, version_sort_key
from studylake.functions.trials import is_active
from studylake.operators.joins import lookup_join
from studylake.plans.loading import get_keyed_deliveries
from studylake.scratch import materialize
from studylake.sources.published import PublishedTable
from studylake.streaming.base import StreamJob, deduplicate_stream, build_upsert_job


def latest_studies(feed: DataFrame, folder: str) -> StreamJob:
    """Build a job that tracks each study's latest delivered version and first fetch time."""
    columns = ["brief_title", "overall_status", "lead_sponsor_name"]
    studies = (
        get_keyed_deliveries(feed, *columns)
        .groupBy("nct_id")
        .agg(
            F.max(version_sort_key("delivery_id", *columns)).alias("latest"),
            F.min("fetched_at").alias("first_fetched_at"),
        )
        .select("nct_id", "latest.*", "first_fetched_at")
        .select(
            "nct_id",
            "delivery_id",
            F.col("update_date").alias("last_update_date"),
            *columns,
            "first_fetched_at",
        )
    )
    return build_upsert_job(studies, folder, ["nct_id"])


def status_alerts(feed: DataFrame, silver: DataFrame, folder: str) -> StreamJob:
    """Build a job that writes one alert per distinct update that is newer than the baseline and differs in status.

    The baseline is a snapshot of `silver` taken when the job is first set up.
    """
    spark = feed.sparkSession
    alerts_table = PublishedTable(spark, f"{folder}/table")
    baseline_table = PublishedTable(spark, f"{folder}/baseline")
    if not baseline_table.exists():
        aliases = {
            "last_update_date": "stored_date",
            "overall_status": "old_status",
            "record_id": "stored_record_id",
        }
        baseline_table.replace(
            silver.select("nct_id", *aliases).withColumnsRenamed(aliases)
        )

    updates = get_keyed_deliveries(feed, "overall_status")
    updates = updates.select(
        "nct_id", parse_update_date(), F.col("overall_status").alias("new_status")
    ).dropna()
    is_newer = F.col("stored_date").isNull() | (
        F.col("update_date") > F.col("stored_date")
    )
    is_alert = is_newer & ~F.col("new_status").eqNullSafe(F.col("old_status"))

    def write_alerts(batch: DataFrame, batch_id: int) -> None:
        joined = lookup_join(
            materialize(batch, spark), baseline_table.read(), ["nct_id"]
        )
        alerts_table.append(joined.filter(is_alert).drop("stored_date"), batch_id)

    return StreamJob(
        deduplicate_stream(updates), folder, write_alerts, alerts_table.read
    )


def _build_version_struct(date: Column, delivery_id: Column) -> Column:
    """Build a struct of a version's sort key and, for active studies, the country of each site.

    Versions seeded from Silver have a null delivery ID.
    """
    sites = F.when(is_active(), F.array_compact("locations.country"))
    return F.struct(
        date.alias("date"), delivery_id.alias("delivery_id"), sites.alias("sites")
    ).alias("version")


def _compute_country_deltas(versions: DataFrame, column: str, sign: int) -> DataFrame:
    """Count studies and sites per country for the versions in `column`. A `sign` of -1 produces retractions."""
    sites = versions.select("nct_id", F.explode(f"{column}.sites").alias("country"))
    return sites.groupBy("country").agg(
        (sign * F.count_distinct("nct_id")).alias("n_studies"),
        (sign * F.count("*")).alias("n_sites"),
    )


def active_countries(feed: DataFrame, silver: DataFrame, folder: str) -> StreamJob:
    """Build a job that incrementally counts active studies and their sites per country, seeded from `silver`.

    Each batch adds the counts for newer versions and retracts those for the versions they replace. Counts are
    committed before versions, so a batch replayed after a failure between the two writes detects the same changes.
    """
    spark = feed.sparkSession
    counts_table = PublishedTable(spark, f"{folder}/table")
    versions_table = PublishedTable(spark, f"{folder}/versions", keys=["nct_id"])
    if not counts_table.exists():
        versions_table.replace(
            silver.select(
                "nct_id",
                _build_version_struct(
                    F.col("last_update_date"), F.lit(None).cast("bigint")
                ),
            )
        )
        counts_table.replace(
            _compute_country_deltas(versions_table.read(), "version", 1)
        )

    versions = get_keyed_deliveries(feed, "overall_status", "locations")
    versions = versions.select(
        "nct_id", _build_version_struct(parse_update_date(), F.col("delivery_id"))
    )

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        incoming = materialize(
            batch.groupBy("nct_id").agg(F.max("version").alias("version")), spark
        )
        existing = (
            versions_table.read()
            .join(incoming, "nct_id", "left_semi")
            .withColumnRenamed("version", "held")
        )
        is_newer = F.col("held").isNull() | (F.col("version") > F.col("held"))
        changes = materialize(
            incoming.join(existing, "nct_id", "left").filter(is_newer)
        )
        totals = (
            counts_table.read()
            .union(_compute_country_deltas(changes, "version", 1))
            .union(_compute_country_deltas(changes, "held", -1))
            .groupBy("country")
            .agg(
                F.sum("n_studies").alias("n_studies"), F.sum("n_sites").alias("n_sites")
            )
        )
        counts_table.replace(totals.filter(F.col("n_studies") > 0), batch_id)
        versions_table.upsert(changes.drop("held"), batch_id)

    return StreamJob(
        versions, folder, merge_batch, counts_table.read, output_mode="append"
    )
