"""Per-watch digests that summarize the deliveries for each watched study."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studylake.operators.joins import lookup_join
from studylake.operators.ordered import OrderedGroups, RunningSum
from studylake.operators.ranking import last_per_key
from studylake.plans.loading import get_keyed_deliveries
from studylake.scratch import materialize
from studylake.sources.published import PublishedTable
from studylake.streaming.base import StreamJob, deduplicate_stream

_LAST_DELIVERY_ALIASES = {
    "delivery_id": "last_delivery_id",
    "fetched_at": "last_fetched_at",
    "overall_status": "last_status",
}
_DIGEST_COLUMNS = [
    "watch_id",
    "nct_id",
    "n_deliveries",
    *_LAST_DELIVERY_ALIASES.values(),
]
# Sentinel age for a watch with no start time, so it sorts as older than any delivery.
_UNBOUNDED_LOOKBACK = 2**63 - 1


def digest(deliveries: DataFrame, watches: DataFrame) -> DataFrame:
    """Return the delivery count and latest delivery for each watch since its start time.

    `deliveries` must hold distinct (nct_id, delivery_id, fetched_at, overall_status) rows. Each study's deliveries
    and watches are unioned and counted with a reverse-chronological running sum, so the cost grows with
    deliveries + watches rather than deliveries * watches.
    """
    latest = last_per_key(
        deliveries, ["nct_id"], F.struct("fetched_at", "delivery_id")
    ).withColumnsRenamed(_LAST_DELIVERY_ALIASES)
    matched_watches = materialize(
        lookup_join(watches, latest, ["nct_id"])
        .filter(
            F.col("watched_since").isNull()
            | (F.col("watched_since") <= F.col("last_fetched_at"))
        )
        .withColumn(
            "age",
            F.coalesce(-F.unix_micros("watched_since"), F.lit(_UNBOUNDED_LOOKBACK)),
        )
    )
    events = deliveries.select(
        "nct_id", (-F.unix_micros("fetched_at")).alias("age"), F.lit(1).alias("n")
    )
    events = events.union(matched_watches.select("nct_id", "age", F.lit(0)))
    timeline = events.groupBy("nct_id", "age").agg(F.sum("n").alias("n"))
    running_counts = OrderedGroups(timeline, ["nct_id"], "age").look_back(
        timeline, n_later=RunningSum("n")
    )
    running_counts = running_counts.withColumn(
        "n_deliveries", F.col("n") + F.coalesce("n_later", F.lit(0))
    )
    return lookup_join(matched_watches, running_counts, ["nct_id", "age"]).select(
        *_DIGEST_COLUMNS
    )


def watch_digest(feed: DataFrame, watches: DataFrame, folder: str) -> StreamJob:
    """Build a job that incrementally merges each batch's new deliveries into the `digest` of matching watches."""
    spark = feed.sparkSession
    table = PublishedTable(spark, f"{folder}/table", keys=["watch_id"])
    deliveries = get_keyed_deliveries(feed, "overall_status")
    deliveries = deliveries.select(
        "nct_id", "delivery_id", "fetched_at", "overall_status"
    )

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        updates = digest(materialize(batch, spark), watches)
        if table.exists():
            updates = materialize(updates)
            combined = updates.union(
                table.read().join(updates, "watch_id", "left_semi")
            )
            sort_key = F.struct("last_fetched_at", "last_delivery_id")
            merged = last_per_key(
                combined, ["watch_id"], sort_key, F.sum("n_deliveries").alias("total")
            )
            updates = merged.withColumn("n_deliveries", F.col("total")).drop("total")
        table.upsert(updates, batch_id)

    return StreamJob(deduplicate_stream(deliveries), folder, merge_batch, table.read)
