"""Change detection: classify study versions as new, outdated, unchanged or updated.

Most versions are classified by id, date or string equality. Only the rest are parsed and compared as JSON.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from studylake.functions.json_tree import json_equals
from studylake.functions.study import has_study_id, parse_update_date, version_sort_key
from studylake.operators.joins import lookup_join
from studylake.operators.ordered import RunningMax, OrderedGroups
from studylake.plans.loading import extract_fetched_keys, get_keyed_deliveries
from studylake.plans.silver import get_latest_snapshot, get_study_versions
from studylake.scratch import materialize

CHANGE_TYPES = ("new", "outdated", "unchanged", "updated")


def _classify_change(baseline_col: str) -> Column:
    """Compare a row's `update_date` and payload with those in the struct `baseline_col`. Null dates sort first."""
    update_date = F.col("update_date")
    baseline_date = F.col(f"{baseline_col}.update_date")
    return (
        F.when(F.col(baseline_col).isNull(), "new")
        .when(
            (update_date < baseline_date)
            | (update_date.isNull() & baseline_date.isNotNull()),
            "outdated",
        )
        .when(
            json_equals(
                "source_payload",
                f"{baseline_col}.source_payload",
                update_date.eqNullSafe(baseline_date),
            ),
            "unchanged",
        )
        .otherwise("updated")
        .alias("change")
    )


def _get_latest_stored_versions(bronze: DataFrame, ids: DataFrame) -> DataFrame:
    return get_latest_snapshot(get_study_versions(bronze, ids)).select(
        "nct_id", "record_id", parse_update_date(), "source_payload"
    )


def detect_incremental_changes(feed: DataFrame, bronze: DataFrame) -> DataFrame:
    """Classify each keyed delivery against its study's current Bronze row, never against other deliveries."""
    incoming = get_keyed_deliveries(feed.select("delivery_id", "study").distinct())
    incoming = materialize(
        incoming.select("delivery_id", "nct_id", parse_update_date(), "source_payload")
    )
    stored = _get_latest_stored_versions(bronze, incoming).select(
        "nct_id", F.struct("*").alias("stored")
    )
    return lookup_join(incoming, stored, ["nct_id"], "left").select(
        "delivery_id",
        "nct_id",
        _classify_change("stored"),
        "update_date",
        F.col("stored.record_id").alias("stored_record_id"),
    )


def detect_successive_changes(candidates: DataFrame, bronze: DataFrame) -> DataFrame:
    """Classify each candidate's `change`, assuming runs load in order and store only new and updated studies.

    Expects one candidate per study and run. Each is compared with the latest version across Bronze and the
    candidates of earlier runs; skipped candidates are either older than that version or equal to it. All runs
    can therefore be classified in one pass, using a window with at most one row per run.
    """
    incoming = candidates.select(
        "nct_id",
        "ingestion_run_id",
        "delivery_id",
        parse_update_date(),
        "source_payload",
    )
    versions = incoming.unionByName(
        _get_latest_stored_versions(bronze, candidates).drop("record_id"),
        allowMissingColumns=True,
    )
    prior_runs_window = (
        Window.partitionBy("nct_id")
        .orderBy("ingestion_run_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    baseline = F.max(
        F.struct("update_date", "ingestion_run_id", "source_payload")
    ).over(prior_runs_window)
    return (
        versions.withColumn("known", baseline)
        .filter(F.col("delivery_id").isNotNull())
        .select("nct_id", "ingestion_run_id", "delivery_id", _classify_change("known"))
    )


def run_churn(bronze: DataFrame) -> DataFrame:
    """Count each stored run's rows by change type, relative to the latest version previously loaded for the study."""
    versions = bronze.select(
        "nct_id", "record_id", "ingestion_run_id", "source_updated_at", "source_payload"
    )
    with_baseline = OrderedGroups(bronze, ["nct_id"], "record_id").look_back(
        versions, known=RunningMax(version_sort_key("record_id", "source_payload"))
    )
    return (
        with_baseline.select("*", parse_update_date())
        .select("ingestion_run_id", _classify_change("known"))
        .groupBy("ingestion_run_id")
        .agg(
            F.count("*").alias("n_rows"),
            *[
                F.count_if(F.col("change") == change).alias(f"n_{change}")
                for change in CHANGE_TYPES
            ],
        )
    )


def reconcile_landing(pages: DataFrame, bronze: DataFrame) -> DataFrame:
    """Reconcile valid landing pages with Bronze, returning row counts, latest update dates and a `state` per study."""
    landed = extract_fetched_keys(pages).filter(has_study_id())
    combined = landed.select(
        "nct_id", parse_update_date(), F.lit(True).alias("is_landed")
    ).union(bronze.select("nct_id", parse_update_date(), F.lit(False)))
    is_landed = F.col("is_landed")
    landed_update = F.col("landed_update")
    stored_update = F.col("stored_update")
    state = (
        F.when(F.col("n_stored") == 0, "not_stored")
        .when(F.col("n_landed") == 0, "not_landed")
        .when(stored_update.eqNullSafe(landed_update), "level")
        .when(stored_update.isNull() | (stored_update < landed_update), "behind")
        .otherwise("ahead")
    )
    study_stats = combined.groupBy("nct_id").agg(
        F.count_if(is_landed).alias("n_landed"),
        F.count_if(~is_landed).alias("n_stored"),
        F.max(F.when(is_landed, F.col("update_date"))).alias("landed_update"),
        F.max(F.when(~is_landed, F.col("update_date"))).alias("stored_update"),
    )
    return study_stats.withColumn("state", state)
