"""Study change history across Bronze loads.

Plain windows partitioned by study are used only after reducing to one row per calendar day or per run.
Operations that need every row of a study use `OrderedGroups`, which splits studies with many rows to handle skew.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from studylake.functions.json_tree import json_equals, diff_json_fields
from studylake.functions.study import (
    parse_update_date,
    version_sort_key,
    with_cleaned_members,
)
from studylake.functions.text import sorted_distinct
from studylake.functions.trials import has_status, is_active, is_lymphoma
from studylake.operators.joins import lookup_join, never_broadcast
from studylake.operators.ordered import RunningMax, OrderedGroups, Lag, RunningSum
from studylake.operators.quantiles import histogram, quantile
from studylake.operators.ranking import last_per_key
from studylake.plans.silver import to_silver_studies, get_study_versions
from studylake.scratch import materialize


def build_version_history(bronze: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per study version, with its payload and validity period by load time.

    A new version starts whenever a payload differs, compared as JSON, from the one loaded before it.
    """
    study_groups = OrderedGroups(bronze, ["nct_id"], "record_id")
    records = bronze.select("nct_id", "record_id", "extracted_at", "source_payload")
    records = study_groups.look_back(records, earlier=Lag("source_payload"))
    is_new_version = (
        (~json_equals("source_payload", "earlier")).cast("int").alias("begins")
    )
    records = study_groups.look_back(
        records.select("nct_id", "record_id", "extracted_at", is_new_version),
        begun=RunningSum("begins"),
    )

    # A row that starts a version counts towards that version and also closes the previous one.
    row_version = (F.coalesce("begun", F.lit(0)) + F.col("begins")).cast("int")
    is_row_version = F.col("version") == row_version
    versions = (
        records.withColumn(
            "version",
            F.explode(
                F.sequence(
                    F.greatest(row_version - F.col("begins"), F.lit(1)), row_version
                )
            ),
        )
        .groupBy("nct_id", "version")
        .agg(
            F.min(F.when(is_row_version, F.col("record_id"))).alias("record_id"),
            F.max(F.when(~is_row_version, F.col("extracted_at"))).alias("valid_to"),
            F.count_if(is_row_version).alias("n_rows"),
        )
    )
    payloads = never_broadcast(
        bronze.select("record_id", "extracted_at", "source_payload")
    )
    first_records = versions.join(payloads, "record_id")
    return with_cleaned_members(
        first_records, "source_payload", "overall_status"
    ).select(
        "nct_id",
        "version",
        F.col("record_id").alias("first_record_id"),
        F.col("extracted_at").alias("valid_from"),
        "valid_to",
        "n_rows",
        "overall_status",
        "source_payload",
    )


def lookup_versions_as_of(watches: DataFrame, bronze: DataFrame) -> DataFrame:
    """For each watch, return the study's version as of `watched_since` and its current version.

    Load and watch-start events are unioned into one timeline per study, so the cost of this as-of join
    scales with the sum of their counts rather than the product.
    """
    version = version_sort_key("record_id", "overall_status").alias("version")
    loads = with_cleaned_members(
        get_study_versions(bronze, watches), "source_payload", "overall_status"
    ).select("nct_id", F.unix_micros("extracted_at").alias("instant"), version)
    watch_starts = watches.select(
        "watch_id", "nct_id", F.unix_micros("watched_since").alias("instant")
    )
    events = loads.unionByName(
        watch_starts.drop("watch_id").dropna(), allowMissingColumns=True
    )
    timeline = materialize(
        events.groupBy("nct_id", "instant").agg(F.max("version").alias("version"))
    )

    as_of = OrderedGroups(timeline, ["nct_id"], "instant").look_back(
        timeline, earlier=RunningMax("version")
    )
    as_of = as_of.select(
        "nct_id", "instant", F.greatest("version", "earlier").alias("then")
    )
    current = timeline.groupBy("nct_id").agg(F.max("version").alias("now"))
    joined = lookup_join(
        lookup_join(watch_starts, as_of, ["nct_id", "instant"], "left"),
        current,
        ["nct_id"],
        "left",
    )
    return joined.select(
        "watch_id",
        "nct_id",
        F.col("then.record_id").alias("record_id_then"),
        F.col("then.overall_status").alias("status_then"),
        F.col("now.record_id").alias("record_id_now"),
        F.col("now.overall_status").alias("status_now"),
    )


def _get_updates_with_previous_value(bronze: DataFrame, field_name: str) -> DataFrame:
    """Return a field's `value` per study and update date, with the previous date and value in `earlier`."""
    dated_records = bronze.select(
        "nct_id", "record_id", "source_payload", parse_update_date()
    ).dropna(subset="update_date")
    values = with_cleaned_members(dated_records, "source_payload", field_name).select(
        "nct_id", "update_date", "record_id", F.col(field_name).alias("value")
    )
    updates = last_per_key(values, ["nct_id", "update_date"], "record_id").dropna(
        subset="value"
    )
    study_window = Window.partitionBy("nct_id").orderBy("update_date")
    return updates.withColumn(
        "earlier", F.lag(F.struct("update_date", "value")).over(study_window)
    )


def count_status_transitions(bronze: DataFrame) -> DataFrame:
    """Count transitions between each pair of statuses, with the mean days between the two updates."""
    return (
        _get_updates_with_previous_value(bronze, "overall_status")
        .filter(F.col("value") != F.col("earlier.value"))
        .groupBy(
            F.col("earlier.value").alias("from_status"),
            F.col("value").alias("to_status"),
        )
        .agg(
            F.count("*").alias("n_transitions"),
            F.count_distinct("nct_id").alias("n_studies"),
            F.avg(F.datediff("update_date", "earlier.update_date")).alias("mean_days"),
        )
    )


def compute_completion_slippage(bronze: DataFrame) -> DataFrame:
    """Return trials whose completion date was revised, with revision counts and the net slippage in days."""
    return (
        _get_updates_with_previous_value(bronze, "completion_date")
        .groupBy("nct_id")
        .agg(
            F.count_if(F.col("value") != F.col("earlier.value"))
            .cast("int")
            .alias("n_revisions"),
            F.count_if(F.col("value") > F.col("earlier.value"))
            .cast("int")
            .alias("n_delays"),
            F.min_by("value", "update_date").alias("first_completion"),
            F.max_by("value", "update_date").alias("last_completion"),
        )
        .filter(F.col("n_revisions") > 0)
        .withColumn("slip_days", F.datediff("last_completion", "first_completion"))
    )


def count_recruiting_by_run(bronze: DataFrame) -> DataFrame:
    """Count total, active and recruiting lymphoma studies as of the end of each run.

    Avoids rebuilding snapshots: changes in each study's flags are summed into per-run deltas, which are then
    accumulated into running totals.
    """
    flags = {
        "n_studies": F.lit(True),
        "n_active": is_active(),
        "n_recruiting_lymphoma": has_status("RECRUITING") & is_lymphoma(),
    }
    state = F.struct(
        "last_update_date",
        "record_id",
        *[flag.cast("int").alias(name) for name, flag in flags.items()],
    )
    study_window = Window.partitionBy("nct_id").orderBy("ingestion_run_id")
    deltas = (
        to_silver_studies(bronze, ["overall_status", "conditions", "keywords"])
        .select("nct_id", "ingestion_run_id", state.alias("state"))
        .groupBy("nct_id", "ingestion_run_id")
        .agg(F.max("state").alias("state"))
        .select(
            "ingestion_run_id",
            F.max("state").over(study_window).alias("after"),
            F.max("state")
            .over(study_window.rowsBetween(Window.unboundedPreceding, -1))
            .alias("before"),
        )
        .groupBy("ingestion_run_id")
        .agg(
            *[
                F.sum(
                    F.col(f"after.{name}") - F.coalesce(f"before.{name}", F.lit(0))
                ).alias(name)
                for name in flags
            ]
        )
    )
    return deltas.withColumns(
        {name: F.sum(name).over(Window.orderBy("ingestion_run_id")) for name in flags}
    )


def payload_change_paths(bronze: DataFrame) -> DataFrame:
    """Count how often each JSON path is added, removed or changed between consecutive stored rows of a study."""
    records = bronze.select("nct_id", "record_id", "source_payload")
    return (
        OrderedGroups(records, ["nct_id"], "record_id")
        .look_back(records, earlier=Lag("source_payload"))
        .filter(F.col("earlier") != F.col("source_payload"))
        .select("nct_id", F.inline(diff_json_fields("earlier", "source_payload")))
        .groupBy("path", "change")
        .agg(
            F.count("*").alias("n_changes"),
            F.count_distinct("nct_id").alias("n_studies"),
        )
    )


def _serialize_site(location: Column) -> Column:
    """Serialize a site to JSON, because `array_except` uses hashing for strings but a linear scan for structs."""
    return F.when(location["facility"].isNotNull(), F.to_json(location))


def site_changes(bronze: DataFrame) -> DataFrame:
    """Find the (facility, country) pairs added or removed between consecutive stored rows of a study."""
    id_cols = ["record_id", "nct_id", "ingestion_run_id"]
    records = with_cleaned_members(bronze, "source_payload", "locations").select(
        *id_cols, "locations"
    )
    with_previous = OrderedGroups(bronze, ["nct_id"], "record_id").look_back(
        records, earlier=Lag("locations")
    )
    differences = F.create_map(
        F.lit("added"),
        F.array_except("locations", "earlier"),
        F.lit("removed"),
        F.array_except("earlier", "locations"),
    )
    return (
        with_previous.filter(F.col("earlier") != F.col("locations"))
        .withColumns(
            {
                name: sorted_distinct(F.transform(name, _serialize_site))
                for name in ("earlier", "locations")
            }
        )
        .select(*id_cols, F.explode(differences).alias("change", "sites"))
        .select(*id_cols, "change", F.explode("sites").alias("site"))
        .withColumn("site", F.from_json("site", "facility STRING, country STRING"))
        .select(
            "record_id",
            "site.facility",
            "site.country",
            "nct_id",
            "ingestion_run_id",
            "change",
        )
    )


def ingestion_lag(bronze: DataFrame) -> DataFrame:
    """Summarize ingestion lag in days per load month for updates to existing studies. Does not read payloads."""
    records = bronze.select(
        "nct_id",
        "record_id",
        F.to_date("extracted_at").alias("load_date"),
        parse_update_date(),
    )
    records = OrderedGroups(bronze, ["nct_id"], "record_id").look_back(
        records, newest=RunningMax("update_date"), earlier_id=Lag("record_id")
    )
    is_newer = F.coalesce(
        F.col("update_date") > F.col("newest"), F.col("update_date").isNotNull()
    )
    lags = records.filter(F.col("earlier_id").isNotNull() & is_newer).select(
        F.trunc("load_date", "month").alias("load_month"),
        F.datediff("load_date", "update_date").alias("days"),
    )
    return (
        histogram(lags, ["load_month"], "days")
        .groupBy("load_month")
        .agg(
            F.sum("frequency").alias("n_updates"),
            quantile("days", 0.5).alias("median_days"),
            quantile("days", 0.9).alias("p90_days"),
            F.max("days").alias("max_days"),
        )
    )
