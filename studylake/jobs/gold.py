"""Build and publish the Gold tables."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studylake.errors import ConstraintError
from studylake.jobs.parallel import run_in_parallel
from studylake.plans import durations, gold, questions, sketches
from studylake.plans.silver import get_latest_snapshot, to_silver_studies
from studylake.scratch import scratch_scope
from studylake.sources.published import PublishedTable, publish


def publish_tables(tables: dict[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Publish each table to `<folder>/<name>` in parallel and return the published tables by name."""
    spark = next(iter(tables.values())).sparkSession
    return dict(
        zip(
            tables,
            run_in_parallel(
                spark, lambda name: publish(tables[name], f"{folder}/{name}"), tables
            ),
        )
    )


def build_star_schema(silver: DataFrame, folder: str) -> gold.StarSchema:
    """Validate key uniqueness and referential integrity, then overwrite the four star schema tables."""
    with scratch_scope(silver.sparkSession):
        star = gold.star_schema(silver)
        if violation := gold.find_key_violations(star).first():
            raise ConstraintError(
                f"The {violation.key} '{violation.value}' is defined {violation.n_definitions} times."
            )
        return gold.StarSchema(**publish_tables(star._asdict(), folder))


def build_dashboard(
    silver: DataFrame, folder: str, as_of: date
) -> dict[str, DataFrame]:
    """Overwrite the dashboard's report tables and the aggregate cube that backs its filters."""
    tables = {
        "recruiting_count": questions.recruiting_count(silver),
        "phase_distribution": questions.compute_phase_distribution(silver),
        "active_countries": questions.active_countries(silver),
        "top_sponsors": questions.get_top_sponsors(silver),
        "intervention_types": questions.count_intervention_types(silver),
        "trial_duration": durations.trial_duration(silver),
        "stale_trials": questions.find_stale_trials(silver, as_of),
        "imaging_usage": questions.imaging_usage(silver),
        "trial_trends": questions.compute_trial_trends(silver),
        "dashboard_totals": gold.dashboard_totals(silver),
    }
    return publish_tables(tables, folder)


def publish_imaging_subset(
    bronze: DataFrame, folder: str, term: str = "lymphoma"
) -> DataFrame:
    """Overwrite the export of current studies that match `term` and mention imaging, including the full `payload`."""
    fields = [
        "brief_title",
        "overall_status",
        "phases",
        "conditions",
        "keywords",
        "interventions",
    ]
    snapshot = get_latest_snapshot(bronze).withColumn(
        "payload", F.col("source_payload")
    )
    subset = gold.filter_imaging_studies(to_silver_studies(snapshot, fields), term)
    export_columns = [
        "nct_id",
        "record_id",
        "brief_title",
        "overall_status",
        "phase_label",
        "modalities",
        "payload",
    ]
    return publish(subset.select(*export_columns), folder)


def update_coverage(bronze: DataFrame, folder: str) -> DataFrame:
    """Append sketches for unprocessed Bronze rows and return per-run coverage estimated from all sketches."""
    table = PublishedTable(bronze.sparkSession, folder)
    last_id = (
        table.read().agg(F.max("last_record_id")).first()[0] if table.exists() else None
    )
    table.append(
        sketches.build_run_sketches(
            bronze if last_id is None else bronze.filter(F.col("record_id") > last_id)
        )
    )
    return sketches.estimate_coverage_by_run(table.read())
