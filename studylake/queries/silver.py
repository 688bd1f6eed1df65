"""Queries that deduplicate, clean, standardize and write the current studies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studylake.jobs.repair import restore_missing_modules
from studylake.jobs.silver import SilverLayer
from studylake.plans import silver, standardize
from studylake.plans.linkage import enrich_with_facilities
from studylake.queries import inputs
from studylake.queries.sql import DELIVERED_CTES, STORED_CTES
from studylake.scratch import materialize, create_scratch_folder
from studylake.sources.published import publish


def study_lookup(spark: SparkSession, data: str) -> DataFrame:
    """Return all Bronze versions of the studies on the analysts' watchlist."""
    return silver.get_study_versions(
        inputs.bronze(spark, data), inputs.watches(spark, data)
    )


STUDY_LOOKUP_SQL = (
    "SELECT * FROM raw_studies WHERE nct_id IN (SELECT nct_id FROM study_watches)"
)


def latest_snapshot(spark: SparkSession, data: str) -> DataFrame:
    """Return the latest Bronze record and the total row count for each study."""
    return silver.get_latest_snapshot(inputs.bronze(spark, data))


LATEST_SNAPSHOT_SQL = f"""WITH {STORED_CTES}
SELECT record_id, nct_id, source_payload, extracted_at, source_updated_at, ingestion_run_id, n_rows
FROM silver JOIN (SELECT nct_id, count(*) AS n_rows FROM raw_studies GROUP BY nct_id) USING (nct_id)"""


def silver_studies(spark: SparkSession, data: str) -> DataFrame:
    """Return cleaned, typed attributes for every study version in Bronze, including historical versions."""
    return silver.select_study_attributes(
        silver.to_silver_studies(inputs.bronze(spark, data, spread=True))
    )


_ATTRIBUTES = """nct_id, brief_title, overall_status, study_type, has_results, status_verified_date, start_date,
    primary_completion_date, completion_date, update_date AS last_update_date, n_bad_dates, lead_sponsor_name,
    lead_sponsor_class, len(phases)::INT AS n_phases, len(conditions)::INT AS n_conditions,
    len(keywords)::INT AS n_keywords, len(collaborator_names)::INT AS n_collaborators,
    len(intervention_names)::INT AS n_interventions, len(facilities)::INT AS n_locations, ingestion_run_id"""

SILVER_STUDIES_SQL = f"WITH {STORED_CTES} SELECT {_ATTRIBUTES} FROM stored"


def silver_build(spark: SparkSession, data: str) -> DataFrame:
    """Write the Silver study table and read it back, replacing each array column with its size."""
    layer = SilverLayer(spark, create_scratch_folder(spark, "silver"))
    layer.build(inputs.bronze(spark, data), kinds=())
    return silver.select_study_attributes(layer.studies())


SILVER_BUILD_SQL = f"WITH {STORED_CTES} SELECT {_ATTRIBUTES} FROM silver"


def silver_children(spark: SparkSession, data: str) -> DataFrame:
    """Write the six Silver child tables and return their union."""
    layer = SilverLayer(spark, create_scratch_folder(spark, "silver"))
    layer.build(inputs.bronze(spark, data))
    return layer.all_children()


SILVER_CHILDREN_SQL = f"""WITH {STORED_CTES}
SELECT nct_id, kind, generate_subscripts(names, 1)::INT AS ordinal, unnest(names) AS name, unnest(details) AS detail
FROM silver, LATERAL (VALUES
    ('phase', phases, []), ('condition', conditions, []), ('keyword', keywords, []),
    ('collaborator', collaborator_names, collaborator_classes),
    ('intervention', intervention_names, intervention_types), ('location', facilities, countries)
) lists(kind, names, details)"""


def silver_upsert(spark: SparkSession, data: str) -> DataFrame:
    """Upsert the feed into the Silver tables and report whether each study was inserted, replaced or kept."""
    layer = SilverLayer(spark, create_scratch_folder(spark, "silver"))
    layer.build(inputs.bronze(spark, data), kinds=["location"])
    merge_actions = layer.merge(inputs.feed(spark, data))
    location_counts = (
        layer.child("location")
        .groupBy("nct_id")
        .agg(F.count("*").cast("int").alias("n_locations"))
    )
    return (
        layer.studies()
        .join(merge_actions, "nct_id", "left")
        .join(location_counts, "nct_id", "left")
        .select(
            "nct_id",
            "action",
            "brief_title",
            "overall_status",
            "last_update_date",
            "n_locations",
        )
        .fillna({"action": "kept", "n_locations": 0})
    )


SILVER_UPSERT_SQL = f"""WITH {STORED_CTES}, {DELIVERED_CTES}
SELECT nct_id,
    CASE WHEN delivery_id IS NULL THEN 'kept' WHEN count(record_id) OVER (PARTITION BY nct_id) > 0 THEN 'replaced'
        ELSE 'inserted' END AS action,
    brief_title, overall_status, update_date AS last_update_date, len(facilities)::INT AS n_locations
FROM (FROM silver UNION ALL BY NAME FROM keyed)
QUALIFY row_number() OVER (PARTITION BY nct_id ORDER BY update_date DESC NULLS LAST, delivery_id DESC NULLS LAST) = 1"""


def sponsor_name_clusters(spark: SparkSession, data: str) -> DataFrame:
    """Map each lead sponsor to a canonical name by clustering variants that differ in case or by a typo."""
    studies = inputs.silver(spark, data, "lead_sponsor_name")
    return standardize.cluster_sponsor_names(studies)


def condition_standardization(spark: SparkSession, data: str) -> DataFrame:
    """Publish a mapping from free-text conditions to canonical disease names and apply it to each study."""
    studies = materialize(
        inputs.silver(spark, data, "conditions").select("nct_id", "conditions")
    )
    mapping = standardize.with_disease_ids(
        standardize.standardize_condition_names(studies),
        inputs.read_diseases(spark, data),
    )
    return standardize.join_standard_conditions(
        studies, publish(mapping, create_scratch_folder(spark, "condition_names"))
    )


def second_source_integration(spark: SparkSession, data: str) -> DataFrame:
    """Publish all current studies, enriched with site data from the facility directory."""
    studies = inputs.silver(spark, data, "overall_status", "locations")
    return publish(
        enrich_with_facilities(studies, inputs.facilities(spark, data)),
        create_scratch_folder(spark, "enriched"),
    )


def lost_module_repair(spark: SparkSession, data: str) -> DataFrame:
    """Restore modules dropped by a faulty load, publish the current studies and list every missing module."""
    return restore_missing_modules(
        inputs.bronze(spark, data, spread=True),
        create_scratch_folder(spark, "repaired"),
    )
