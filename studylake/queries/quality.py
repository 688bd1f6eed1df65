"""Data quality and ingestion monitoring queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studylake.functions.study import PAYLOAD_DATE_FIELDS
from studylake.jobs.ingest import quarantine_deliveries
from studylake.plans import monitoring, quality, structure
from studylake.queries import inputs
from studylake.queries.sql import MODULES_CTE, STORED_CTES, clean_lower_sql
from studylake.scratch import create_scratch_folder
from studylake.sources.published import publish


def quality_report(spark: SparkSession, data: str) -> DataFrame:
    """Publish the results of the Bronze constraint checks and Silver content checks."""
    silver = inputs.silver(spark, data, "overall_status", *PAYLOAD_DATE_FIELDS)
    report = quality.quality_report(inputs.bronze(spark, data), silver)
    return publish(report, create_scratch_folder(spark, "quality_report"))


QUALITY_REPORT_SQL = f"""WITH {STORED_CTES}
SELECT name || '_not_null' AS check_name, n_checked, n_checked - n_filled AS n_failed
FROM (SELECT count(*) AS n_checked, count(COLUMNS(* EXCLUDE source_updated_at)) AS "\\0" FROM raw_studies)
UNPIVOT (n_filled FOR name IN (record_id, nct_id, source_payload, extracted_at, ingestion_run_id))
UNION ALL SELECT 'record_id_unique', count(*), count(*) - count(DISTINCT record_id) FROM raw_studies
UNION ALL SELECT 'study_run_unique', count(*), count(*) - count(DISTINCT (nct_id, ingestion_run_id)) FROM raw_studies
UNION ALL SELECT 'silver_id_unique', count(*), count(*) - count(DISTINCT nct_id) FROM silver
UNION ALL SELECT 'status_present', count(*), count(*) - count(overall_status) FROM silver
UNION ALL SELECT 'dates_parseable', count(*), count(*) FILTER (n_bad_dates > 0) FROM silver
UNION ALL SELECT 'completion_not_before_start', count(span_days), count(*) FILTER (span_days < 0) FROM silver"""


def quality_violations(spark: SparkSession, data: str) -> DataFrame:
    """Publish one row for each content or consistency rule that a current study violates."""
    silver = inputs.silver(
        spark,
        data,
        "brief_title",
        "overall_status",
        *PAYLOAD_DATE_FIELDS,
        "lead_sponsor_name",
        "conditions",
        "locations",
    )
    violations = quality.find_quality_violations(silver, inputs.AS_OF)
    return publish(violations, create_scratch_folder(spark, "violations"))


QUALITY_VIOLATIONS_SQL = f"""WITH {STORED_CTES}
SELECT nct_id, rule, record_id FROM silver, LATERAL (VALUES
    ('no_title', brief_title IS NULL),
    ('no_lead_sponsor', lead_sponsor_name IS NULL),
    ('no_condition', len(condition_set) = 0),
    ('bad_date', n_bad_dates > 0),
    ('dates_out_of_order',
        span_days < 0 OR start_date > primary_completion_date OR primary_completion_date > completion_date),
    ('active_past_completion', is_active AND completion_date < DATE '{inputs.AS_OF}'),
    ('recruiting_without_sites', overall_status = 'RECRUITING' AND len(facilities) = 0),
    ('update_after_load', update_date > load_date)
) rules(rule, is_broken) WHERE is_broken"""


def duplicate_registrations(spark: SparkSession, data: str) -> DataFrame:
    """Find studies that appear to be the same trial registered under multiple IDs."""
    silver = inputs.silver(
        spark, data, "brief_title", "lead_sponsor_name", "phases", "conditions"
    )
    return quality.find_duplicate_registrations(silver)


DUPLICATE_REGISTRATIONS_SQL = f"""WITH {STORED_CTES}
SELECT nct_id, min(nct_id) OVER trial AS first_nct_id, count(*) OVER trial AS group_size
FROM silver WHERE brief_title IS NOT NULL AND lead_sponsor_name IS NOT NULL
WINDOW trial AS (PARTITION BY lower(brief_title), lower(lead_sponsor_name), phase_label, list_sort(condition_set))
QUALIFY group_size > 1"""


def study_id_variants(spark: SparkSession, data: str) -> DataFrame:
    """Find Bronze study IDs that differ only in case or padding, and map each to the most frequent variant."""
    return quality.find_id_variants(inputs.bronze(spark, data))


STUDY_ID_VARIANTS_SQL = f"""
SELECT nct_id, n_rows, first(nct_id) OVER (spellings ORDER BY n_rows DESC, nct_id) AS usual_id,
    count(*) OVER spellings AS n_spellings
FROM (SELECT nct_id, {clean_lower_sql("nct_id")} AS folded_id, count(*) AS n_rows FROM raw_studies GROUP BY nct_id)
WHERE folded_id IS NOT NULL WINDOW spellings AS (PARTITION BY folded_id) QUALIFY n_spellings > 1"""


def stratified_review_sample(spark: SparkSession, data: str) -> DataFrame:
    """Draw a deterministic 5% sample of studies, stratified by status and phase, with sampling weights."""
    silver = inputs.silver(spark, data, "overall_status", "phases")
    return quality.draw_stratified_sample(silver, 20)


STRATIFIED_REVIEW_SAMPLE_SQL = f"""WITH {STORED_CTES}
SELECT nct_id, overall_status, phase_label, count(*) OVER stratum AS stratum_size,
    ceil(stratum_size / 20)::BIGINT AS sample_size, stratum_size / sample_size AS weight
FROM silver WINDOW stratum AS (PARTITION BY overall_status, phase_label)
QUALIFY row_number() OVER (stratum ORDER BY sha256(nct_id)) <= sample_size"""


def payload_type_violations(spark: SparkSession, data: str) -> DataFrame:
    """Quarantine deliveries with unparseable payloads or field type mismatches, and return their violations."""
    routed = quarantine_deliveries(
        inputs.feed(spark, data), create_scratch_folder(spark, "validated")
    )
    return routed.filter(F.col("route") == "quarantine").select(
        "delivery_id", F.inline("violations")
    )


def schema_drift(spark: SparkSession, data: str) -> DataFrame:
    """List every JSON path and type in the Bronze payloads, with the first and last run it appears in."""
    return structure.detect_schema_drift(inputs.bronze(spark, data, spread=True))


def freshness_report(spark: SparkSession, data: str) -> DataFrame:
    """Report the age of the latest source update in each ingestion run."""
    return monitoring.freshness_report(inputs.bronze(spark, data), inputs.AS_OF, 30)


FRESHNESS_REPORT_SQL = f"""WITH {STORED_CTES}
SELECT ingestion_run_id, count(*) AS n_rows, max(extracted_at) AS loaded_at, count(*) - count(update_date) AS n_undated,
    max(update_date) AS newest_update, (DATE '{inputs.AS_OF}' - newest_update)::INT AS age_days,
    coalesce(age_days > 30, true) AS is_stale
FROM stored GROUP BY ingestion_run_id"""


def run_completeness(spark: SparkSession, data: str) -> DataFrame:
    """Compute each module's fill rate per ingestion run and flag sudden drops."""
    return monitoring.compute_run_completeness(inputs.bronze(spark, data, spread=True))


RUN_COMPLETENESS_SQL = f"""WITH {STORED_CTES}, {MODULES_CTE},
counts AS (
    SELECT ingestion_run_id, module, count(*) AS n_rows,
        count(*) FILTER (len(json_keys(doc, '$.protocolSection.' || module)) > 0) AS n_present
    FROM stored, modules GROUP BY ALL
)
SELECT *, n_present / n_rows AS share, sum(n_present) OVER earlier / sum(n_rows) OVER earlier AS earlier_share,
    coalesce(4 * n_present * sum(n_rows) OVER earlier < 3 * n_rows * sum(n_present) OVER earlier, false) AS is_drop
FROM counts
WINDOW earlier AS (PARTITION BY module ORDER BY ingestion_run_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""


def run_volume_anomalies(spark: SparkSession, data: str) -> DataFrame:
    """Flag runs with row counts far from the recent baseline, and report the days since each previous run."""
    return monitoring.run_volume_anomalies(inputs.bronze(spark, data))


RUN_VOLUME_ANOMALIES_SQL = """
WITH runs AS (
    SELECT ingestion_run_id, count(*) AS n_rows, (min(extracted_at) AT TIME ZONE 'UTC')::DATE AS load_date
    FROM raw_studies GROUP BY 1
)
SELECT ingestion_run_id, n_rows,
    median(n_rows) OVER (ORDER BY ingestion_run_id ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING) AS baseline_rows,
    CASE WHEN baseline_rows IS NULL THEN 'unknown' WHEN n_rows < baseline_rows / 2 THEN 'low'
        WHEN n_rows > baseline_rows * 2 THEN 'high' ELSE 'normal' END AS verdict,
    (load_date - lag(load_date) OVER (ORDER BY ingestion_run_id))::INT AS gap_days
FROM runs"""
