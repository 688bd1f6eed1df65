"""Queries that track changes to studies across Bronze ingestion runs."""

from pyspark.sql import DataFrame, SparkSession

from studylake.jobs.gold import update_coverage
from studylake.plans import changes, history
from studylake.queries import inputs
from studylake.queries.sql import STORED_CTES
from studylake.scratch import create_scratch_folder
from studylake.sources.published import publish

_UPDATES = """updates AS (
    SELECT * FROM stored WHERE update_date IS NOT NULL
    QUALIFY record_id = max(record_id) OVER (PARTITION BY nct_id, update_date)
)"""


def study_version_history(spark: SparkSession, data: str) -> DataFrame:
    """Publish one row per study version with its payload, and return the versions and their validity periods."""
    versions = history.build_version_history(inputs.bronze(spark, data, spread=True))
    return publish(versions, create_scratch_folder(spark, "versions")).drop(
        "source_payload"
    )


def study_as_of_lookup(spark: SparkSession, data: str) -> DataFrame:
    """For each watch, look up the study's status as of `watched_since` and its current status."""
    return history.lookup_versions_as_of(
        inputs.watches(spark, data), inputs.bronze(spark, data, spread=True)
    )


STUDY_AS_OF_LOOKUP_SQL = f"""WITH {STORED_CTES}
SELECT watch_id, w.nct_id, past.record_id AS record_id_then, past.overall_status AS status_then,
    silver.record_id AS record_id_now, silver.overall_status AS status_now
FROM study_watches w
LEFT JOIN silver ON silver.nct_id = w.nct_id
LEFT JOIN stored past ON past.nct_id = w.nct_id AND past.extracted_at <= watched_since
QUALIFY row_number() OVER (PARTITION BY watch_id ORDER BY past.update_date DESC NULLS LAST, past.record_id DESC) = 1"""


def status_transitions(spark: SparkSession, data: str) -> DataFrame:
    """Count status transitions and compute the mean days between the updates before and after each transition."""
    return history.count_status_transitions(inputs.bronze(spark, data, spread=True))


STATUS_TRANSITIONS_SQL = f"""WITH {STORED_CTES}, {_UPDATES},
moves AS (
    SELECT nct_id, lag(overall_status) OVER study AS from_status, overall_status AS to_status,
        update_date - lag(update_date) OVER study AS days
    FROM updates WHERE overall_status IS NOT NULL WINDOW study AS (PARTITION BY nct_id ORDER BY update_date)
)
SELECT from_status, to_status, count(*) AS n_transitions, count(DISTINCT nct_id) AS n_studies, avg(days) AS mean_days
FROM moves WHERE from_status <> to_status GROUP BY ALL"""


def completion_slippage(spark: SparkSession, data: str) -> DataFrame:
    """Compute the slippage in days for each study whose completion date was revised."""
    return history.compute_completion_slippage(inputs.bronze(spark, data, spread=True))


COMPLETION_SLIPPAGE_SQL = f"""WITH {STORED_CTES}, {_UPDATES},
revisions AS (
    SELECT *, lag(completion_date) OVER (PARTITION BY nct_id ORDER BY update_date) AS earlier
    FROM updates WHERE completion_date IS NOT NULL
)
SELECT nct_id, count(*) FILTER (completion_date <> earlier)::INT AS n_revisions,
    count(*) FILTER (completion_date > earlier)::INT AS n_delays,
    arg_min(completion_date, update_date) AS first_completion, arg_max(completion_date, update_date) AS last_completion,
    (last_completion - first_completion)::INT AS slip_days
FROM revisions GROUP BY nct_id HAVING n_revisions > 0"""


def recruiting_by_run(spark: SparkSession, data: str) -> DataFrame:
    """Count all studies, active studies and recruiting lymphoma studies as of each ingestion run."""
    return history.count_recruiting_by_run(inputs.bronze(spark, data, spread=True))


RECRUITING_BY_RUN_SQL = f"""WITH {STORED_CTES},
snapshots AS (
    SELECT run, is_active, is_lymphoma AND overall_status = 'RECRUITING' AS is_recruiting_lymphoma
    FROM (SELECT DISTINCT ingestion_run_id AS run FROM raw_studies) JOIN stored ON ingestion_run_id <= run
    QUALIFY row_number() OVER (PARTITION BY run, nct_id ORDER BY update_date DESC NULLS LAST, record_id DESC) = 1
)
SELECT run AS ingestion_run_id, count(*) AS n_studies, count(*) FILTER (is_active) AS n_active,
    count(*) FILTER (is_recruiting_lymphoma) AS n_recruiting_lymphoma
FROM snapshots GROUP BY run"""


def payload_change_paths(spark: SparkSession, data: str) -> DataFrame:
    """Find the payload fields that change between loads, including fields not declared in the schema."""
    return history.payload_change_paths(inputs.bronze(spark, data))


def site_changes(spark: SparkSession, data: str) -> DataFrame:
    """Find the sites added or removed between consecutive Bronze records of each study."""
    return history.site_changes(inputs.bronze(spark, data, spread=True))


SITE_CHANGES_SQL = f"""WITH {STORED_CTES},
sites AS (
    SELECT DISTINCT *
    FROM (SELECT record_id AS id, unnest(facilities) AS facility, unnest(countries) AS country FROM stored)
    WHERE facility IS NOT NULL
),
steps AS (
    SELECT record_id, nct_id, ingestion_run_id, lag(record_id) OVER (PARTITION BY nct_id ORDER BY record_id) AS earlier
    FROM raw_studies QUALIFY earlier IS NOT NULL
)
SELECT record_id, facility, country, nct_id, ingestion_run_id, if(min(id) = record_id, 'added', 'removed') AS change
FROM (SELECT *, unnest([record_id, earlier]) AS id FROM steps) JOIN sites USING (id)
GROUP BY record_id, facility, country, nct_id, ingestion_run_id HAVING count(*) = 1"""


def run_churn(spark: SparkSession, data: str) -> DataFrame:
    """Summarize the new, outdated, unchanged and updated records in each ingestion run."""
    return changes.run_churn(inputs.bronze(spark, data, spread=True))


def ingestion_lag(spark: SparkSession, data: str) -> DataFrame:
    """Compute the lag in days between an update to an existing study and its Bronze load, by load month."""
    return history.ingestion_lag(inputs.bronze(spark, data))


INGESTION_LAG_SQL = f"""WITH {STORED_CTES},
lags AS (
    SELECT date_trunc('month', load_date)::DATE AS load_month, (load_date - update_date)::INT AS days FROM stored
    QUALIFY update_date > max(coalesce(update_date, '-infinity'))
        OVER (PARTITION BY nct_id ORDER BY record_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT load_month, count(*) AS n_updates, quantile_cont(days, 0.5) AS median_days, quantile_cont(days, 0.9) AS p90_days,
    max(days) AS max_days
FROM lags GROUP BY load_month"""


def approx_coverage_by_run(spark: SparkSession, data: str) -> DataFrame:
    """Estimate the cumulative distinct counts of studies, sponsors and facilities in Bronze after each run."""
    return update_coverage(
        inputs.bronze(spark, data, spread=True),
        create_scratch_folder(spark, "coverage"),
    )
