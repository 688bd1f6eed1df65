"""Queries that run a Bronze load or return the output of a single load step."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studylake.errors import MissingSettingError
from studylake.jobs import ingest
from studylake.jobs.incremental import IncrementalLoad
from studylake.jobs.refresh import refresh
from studylake.plans import changes, loading
from studylake.plans.pages import INPUT_ORDER, extract_study_members
from studylake.queries import inputs
from studylake.queries.sql import DELIVERED_CTES, FETCHED_CTES, STORED_CTES
from studylake.schema import BRONZE_KEY
from studylake.scratch import is_local, materialize, create_scratch_folder
from studylake.sources.bronze import BronzeTable, bronze_create
from studylake.sources.database import Database
from studylake.sources.published import PublishedTable

DATABASE_URL_SETTING = "spark.studylake.databaseUrl"


def bronze_rows(spark: SparkSession, data: str) -> DataFrame:
    """Extract each fetched study's ID and raw update date into columns alongside the full payload."""
    return loading.to_bronze_rows(inputs.read_fetched_studies(spark, data))


def key_filter(spark: SparkSession, data: str) -> DataFrame:
    """Return the fetched studies that have an ID and can therefore be loaded."""
    valid_rows, _ = loading.split_by_key_presence(
        loading.extract_fetched_keys(inputs.pages(spark, data))
    )
    return valid_rows


KEY_FILTER_SQL = f"WITH {FETCHED_CTES} SELECT page_id, position, nct_id, source_updated_at FROM fetched WHERE nct_id <> ''"


def run_stamp(spark: SparkSession, data: str) -> DataFrame:
    """Add the same load timestamp and run ID to every study that has an ID."""
    return loading.with_run_metadata(
        key_filter(spark, data), extracted_at=inputs.RUN_TIME
    )


RUN_STAMP_SQL = f"""
SELECT *, TIMESTAMPTZ '2026-01-15 00:00:00+00' AS extracted_at, '20260115T000000Z' AS ingestion_run_id
FROM ({KEY_FILTER_SQL})"""


def dedup_first(spark: SparkSession, data: str) -> DataFrame:
    """Deduplicate studies within a run, keeping the first occurrence."""
    return loading.deduplicate_keep_first(run_stamp(spark, data))


DEDUP_FIRST_SQL = f"{RUN_STAMP_SQL} QUALIFY row_number() OVER (PARTITION BY nct_id ORDER BY page_id, position) = 1"


def conflict_skip(spark: SparkSession, data: str) -> DataFrame:
    """Return the first delivery for each (study, run) key, skipping keys already in Bronze."""
    feed = inputs.feed(spark, data)
    deduplicated = loading.deduplicate_keep_first(
        loading.get_keyed_deliveries(feed).select(*BRONZE_KEY, "delivery_id"),
        ["delivery_id"],
    )
    return loading.drop_already_loaded(
        deduplicated, loading.filter_to_run_range(inputs.bronze(spark, data), feed)
    )


CONFLICT_SKIP_SQL = f"""WITH {DELIVERED_CTES}
SELECT nct_id, ingestion_run_id, min(delivery_id) AS delivery_id
FROM keyed ANTI JOIN raw_studies USING (nct_id, ingestion_run_id) GROUP BY ALL"""


def record_ids(spark: SparkSession, data: str) -> DataFrame:
    """Compute the record ID each fetched study would get: its input position offset by the highest existing ID."""
    studies = materialize(extract_study_members(inputs.pages(spark, data)))
    valid_rows, _ = loading.split_by_key_presence(
        loading.with_run_metadata(studies, extracted_at=inputs.RUN_TIME)
    )
    max_record_id = inputs.bronze(spark, data).agg(F.max("record_id")).first()[0] or 0
    rows_with_ids = loading.record_ids(
        loading.deduplicate_keep_first(valid_rows),
        loading.count_studies_per_page(studies),
        max_record_id,
    )
    return rows_with_ids.select("nct_id", *INPUT_ORDER, "record_id")


RECORD_IDS_SQL = f"""WITH {FETCHED_CTES},
numbered AS (
    SELECT nct_id, page_id, position,
        row_number() OVER (ORDER BY page_id, position)
            + (SELECT coalesce(max(record_id), 0) FROM raw_studies) AS record_id
    FROM fetched
)
SELECT * FROM numbered WHERE nct_id <> '' QUALIFY record_id = min(record_id) OVER (PARTITION BY nct_id)"""


def load_outcomes(spark: SparkSession, data: str) -> DataFrame:
    """Classify each delivery as inserted or skipped (missing key, already stored or duplicate)."""
    folder = create_scratch_folder(spark, "routed")
    routed = ingest.route_deliveries(
        inputs.feed(spark, data), inputs.bronze(spark, data), folder
    )
    return routed.select("delivery_id", "ingestion_run_id", "nct_id", "outcome")


LOAD_OUTCOMES_SQL = f"""WITH {DELIVERED_CTES}
SELECT delivery_id, ingestion_run_id, nct_id,
    CASE WHEN coalesce(nct_id, '') = '' THEN 'missing_key'
        WHEN EXISTS (FROM raw_studies r WHERE r.nct_id = d.nct_id AND r.ingestion_run_id = d.ingestion_run_id)
            THEN 'already_stored'
        WHEN delivery_id > min(delivery_id) OVER (PARTITION BY nct_id, ingestion_run_id) THEN 'repeated'
        ELSE 'inserted' END AS outcome
FROM delivered d"""


def load_report(spark: SparkSession, data: str) -> DataFrame:
    """Count the studies found, inserted and skipped in each run of the feed."""
    feed = inputs.feed(spark, data)
    return loading.load_report(
        loading.to_bronze_rows(feed),
        loading.filter_to_run_range(inputs.bronze(spark, data), feed),
    )


LOAD_REPORT_SQL = f"""
SELECT ingestion_run_id, count(*) AS found, count(*) FILTER (outcome = 'inserted') AS inserted,
    count(*) FILTER (outcome <> 'inserted') AS skipped, count(*) FILTER (outcome = 'missing_key') AS missing_key,
    count(*) FILTER (outcome IN ('already_stored', 'repeated')) AS duplicate
FROM ({LOAD_OUTCOMES_SQL}) GROUP BY ingestion_run_id"""


def bronze_table_setup(spark: SparkSession, data: str) -> DataFrame:
    """Create Bronze, import the history with duplicates quarantined, rerun table creation, and summarize each run."""
    table_name = inputs.generate_table_name()
    folder = create_scratch_folder(spark, "bronze")
    duplicates_table = PublishedTable(spark, f"{folder}/repeated_rows")
    ingest.import_history(
        inputs.bronze(spark, data, spread=True),
        bronze_create(spark, table_name, folder),
        duplicates_table.replace,
    )
    return (
        bronze_create(spark, table_name, folder)
        .read()
        .groupBy("ingestion_run_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("nct_id").alias("n_studies"),
            F.count_if(F.col("source_updated_at").isNull()).alias("n_null_updates"),
            F.min("record_id").alias("min_record_id"),
            F.max("record_id").alias("max_record_id"),
            F.min("extracted_at").alias("loaded_at"),
        )
    )


BRONZE_TABLE_SETUP_SQL = """
SELECT ingestion_run_id, count(*) AS n_rows, count(DISTINCT nct_id) AS n_studies,
    count(*) FILTER (source_updated_at IS NULL) AS n_null_updates, min(record_id) AS min_record_id,
    max(record_id) AS max_record_id, min(extracted_at) AS loaded_at
FROM (FROM raw_studies QUALIFY record_id = min(record_id) OVER (PARTITION BY nct_id, ingestion_run_id))
GROUP BY ingestion_run_id"""


def bronze_load(spark: SparkSession, data: str) -> DataFrame:
    """Load the landing files into a new Bronze table as a single run, and read the table back."""
    table_name = inputs.generate_table_name()
    ingest.load_files(
        spark,
        inputs.create_landing_folder(spark, data),
        table_name,
        create_scratch_folder(spark, "bronze"),
        inputs.RUN_TIME,
    )
    return BronzeTable(spark, table_name).read()


def bronze_append(spark: SparkSession, data: str) -> DataFrame:
    """Append the API responses to a copy of Bronze as a new run, and return the inserted keys."""
    bronze = inputs.create_bronze_copy(spark, data)
    max_record_id = bronze.last_record_id()
    ingest.append_to_bronze(
        loading.with_run_metadata(
            inputs.pages(spark, data), extracted_at=inputs.RUN_TIME
        ),
        bronze,
    )
    return (
        bronze.read()
        .filter(F.col("record_id") > max_record_id)
        .select("record_id", *BRONZE_KEY)
    )


BRONZE_APPEND_SQL = f"""
SELECT record_id, nct_id, ingestion_run_id
FROM (SELECT *, '20260115T000000Z' AS ingestion_run_id FROM ({RECORD_IDS_SQL}))
ANTI JOIN raw_studies USING (nct_id, ingestion_run_id)"""


def page_load_outcomes(spark: SparkSession, data: str) -> DataFrame:
    """Load the landing files under the latest Bronze run ID, and log each study's load outcome."""
    bronze = inputs.create_bronze_copy(spark, data)
    folder = create_scratch_folder(spark, "load")
    latest_run_id = inputs.bronze(spark, data).agg(F.max("ingestion_run_id")).first()[0]
    pages = loading.with_run_metadata(
        inputs.read_saved_pages(spark, data), latest_run_id, inputs.RUN_TIME
    )
    rejected_table, outcomes_table = (
        PublishedTable(spark, f"{folder}/{name}")
        for name in ("rejected_pages", "outcomes")
    )
    ingest.append_to_bronze(pages, bronze, rejected_table.append, outcomes_table.append)
    return outcomes_table.read()


PAGE_LOAD_OUTCOMES_SQL = f"""WITH {FETCHED_CTES},
run AS (SELECT coalesce(max(ingestion_run_id), '20260115T000000Z') AS ingestion_run_id FROM raw_studies)
SELECT page_id, position, nct_id, ingestion_run_id,
    CASE WHEN coalesce(nct_id, '') = '' THEN 'missing_key'
        WHEN nct_id IN (SELECT nct_id FROM raw_studies JOIN run USING (ingestion_run_id)) THEN 'already_stored'
        WHEN row_number() OVER (PARTITION BY nct_id ORDER BY page_id, position) > 1 THEN 'repeated'
        ELSE 'inserted' END AS outcome
FROM fetched, run"""


def _create_database_table(spark: SparkSession) -> Database:
    """Return a handle to a new table in the configured database. Local sessions fall back to embedded Derby."""
    url = spark.conf.get(DATABASE_URL_SETTING, None)
    if not url:
        if not is_local(spark):
            raise MissingSettingError(
                f"Set {DATABASE_URL_SETTING} to a database that all executors can reach."
            )
        log_file = (
            f"{create_scratch_folder(spark, 'derby').removeprefix('file:')}/derby.log"
        )
        spark._jvm.System.setProperty("derby.stream.error.file", log_file)
        url = f"jdbc:derby:memory:studylake_{uuid.uuid4().hex};create=true"
    return Database(url, inputs.generate_table_name())


def bronze_database_load(spark: SparkSession, data: str) -> DataFrame:
    """Seed a database table with the Bronze rows for the feed's runs, load the feed, and read the table back."""
    feed = inputs.feed(spark, data)
    database = _create_database_table(spark)
    database.create_table(spark)
    history = loading.filter_to_run_range(inputs.bronze(spark, data), feed)
    database.import_history(
        history.join(
            feed.select("ingestion_run_id").distinct(), "ingestion_run_id", "left_semi"
        )
    )
    ingest.write_bronze_jdbc(feed, database, inputs.RUN_TIME)
    return database.read(spark)


def shared_database_load(spark: SparkSession, data: str) -> DataFrame:
    """Load the landing files, the feed, then the landing files again into a table with database-generated IDs."""
    page_feed = materialize(
        ingest.convert_pages_to_feed(
            inputs.read_saved_pages(spark, data), inputs.RUN_TIME
        )
    )
    database = _create_database_table(spark)
    for deliveries in (page_feed, inputs.feed(spark, data), page_feed):
        ingest.write_bronze_jdbc(deliveries, database)
    return database.read(spark)


def incremental_changes(spark: SparkSession, data: str) -> DataFrame:
    """Classify each delivery as new, outdated, unchanged or updated relative to the current version in Bronze."""
    return changes.detect_incremental_changes(
        inputs.feed(spark, data), inputs.bronze(spark, data)
    )


def incremental_load(spark: SparkSession, data: str) -> DataFrame:
    """Append only the feed's new and updated studies to Bronze, one run at a time, and list the appended records."""
    loader = IncrementalLoad(
        inputs.create_bronze_copy(spark, data), create_scratch_folder(spark, "progress")
    )
    loader.apply(inputs.feed(spark, data))
    return loader.journal()


def landing_reconciliation(spark: SparkSession, data: str) -> DataFrame:
    """Reconcile Bronze against the API responses, marking each study as missing, behind, in sync or ahead."""
    return changes.reconcile_landing(
        inputs.pages(spark, data), inputs.bronze(spark, data)
    )


LANDING_RECONCILIATION_SQL = f"""WITH {FETCHED_CTES}, {STORED_CTES},
landed AS (SELECT nct_id, count(*) AS n, max(update_date) AS landed_update FROM fetched WHERE nct_id <> '' GROUP BY 1),
kept AS (SELECT nct_id, count(*) AS n, max(update_date) AS stored_update FROM stored GROUP BY 1)
SELECT nct_id, coalesce(landed.n, 0) AS n_landed, coalesce(kept.n, 0) AS n_stored, landed_update, stored_update,
    CASE WHEN n_stored = 0 THEN 'not_stored' WHEN n_landed = 0 THEN 'not_landed'
        WHEN coalesce(stored_update, '-infinity') < landed_update THEN 'behind'
        WHEN stored_update > coalesce(landed_update, '-infinity') THEN 'ahead' ELSE 'level' END AS state
FROM landed FULL JOIN kept USING (nct_id)"""


def end_to_end_refresh(spark: SparkSession, data: str) -> DataFrame:
    """Run the API responses through Bronze, Silver and the data quality checks to build the Gold overview."""
    bronze = inputs.create_bronze_copy(spark, data)
    return refresh(
        inputs.pages(spark, data),
        bronze,
        create_scratch_folder(spark, "lake"),
        inputs.RUN_TIME,
    )
