"""Bronze load steps: extract keys, drop rows with missing keys, deduplicate, skip loaded studies and assign IDs."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studylake.functions.study import cleaned, has_study_id, with_members
from studylake.operators.joins import lookup_join
from studylake.operators.ordered import with_offsets
from studylake.operators.ranking import first_per_key
from studylake.plans.pages import INPUT_ORDER, extract_study_members
from studylake.schema import BRONZE_KEY

RUN_ID_FORMAT = "%Y%m%dT%H%M%SZ"


def to_bronze_rows(studies: DataFrame, *fields: str) -> DataFrame:
    """Convert the `study` column into `nct_id`, `source_updated_at` and the full `source_payload`.

    Accepts fetched studies or the feed, in batch or streaming mode. Any extra `fields` are added as cleaned columns.
    """
    return with_members(studies, "study", "nct_id", "last_update_date", *fields).select(
        *[name for name in studies.columns if name != "study"],
        "nct_id",
        F.col("last_update_date").alias("source_updated_at"),
        F.col("study").alias("source_payload"),
        *map(cleaned, fields),
    )


def extract_fetched_keys(pages: DataFrame) -> DataFrame:
    """Return the `to_bronze_rows` output for valid pages without payloads, for steps that only need the keys."""
    return extract_study_members(pages, "last_update_date").withColumnRenamed(
        "last_update_date", "source_updated_at"
    )


def get_keyed_deliveries(feed: DataFrame, *fields: str) -> DataFrame:
    """Convert the feed to Bronze rows and keep those with a study ID. Redeliveries are not deduplicated."""
    return to_bronze_rows(feed, *fields).filter(has_study_id())


def split_by_key_presence(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into those with a study ID and those without."""
    return df.filter(has_study_id()), df.filter(~has_study_id())


def with_run_metadata(
    df: DataFrame, run_id: str | None = None, extracted_at: datetime | None = None
) -> DataFrame:
    """Add the same load timestamp (default: now) and run ID (default: that timestamp in UTC) to all rows."""
    extracted_at = to_utc(extracted_at)
    run_id = run_id or extracted_at.strftime(RUN_ID_FORMAT)
    return df.withColumns(
        {"extracted_at": F.lit(extracted_at), "ingestion_run_id": F.lit(run_id)}
    )


def to_utc(timestamp: datetime | None) -> datetime:
    """Convert `timestamp` to UTC, or return the current time if it is None. Naive datetimes are assumed to be UTC."""
    if timestamp is None:
        return datetime.now(UTC)
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def deduplicate_keep_first(
    df: DataFrame, order_by: Sequence[str] = INPUT_ORDER
) -> DataFrame:
    """Deduplicate by study and run, keeping the first row by `order_by` even if the payloads differ."""
    return first_per_key(df, BRONZE_KEY, F.struct(*order_by))


def filter_to_run_range(bronze: DataFrame, batch: DataFrame) -> DataFrame:
    """Filter Bronze to the range of run IDs in `batch`, using a predicate that is pushed down to the scan."""
    min_run_id, max_run_id = batch.agg(
        F.min("ingestion_run_id"), F.max("ingestion_run_id")
    ).first()
    return bronze.filter(F.col("ingestion_run_id").between(min_run_id, max_run_id))


def drop_already_loaded(batch: DataFrame, bronze: DataFrame) -> DataFrame:
    """Drop rows whose study is already in Bronze for the same run. A different run loads the study again."""
    return batch.join(bronze.select(*BRONZE_KEY).distinct(), BRONZE_KEY, "left_anti")


def count_studies_per_page(studies: DataFrame) -> DataFrame:
    """Return `n_studies` for each non-empty page. The input must be unfiltered."""
    return (
        studies.dropna(subset=INPUT_ORDER)
        .groupBy("page_id")
        .agg(F.count("*").alias("n_studies"))
    )


def record_ids(df: DataFrame, page_sizes: DataFrame, start: int) -> DataFrame:
    """Assign a `record_id` greater than `start` in input order. Dropped studies leave gaps, as in a database sequence.

    Only the pages are sorted; a study's record ID is derived from its page's offset plus its position.
    """
    offsets = with_offsets(page_sizes, "page_id", "n_studies").select(
        "page_id", "offset"
    )
    record_id = F.col("offset") + F.col("position") + F.lit(start)
    return (
        lookup_join(df, offsets, ["page_id"], "left")
        .withColumn("record_id", record_id)
        .drop("offset")
    )


def with_load_outcome(
    deliveries: DataFrame, bronze: DataFrame, order_by: Sequence[str] = ("delivery_id",)
) -> DataFrame:
    """Add the load `outcome` to the `to_bronze_rows` output for deliveries or fetched studies.

    Rows must be unique on `order_by`. The outcomes, in order of precedence, are missing_key, already_stored,
    repeated and inserted.
    """
    keyed_rows, missing_key_rows = split_by_key_presence(deliveries)
    first_occurrences = keyed_rows.groupBy(*BRONZE_KEY).agg(
        F.min(F.struct(*order_by)).alias("inserted")
    )
    outcome = (
        F.when(F.col("inserted").isNull(), "already_stored")
        .when(F.col("inserted") == F.struct(*order_by), "inserted")
        .otherwise("repeated")
    )
    classified = lookup_join(
        keyed_rows, drop_already_loaded(first_occurrences, bronze), BRONZE_KEY, "left"
    )
    classified = classified.select(*deliveries.columns, outcome.alias("outcome"))
    return classified.unionByName(
        missing_key_rows.withColumn("outcome", F.lit("missing_key"))
    )


def load_report(deliveries: DataFrame, bronze: DataFrame) -> DataFrame:
    """Count studies found, inserted and skipped per run in the feed's `to_bronze_rows` output. Redeliveries count once."""
    existing_keys = (
        bronze.select(*BRONZE_KEY).distinct().withColumn("is_stored", F.lit(True))
    )
    delivery_counts = deliveries.groupBy(*BRONZE_KEY).agg(
        F.count_distinct("delivery_id").alias("n")
    )
    totals = (
        delivery_counts.join(existing_keys, BRONZE_KEY, "left")
        .groupBy("ingestion_run_id")
        .agg(
            F.sum("n").alias("found"),
            F.count_if(has_study_id() & F.col("is_stored").isNull()).alias("inserted"),
            F.sum(F.when(has_study_id(), 0).otherwise(F.col("n"))).alias("missing_key"),
        )
    )
    n_skipped = F.col("found") - F.col("inserted")
    n_duplicates = n_skipped - F.col("missing_key")
    return totals.select(
        "ingestion_run_id",
        "found",
        "inserted",
        n_skipped.alias("skipped"),
        "missing_key",
        n_duplicates.alias("duplicate"),
    )
