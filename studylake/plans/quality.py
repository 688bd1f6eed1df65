"""Automated data quality checks for Bronze and Silver, and reports for manual review."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from studylake.functions import trials
from studylake.functions.text import normalize_text
from studylake.operators.joins import lookup_join
from studylake.schema import BRONZE_KEY, BRONZE_REQUIRED_COLUMNS
from studylake.scratch import materialize

_DIGEST_BUCKET_DIGITS = 3


def _evaluate_checks(
    df: DataFrame, checks: dict[str, tuple[Column, Column]]
) -> DataFrame:
    """Evaluate checks in a single pass. Each check is a pair of aggregates: (rows checked, rows failed)."""
    results = [
        F.struct(
            F.lit(name).alias("check_name"),
            n_checked.alias("n_checked"),
            n_failed.alias("n_failed"),
        )
        for name, (n_checked, n_failed) in checks.items()
    ]
    return df.agg(F.array(*results).alias("results")).select(F.inline("results"))


def _build_uniqueness_check(*key_columns: str) -> tuple[Column, Column]:
    return F.count("*"), F.count("*") - F.count_distinct(*key_columns)


def _build_row_check(failure_condition: Column) -> tuple[Column, Column]:
    """Build a row-level check that skips rows where `failure_condition` is null."""
    return F.count(failure_condition), F.count_if(failure_condition)


def quality_report(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Report checked and failed row counts for each Bronze constraint check and Silver content check."""
    return run_bronze_checks(bronze).union(run_silver_checks(silver))


def run_bronze_checks(
    df: DataFrame, existing_rows: DataFrame | None = None
) -> DataFrame:
    """Run the Bronze constraint checks on `df`.

    For incremental checks, pass `existing_rows` from the same runs, which must have lower record IDs. The
    resulting counts can then be added to the counts for those rows.
    """
    not_null_checks = {
        f"{name}_not_null": _build_row_check(F.col(name).isNull())
        for name in BRONZE_REQUIRED_COLUMNS
    }
    keys = df.withColumn("new_id", F.col("nct_id"))
    if existing_rows is not None:
        existing_keys = (
            existing_rows.select(*BRONZE_KEY)
            .distinct()
            .withColumn("is_stored", F.lit(True))
        )
        keys = df.join(existing_keys, BRONZE_KEY, "left").withColumn(
            "new_id", F.expr("if(is_stored, NULL, nct_id)")
        )
    uniqueness_checks = {
        "record_id_unique": _build_uniqueness_check("record_id"),
        "study_run_unique": _build_uniqueness_check("new_id", "ingestion_run_id"),
    }
    return _evaluate_checks(df, not_null_checks).union(
        _evaluate_checks(keys, uniqueness_checks)
    )


def run_silver_checks(silver: DataFrame) -> DataFrame:
    """Run the Silver content checks."""
    checks = {
        "silver_id_unique": _build_uniqueness_check("nct_id"),
        "status_present": _build_row_check(F.col("overall_status").isNull()),
        "dates_parseable": _build_row_check(F.col("n_bad_dates") > 0),
        "completion_not_before_start": _build_row_check(trials.span_days() < 0),
    }
    return _evaluate_checks(silver, checks)


def find_quality_violations(silver: DataFrame, as_of: date) -> DataFrame:
    """Return one row per study and violated rule. A comparison with null does not count as a violation."""
    start, primary_completion, completion = map(
        F.col, ("start_date", "primary_completion_date", "completion_date")
    )
    rules = {
        "no_title": F.col("brief_title").isNull(),
        "no_lead_sponsor": F.col("lead_sponsor_name").isNull(),
        "no_condition": F.array_size(F.array_compact("conditions")) == 0,
        "bad_date": F.col("n_bad_dates") > 0,
        "dates_out_of_order": (start > primary_completion)
        | (primary_completion > completion)
        | (start > completion),
        "active_past_completion": trials.is_active() & (completion < F.lit(as_of)),
        "recruiting_without_sites": trials.has_status("RECRUITING")
        & (F.array_size("locations") == 0),
        "update_after_load": F.col("last_update_date") > F.to_date("extracted_at"),
    }
    violations = F.array_compact(
        F.array(
            *[
                F.when(failure_condition, name)
                for name, failure_condition in rules.items()
            ]
        )
    )
    return silver.select("nct_id", F.explode(violations).alias("rule"), "record_id")


def find_duplicate_registrations(silver: DataFrame) -> DataFrame:
    """Find studies with the same title, lead sponsor, phase and conditions as another study, ignoring case."""
    required_columns = ["brief_title", "lead_sponsor_name"]
    match_key = F.struct(
        *map(F.lower, required_columns),
        trials.phase_label(),
        trials.distinct_conditions(),
    )
    candidates = silver.dropna(subset=required_columns)
    fingerprints = materialize(
        candidates.select(
            "nct_id", F.unhex(F.sha2(F.to_json(match_key), 256)).alias("identity")
        )
    )
    groups = fingerprints.groupBy("identity").agg(
        F.min("nct_id").alias("first_nct_id"), F.count("*").alias("group_size")
    )
    return lookup_join(
        fingerprints, groups.filter(F.col("group_size") > 1), ["identity"]
    ).drop("identity")


def find_id_variants(bronze: DataFrame) -> DataFrame:
    """Find stored IDs that differ only in case or surrounding whitespace and therefore split a study's history.

    Each variant is returned with its `n_rows` and its group's `usual_id`: the most frequent variant, with ties
    broken by the lexicographically smallest.
    """
    id_counts = bronze.groupBy("nct_id").agg(F.count("*").alias("n_rows"))
    id_counts = id_counts.withColumn(
        "folded", F.coalesce(normalize_text("nct_id"), F.lit(""))
    )
    groups = id_counts.groupBy("folded").agg(
        F.min_by("nct_id", F.struct(-F.col("n_rows"), "nct_id")).alias("usual_id"),
        F.count("*").alias("n_spellings"),
    )
    return lookup_join(
        id_counts, groups.filter(F.col("n_spellings") > 1), ["folded"]
    ).drop("folded")


def draw_stratified_sample(
    silver: DataFrame, sample_denominator: int = 20
) -> DataFrame:
    """Sample 1 / `sample_denominator` of the studies in each (status, phase) stratum, rounded up.

    The studies whose IDs have the lowest SHA-256 digests are selected. Digests are uniformly distributed, so their
    prefixes split a stratum into small buckets. Cumulative bucket counts give the remaining quota at each bucket,
    and only buckets that contribute to the sample are sorted.
    """
    studies = silver.select(
        "nct_id",
        "overall_status",
        trials.phase_label(),
        F.sha2("nct_id", 256).alias("digest"),
    )
    bucket = F.substring("digest", 1, _DIGEST_BUCKET_DIGITS)
    studies = materialize(studies).withColumns(
        {"stratum": F.struct("overall_status", "phase_label"), "bucket": bucket}
    )
    stratum_window = Window.partitionBy("stratum")
    bucket_offset = F.sum("count").over(stratum_window.orderBy("bucket")) - F.col(
        "count"
    )
    quotas = (
        studies.groupBy("stratum", "bucket")
        .count()
        .withColumn("stratum_size", F.sum("count").over(stratum_window))
        .withColumn("sample_size", F.ceil(F.col("stratum_size") / sample_denominator))
        .withColumn("quota", F.col("sample_size") - bucket_offset)
        .filter(F.col("quota") > 0)
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy("stratum", "bucket").orderBy("digest")
    )
    weight = F.col("stratum_size") / F.col("sample_size")
    return (
        lookup_join(studies, quotas, ["stratum", "bucket"])
        .withColumn("place", rank_in_bucket)
        .filter(F.col("place") <= F.col("quota"))
        .select(
            "nct_id",
            "overall_status",
            "phase_label",
            "stratum_size",
            "sample_size",
            weight.alias("weight"),
        )
    )
