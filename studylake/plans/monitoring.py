"""Ingestion health monitoring. Bronze is aggregated to one row per run before runs are compared."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from studylake.functions.parsing import with_parsed_document
from studylake.functions.study import has_module, parse_update_date
from studylake.schema import MODULES


def freshness_report(
    bronze: DataFrame, as_of: date, max_age_days: int = 30
) -> DataFrame:
    """Report each run's latest source update, flagged as stale if missing or over `max_age_days` old at `as_of`."""
    return (
        bronze.select("ingestion_run_id", "extracted_at", parse_update_date())
        .groupBy("ingestion_run_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.max("extracted_at").alias("loaded_at"),
            F.count_if(F.col("update_date").isNull()).alias("n_undated"),
            F.max("update_date").alias("newest_update"),
        )
        .withColumn("age_days", F.datediff(F.lit(as_of), "newest_update"))
        .withColumn(
            "is_stale", F.coalesce(F.col("age_days") > max_age_days, F.lit(True))
        )
    )


def compute_run_completeness(bronze: DataFrame) -> DataFrame:
    """Compute the share of rows containing each module per run, flagging shares below 75% of that in prior runs."""
    prior_runs_window = (
        Window.partitionBy("module")
        .orderBy("ingestion_run_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n_prior_rows = F.sum("n_rows").over(prior_runs_window)
    n_prior_present = F.sum("n_present").over(prior_runs_window)
    # Compare shares by cross-multiplication, using decimals so that large counts cannot overflow.
    n_rows = F.col("n_rows").cast("decimal(18,0)")
    n_present = F.col("n_present").cast("decimal(18,0)")
    is_drop = n_present * n_prior_rows * 4 < n_rows * n_prior_present * 3
    return (
        with_parsed_document(bronze, "source_payload")
        .groupBy("ingestion_run_id")
        .agg(
            F.count("*").alias("n_rows"),
            *[F.count_if(has_module(module)).alias(module) for module in MODULES]
        )
        .unpivot(["ingestion_run_id", "n_rows"], list(MODULES), "module", "n_present")
        .select(
            "ingestion_run_id",
            "module",
            "n_rows",
            "n_present",
            (F.col("n_present") / F.col("n_rows")).alias("share"),
            (n_prior_present / n_prior_rows).alias("earlier_share"),
            F.coalesce(is_drop, F.lit(False)).alias("is_drop"),
        )
    )


def run_volume_anomalies(bronze: DataFrame, lookback_runs: int = 8) -> DataFrame:
    """Flag runs whose row count is under half or over twice the median of the previous `lookback_runs` runs.

    Also reports the number of days since the previous run.
    """
    run_window = Window.orderBy("ingestion_run_id")
    n_rows = F.col("n_rows")
    baseline = F.col("baseline_rows")
    volume_status = (
        F.when(baseline.isNull(), "unknown")
        .when(n_rows < baseline / 2, "low")
        .when(n_rows > baseline * 2, "high")
        .otherwise("normal")
    )
    return (
        bronze.groupBy("ingestion_run_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.to_date(F.min("extracted_at")).alias("load_date"),
        )
        .withColumn(
            "baseline_rows",
            F.percentile("n_rows", 0.5).over(
                run_window.rowsBetween(-lookback_runs, -1)
            ),
        )
        .withColumns(
            {
                "verdict": volume_status,
                "gap_days": F.datediff(
                    "load_date", F.lag("load_date").over(run_window)
                ),
            }
        )
        .drop("load_date")
    )
