"""Estimates from mergeable sketches, whose size does not grow with the data."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from studylake.functions import trials
from studylake.functions.text import sorted_distinct
from studylake.plans.silver import to_silver_studies

# 2**14 registers give a standard error of 0.8%.
_HLL_PRECISION = 14
_SKETCHED_ENTITIES = ("studies", "sponsors", "facilities")
_MERGE_GROUPS = 256


def build_run_sketches(bronze: DataFrame) -> DataFrame:
    """Return each run's row count, last record id and HyperLogLog sketches of studies, sponsors and facilities."""

    def hll_sketch(value: Column) -> Column:
        return F.hll_sketch_agg(
            F.when(value.isNotNull(), F.xxhash64(value)), _HLL_PRECISION
        )

    sites = to_silver_studies(bronze, ["lead_sponsor_name", "locations"]).select(
        "ingestion_run_id",
        "record_id",
        "nct_id",
        "lead_sponsor_name",
        F.posexplode_outer("locations.facility").alias("index", "facility"),
    )
    is_first_site = F.coalesce(F.col("index") == 0, F.lit(True))
    return sites.groupBy("ingestion_run_id").agg(
        F.count_if(is_first_site).alias("n_rows"),
        F.max("record_id").alias("last_record_id"),
        hll_sketch(F.when(is_first_site, F.col("nct_id"))).alias("studies"),
        hll_sketch(F.when(is_first_site, F.col("lead_sponsor_name"))).alias("sponsors"),
        hll_sketch(F.col("facility")).alias("facilities"),
    )


def estimate_coverage_by_run(sketches: DataFrame) -> DataFrame:
    """Estimate cumulative rows and distinct studies, sponsors and facilities per run from `build_run_sketches`."""
    cumulative_window = Window.orderBy("ingestion_run_id").rowsBetween(
        Window.unboundedPreceding, 0
    )
    per_run = sketches.groupBy("ingestion_run_id").agg(
        F.sum("n_rows").alias("n_rows"),
        *[F.hll_union_agg(name).alias(name) for name in _SKETCHED_ENTITIES],
    )
    return per_run.select(
        "ingestion_run_id",
        F.sum("n_rows").over(cumulative_window).alias("n_rows"),
        *[
            F.hll_sketch_estimate(F.hll_union_agg(name).over(cumulative_window)).alias(
                f"approx_{name}"
            )
            for name in _SKETCHED_ENTITIES
        ],
    )


def estimate_duration_quantiles(
    silver: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 95)
) -> DataFrame:
    """Estimate study duration percentiles per host country, with a rank error of at most 0.1 percentage points."""
    durations = silver.select(trials.duration_days(), "locations")
    durations = durations.select(
        "duration_days", F.explode(trials.countries()).alias("country")
    )
    estimates = F.percentile_approx(
        "duration_days", [percentile / 100 for percentile in percentiles], 1000
    )
    return (
        durations.groupBy("country")
        .agg(F.count("duration_days").alias("n_studies"), estimates.alias("estimates"))
        .select(
            "*",
            F.explode(F.map_from_arrays(F.lit(list(percentiles)), "estimates")).alias(
                "percent", "duration_days"
            ),
        )
        .select("country", "percent", "n_studies", "duration_days")
    )


def estimate_frequent_facilities(
    silver: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Return every facility with at least `min_share` of all study-facility pairs, and none with under half of that.

    A frequent-items sketch with m counters has an error of at most 3.5/m of the total. It is sized for an error of
    `min_share` / 8, and the cutoff is 0.75 * `min_share`. Facility names are only shuffled inside sketches,
    which are merged in two stages so that no single task receives them all.
    """
    n_counters = F.lit(2 ** math.ceil(math.log2(3.5 * 8 / min_share)))
    study_facilities = silver.select(
        F.explode(sorted_distinct("locations.facility")).alias("facility")
    )
    partial_sketches = (
        study_facilities.withColumn("group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("group")
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col("facility"), n_counters
            ).alias("sketch"),
            F.count("*").alias("n_hostings"),
        )
    )
    # Group by a constant so that empty input yields no row, because Spark cannot merge zero sketches.
    merged = partial_sketches.groupBy(F.lit(True)).agg(
        F.call_function("approx_top_k_combine", F.col("sketch"), n_counters).alias(
            "sketch"
        ),
        F.sum("n_hostings").alias("n_hostings"),
    )
    top_facilities = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(math.ceil(2 / min_share))
    )
    return merged.select(
        F.inline(top_facilities).alias("facility", "approx_studies"), "n_hostings"
    ).filter(F.col("approx_studies") >= 0.75 * min_share * F.col("n_hostings"))
