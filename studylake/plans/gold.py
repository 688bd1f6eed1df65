"""Gold tables for the dashboard, all derived from the Silver study table."""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from studylake.functions import trials
from studylake.operators.joins import lookup_join
from studylake.plans.questions import with_modalities
from studylake.scratch import materialize

_KEY_COLLISION_BITS = 8


class StarSchema(NamedTuple):
    """The study fact table, the sponsor and country dimensions, and the study-country bridge table."""

    dim_sponsor: DataFrame
    dim_country: DataFrame
    fact_study: DataFrame
    bridge_study_country: DataFrame


def build_dimension(df: DataFrame, value_col: str, key_col: str) -> DataFrame:
    """Return the distinct non-null values of `value_col`, with a surrogate key `key_col` that is stable across builds.

    The key is a hash of the value. Its low bits hold a sequence number that resolves collisions in the high bits.
    """
    hash_prefix = F.shiftleft(
        F.shiftrightunsigned(F.xxhash64(value_col), _KEY_COLLISION_BITS + 1),
        _KEY_COLLISION_BITS,
    )
    collision_index = F.row_number().over(
        Window.partitionBy(hash_prefix).orderBy(value_col)
    )
    return (
        df.select(value_col)
        .dropna()
        .distinct()
        .select((hash_prefix + collision_index).alias(key_col), value_col)
    )


def star_schema(silver: DataFrame) -> StarSchema:
    """Build the four tables of the star schema."""
    studies = materialize(
        silver.select(
            "nct_id",
            "lead_sponsor_name",
            "overall_status",
            trials.phase_label(),
            F.year("start_date").alias("start_year"),
            trials.duration_days(),
            F.col("locations.country").alias("sites"),
        )
    )
    sites = studies.select("nct_id", F.explode("sites").alias("country")).dropna()
    sponsors = materialize(build_dimension(studies, "lead_sponsor_name", "sponsor_key"))
    countries = materialize(build_dimension(sites, "country", "country_key"))
    site_counts = sites.groupBy("nct_id", "country").agg(
        F.count("*").cast("int").alias("n_sites")
    )
    return StarSchema(
        dim_sponsor=sponsors,
        dim_country=countries,
        fact_study=lookup_join(studies, sponsors, ["lead_sponsor_name"], "left").drop(
            "lead_sponsor_name", "sites"
        ),
        bridge_study_country=lookup_join(
            site_counts, countries, ["country"], "left"
        ).drop("country"),
    )


def find_key_violations(star: StarSchema) -> DataFrame:
    """Find duplicate primary keys and orphaned foreign keys. Returns no rows for a valid star schema."""
    key_specs = [
        (star.dim_sponsor, "sponsor_key", 1),
        (star.dim_country, "country_key", 1),
        (star.fact_study, "nct_id", 1),
        (star.fact_study, "sponsor_key", 0),
        (star.bridge_study_country, "country_key", 0),
        (star.bridge_study_country, "nct_id", 0),
    ]
    key_dfs = [
        table.select(
            F.lit(key).alias("key"),
            F.col(key).cast("string").alias("value"),
            F.lit(is_primary).alias("defines"),
        )
        for table, key, is_primary in key_specs
    ]
    keys = reduce(DataFrame.union, key_dfs).dropna()
    primary_key_counts = keys.groupBy("key", "value").agg(
        F.sum("defines").alias("n_definitions")
    )
    return primary_key_counts.filter(F.col("n_definitions") != 1)


def denormalize_star_schema(star: StarSchema) -> DataFrame:
    """Join the star schema into one row per study and country. Studies with no country get a null country."""
    study_countries = lookup_join(
        star.bridge_study_country, star.dim_country, ["country_key"]
    )
    studies = lookup_join(star.fact_study, star.dim_sponsor, ["sponsor_key"], "left")
    return studies.join(study_countries, "nct_id", "left").select(
        "nct_id",
        "country",
        "country_key",
        F.coalesce("n_sites", F.lit(0)).alias("n_sites"),
        "lead_sponsor_name",
        "sponsor_key",
        "overall_status",
        "phase_label",
        "start_year",
        "duration_days",
    )


def dashboard_totals(silver: DataFrame) -> DataFrame:
    """Aggregate metrics for every combination of the status, phase and country filters without double counting.

    `level` is a bitmask of the rolled-up dimensions: 4 for status, 2 for phase and 1 for country. Each study is
    exploded into one row per country plus one for "any country", so study counts need no distinct aggregation.
    """
    countries = F.when(F.array_size("countries") > 0, F.col("countries")).otherwise(
        F.array(F.lit(None))
    )
    studies = silver.select(
        "overall_status",
        trials.phase_label(),
        trials.countries(),
        trials.is_lymphoma(),
        "lead_sponsor_name",
    )
    country_cols = ["any_country", "country"]
    per_sponsor = (
        studies.select(
            "*",
            F.posexplode(F.concat(F.array(F.lit(None)), countries)).alias(
                "index", "country"
            ),
        )
        .withColumn("any_country", (F.col("index") == 0).cast("int"))
        .groupBy("overall_status", "phase_label", *country_cols, "lead_sponsor_name")
        .agg(
            F.count("*").alias("n_studies"),
            F.count_if("is_lymphoma").alias("n_lymphoma"),
        )
    )
    grouping_sets = [
        [],
        ["overall_status"],
        ["phase_label"],
        ["overall_status", "phase_label"],
    ]
    level = (
        4 * F.grouping("overall_status")
        + 2 * F.grouping("phase_label")
        + F.col("any_country")
    )
    return (
        per_sponsor.groupingSets(
            [cols + country_cols for cols in grouping_sets],
            "overall_status",
            "phase_label",
            *country_cols
        )
        .agg(
            level.alias("level"),
            F.sum("n_studies").alias("n_studies"),
            F.sum("n_lymphoma").alias("n_lymphoma"),
            F.count_distinct("lead_sponsor_name").alias("n_sponsors"),
        )
        .select(
            "level",
            "overall_status",
            "phase_label",
            "country",
            "n_studies",
            "n_lymphoma",
            "n_sponsors",
        )
    )


def build_overview(silver: DataFrame, run_id: str) -> DataFrame:
    """Count studies per status and phase: total, lymphoma, imaging, and ingested by `run_id`."""
    return (
        with_modalities(silver)
        .groupBy("overall_status", trials.phase_label())
        .agg(
            F.count("*").alias("n_studies"),
            F.count_if(trials.is_lymphoma()).alias("n_lymphoma"),
            F.count_if(F.array_size("modalities") > 0).alias("n_imaging"),
            F.count_if(F.col("ingestion_run_id") == run_id).alias("n_from_run"),
        )
    )


def filter_imaging_studies(silver: DataFrame, term: str = "lymphoma") -> DataFrame:
    """Return studies about `term` that mention imaging, with their phase label and comma-separated `modalities`."""
    studies = with_modalities(silver.filter(trials.matches_subject_term(term))).filter(
        F.array_size("modalities") > 0
    )
    return studies.select(
        *silver.columns,
        trials.phase_label(),
        F.array_join("modalities", ",").alias("modalities")
    )
