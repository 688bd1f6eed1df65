"""Study metrics for each disease in a vocabulary, rolled up to include its subtypes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studylake.functions import trials
from studylake.operators.graph import transitive_closure
from studylake.operators.joins import lookup_join
from studylake.operators.quantiles import quantile

ROLLUP_FIELDS = (
    *("brief_title", "overall_status", "start_date", "completion_date"),
    *("conditions", "keywords", "interventions"),
)


def disease_rollup(
    silver: DataFrame, condition_mapping: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Compute total, direct, recruiting and imaging study counts and median duration for each disease with studies.

    `condition_mapping` maps each normalized `condition` to a `disease_id`. A study counts once under each disease it
    names directly and under each ancestor. An unknown parent ends the traversal, and cycles cause no double counting.
    """
    parent_edges = vocabulary.selectExpr(
        "disease_id AS source", "parent_id AS target"
    ).dropna()
    self_edges = vocabulary.selectExpr("disease_id AS source", "disease_id AS target")
    ancestors = condition_mapping.selectExpr("condition", "disease_id AS source").join(
        transitive_closure(self_edges.union(parent_edges)), "source"
    )
    ancestors = ancestors.selectExpr(
        "condition", "target AS disease_id", "source = target AS is_direct"
    )

    derived_cols = {
        "is_recruiting": trials.has_status("RECRUITING"),
        "is_imaging": F.size(trials.extract_modalities("imaging_text")) > 0,
        "days": trials.duration_days(),
    }
    studies = silver.select("*", trials.imaging_search_text()).withColumns(derived_cols)
    conditions = studies.select(
        "nct_id",
        *derived_cols,
        F.explode(trials.distinct_conditions()).alias("condition"),
    )
    per_study_disease = lookup_join(conditions, ancestors, ["condition"]).groupBy(
        "nct_id", "disease_id", *derived_cols
    )
    flag_names = ("direct", "recruiting", "imaging")
    metrics = (
        per_study_disease.agg(F.max("is_direct").alias("is_direct"))
        .groupBy("disease_id", "days")
        .agg(
            F.count("*").alias("frequency"),
            *[F.count_if(f"is_{name}").alias(name) for name in flag_names],
        )
        .groupBy("disease_id")
        .agg(
            F.sum("frequency").alias("n_studies"),
            *[F.sum(name).alias(f"n_{name}") for name in flag_names],
            quantile("days", 0.5).alias("median_days"),
        )
    )
    return vocabulary.selectExpr("disease_id", "name AS standard_name").join(
        metrics, "disease_id"
    )
