"""Portfolio analytics by sponsor, condition, intervention and country. Every function takes the Silver study table."""

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from studylake.functions import trials
from studylake.operators.joins import lookup_join
from studylake.operators.quantiles import quantile
from studylake.operators.ranking import top_k_per_key
from studylake.scratch import materialize


def sponsor_portfolio(silver: DataFrame) -> DataFrame:
    """Summarize study statuses, posted results, country and condition counts and median duration per lead sponsor.

    Each study is exploded into one study-level fact plus one per country and condition. Pre-aggregating identical
    facts mitigates skew from large sponsors and yields the distinct counts and the median in the same pass.
    """

    def build_facts(kind: str, values: Column) -> Column:
        return F.transform(
            values,
            lambda value: F.struct(F.lit(kind).alias("kind"), value.alias("value")),
        )

    is_completed = trials.has_status("COMPLETED")
    flags = {
        "n_active": trials.is_active(),
        "n_completed": is_completed,
        "n_stopped": trials.has_status(*trials.STOPPED_STATUSES),
        "n_with_results": is_completed & F.col("has_results"),
    }
    all_facts = F.concat(
        build_facts("study", F.array(trials.duration_days().cast("string"))),
        build_facts("country", trials.countries()),
        build_facts("condition", trials.distinct_conditions()),
    )
    fact_counts = (
        silver.withColumns({"sponsor": F.col("lead_sponsor_name"), **flags})
        .dropna(subset="sponsor")
        .select("sponsor", *flags, F.inline(all_facts))
        .groupBy("sponsor", "kind", "value")
        .agg(
            F.count("*").alias("frequency"),
            *[F.count_if(name).alias(name) for name in flags],
        )
    )

    def get_study_metric(name: str) -> Column:
        return F.when(F.col("kind") == "study", F.col(name))

    return fact_counts.groupBy("sponsor").agg(
        F.sum(get_study_metric("frequency")).alias("n_studies"),
        *[
            F.sum(get_study_metric(name)).alias(name)
            for name in ("n_active", "n_completed", "n_stopped")
        ],
        F.count_if(F.col("kind") == "country").alias("n_countries"),
        F.count_if(F.col("kind") == "condition").alias("n_conditions"),
        F.try_divide(
            F.sum(get_study_metric("n_with_results")),
            F.sum(get_study_metric("n_completed")),
        ).alias("results_share"),
        quantile(get_study_metric("value").cast("int"), 0.5).alias("median_days"),
    )


def get_top_interventions_by_condition(silver: DataFrame, k: int = 5) -> DataFrame:
    """Return the `k` most studied interventions per condition, with their share of that condition's studies."""
    # Also count every study under a null intervention. That row holds the condition's total and ranks first.
    counts = (
        silver.select(trials.distinct_conditions(), trials.distinct_interventions())
        .withColumn("condition", F.explode("conditions"))
        .withColumn(
            "intervention",
            F.explode(F.array_append("interventions", F.lit(None).cast("string"))),
        )
        .groupBy("condition", "intervention")
        .agg(F.count("*").alias("n_studies"))
    )
    return (
        top_k_per_key(counts, ["condition"], k + 1, F.desc("n_studies"), "intervention")
        .withColumn(
            "share",
            F.col("n_studies")
            / F.max("n_studies").over(Window.partitionBy("condition")),
        )
        .filter(F.col("rank") > 1)
        .select(
            "condition",
            "intervention",
            "n_studies",
            "share",
            (F.col("rank") - 1).alias("rank"),
        )
    )


def compute_country_overlap(silver: DataFrame) -> DataFrame:
    """Compute shared and per-country study counts and Jaccard similarity for country pairs that co-host a study.

    Studies are pre-aggregated by country set, so pairs are generated only once per distinct set.
    """
    country_sets = materialize(
        silver.groupBy(trials.countries()).agg(F.count("*").alias("n"))
    )
    exploded = country_sets.select(
        "*", F.posexplode("countries").alias("index", "country_a")
    )
    remaining_countries = F.slice(
        "countries", F.col("index") + 2, F.array_size("countries")
    )
    grouped_pairs = exploded.withColumn(
        "country_b", F.explode(remaining_countries)
    ).groupBy("country_a", "country_b")
    pairs = grouped_pairs.agg(F.sum("n").alias("n_shared"))
    totals = exploded.groupBy("country_a").agg(F.sum("n").alias("n"))
    for side in ("a", "b"):
        side_totals = totals.selectExpr(
            f"country_a AS country_{side}", f"n AS n_{side}"
        )
        pairs = lookup_join(pairs, side_totals, [f"country_{side}"])
    jaccard = F.col("n_shared") / (F.col("n_a") + F.col("n_b") - F.col("n_shared"))
    return pairs.select(
        "country_a", "country_b", "n_shared", "n_a", "n_b", jaccard.alias("overlap")
    )


def intervention_combinations(
    silver: DataFrame, min_studies: int = 3, support_denominator: int = 500
) -> DataFrame:
    """Mine frequent itemsets of two or more interventions.

    An itemset must occur in at least `min_studies` studies and have a support of at least 1 / `support_denominator`.
    """
    baskets = materialize(silver.select(trials.distinct_interventions())).filter(
        F.array_size("interventions") > 0
    )
    n_baskets = baskets.count()
    min_count = max(min_studies, math.ceil(n_baskets / support_denominator))
    # FP-growth uses ceil(support * rows); subtract 0.5 so that floating-point error cannot raise the threshold.
    min_support = min(1.0, (min_count - 0.5) / max(n_baskets, 1))
    itemsets = (
        FPGrowth(itemsCol="interventions", minSupport=min_support)
        .fit(baskets)
        .freqItemsets
    )
    return itemsets.filter(
        (F.array_size("items") >= 2) & (F.col("freq") >= min_count)
    ).select(
        F.array_join(F.sort_array("items"), " + ").alias("combination"),
        F.array_size("items").alias("n_names"),
        F.col("freq").alias("n_studies"),
        F.try_divide("freq", F.lit(n_baskets)).alias("support"),
    )
