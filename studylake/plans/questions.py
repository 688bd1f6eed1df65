"""Standard analytical queries on trials. Every function takes the Silver study table."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from studylake.functions import trials
from studylake.operators.ranking import top_k


def _n_studies() -> Column:
    return F.count("*").alias("n_studies")


def recruiting_count(silver: DataFrame, term: str = "lymphoma") -> DataFrame:
    """Return one row counting all studies, those matching `term` (`n_matching`) and the matches that are recruiting."""
    return silver.select(
        trials.matches_subject_term(term).alias("matches"), "overall_status"
    ).agg(
        _n_studies(),
        F.count_if("matches").alias("n_matching"),
        F.count_if(F.col("matches") & trials.has_status("RECRUITING")).alias(
            "n_recruiting"
        ),
    )


def compute_phase_distribution(silver: DataFrame) -> DataFrame:
    """Compute the number and share of studies per phase label."""
    counts = silver.groupBy(trials.phase_label()).agg(_n_studies())
    return counts.withColumn(
        "share", F.col("n_studies") / counts.agg(F.sum("n_studies")).scalar()
    )


def active_countries(silver: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` countries by active study count. A study with several sites in one country counts once."""
    study_countries = silver.filter(trials.is_active()).select(
        F.explode(trials.countries()).alias("country")
    )
    return top_k(
        study_countries.groupBy("country").agg(_n_studies()),
        k,
        F.desc("n_studies"),
        "country",
    )


def count_studies_per_sponsor(silver: DataFrame) -> DataFrame:
    """Count studies per lead `sponsor`, excluding null sponsors."""
    return (
        silver.groupBy(F.col("lead_sponsor_name").alias("sponsor"))
        .agg(_n_studies())
        .dropna()
    )


def get_top_sponsors(silver: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` lead sponsors by study count."""
    return top_k(count_studies_per_sponsor(silver), k, F.desc("n_studies"), "sponsor")


def count_intervention_types(silver: DataFrame) -> DataFrame:
    """Count studies and interventions per intervention type. Null types form their own group."""
    types = F.col("types")
    flagged_types = F.transform(
        types,
        lambda intervention_type, index: F.struct(
            intervention_type.alias("intervention_type"),
            (
                (index == 0) | ~intervention_type.eqNullSafe(F.get(types, index - 1))
            ).alias("is_first_of_study"),
        ),
    )
    return (
        silver.select(F.sort_array("interventions.type").alias("types"))
        .select(F.inline(flagged_types))
        .groupBy("intervention_type")
        .agg(
            F.count_if("is_first_of_study").alias("n_studies"),
            F.count("*").alias("n_interventions"),
        )
    )


def find_stale_trials(
    silver: DataFrame, as_of: date, max_age_days: int = 365
) -> DataFrame:
    """Find studies last updated more than `max_age_days` before `as_of` (stale) or with no update date (unknown)."""
    age_days = F.datediff(F.lit(as_of), "last_update_date")
    return silver.filter(F.coalesce(age_days > max_age_days, F.lit(True))).select(
        "nct_id",
        F.when(age_days.isNull(), "unknown").otherwise("stale").alias("reason"),
        "last_update_date",
        age_days.alias("age_days"),
        "overall_status",
        "lead_sponsor_name",
    )


def find_overdue_results(
    silver: DataFrame, as_of: date, deadline_days: int = 365
) -> DataFrame:
    """The ended interventional studies that have posted no results more than `days` after their primary completion.

    A study that states no primary completion date is judged by its completion date.
    """
    due_date = F.date_add(
        F.coalesce("primary_completion_date", "completion_date"), deadline_days
    )
    days_overdue = F.datediff(F.lit(as_of), due_date)
    must_report = trials.has_status(*trials.ENDED_STATUSES) & (
        F.col("study_type") == "INTERVENTIONAL"
    )
    return silver.filter(
        must_report & ~F.col("has_results").eqNullSafe(True) & (days_overdue > 0)
    ).select(
        "nct_id",
        "overall_status",
        "lead_sponsor_name",
        due_date.alias("due_date"),
        days_overdue.alias("days_overdue"),
    )


def compute_trial_trends(silver: DataFrame) -> DataFrame:
    """Count studies per start year and status. Null values form their own groups."""
    return silver.groupBy(
        F.year("start_date").alias("start_year"), "overall_status"
    ).agg(_n_studies())


def with_modalities(
    silver: DataFrame, patterns: Mapping[str, str] = trials.MODALITIES
) -> DataFrame:
    """Add the imaging `modalities` mentioned in a study's title, keywords or intervention names."""
    with_search_text = silver.select("*", trials.imaging_search_text())
    return with_search_text.select(
        *silver.columns, trials.extract_modalities("imaging_text", patterns)
    )


def _count_modality_mentions(
    silver: DataFrame, group_keys: list[str], patterns: Mapping[str, str]
) -> DataFrame:
    """Count each group's studies (`n_studies`) and those mentioning each modality (`n_mentioning`), including zeros."""
    mention_counts = [
        F.count_if(F.array_contains("modalities", name)).alias(name)
        for name in patterns
    ]
    totals = (
        with_modalities(silver, patterns)
        .groupBy(*group_keys)
        .agg(_n_studies(), *mention_counts)
    )
    return totals.unpivot(
        [*group_keys, "n_studies"], list(patterns), "modality", "n_mentioning"
    )


def imaging_usage(
    silver: DataFrame, patterns: Mapping[str, str] = trials.MODALITIES
) -> DataFrame:
    """Compute the number and share of studies mentioning each imaging modality. A mention does not confirm use."""
    return _count_modality_mentions(silver, [], patterns).select(
        "modality",
        F.col("n_mentioning").alias("n_studies"),
        F.try_divide("n_mentioning", "n_studies").alias("share"),
    )


def compute_imaging_trends(
    silver: DataFrame, patterns: Mapping[str, str] = trials.MODALITIES
) -> DataFrame:
    """Compute the share of lymphoma and other studies mentioning each modality, per start year and rolling 3 years."""
    studies = silver.select(
        "*", trials.is_lymphoma(), F.year("start_date").alias("start_year")
    )
    rolling_window = (
        Window.partitionBy("is_lymphoma", "modality")
        .orderBy("start_year")
        .rangeBetween(-2, 0)
    )
    return _count_modality_mentions(
        studies.dropna(subset="start_year"), ["is_lymphoma", "start_year"], patterns
    ).select(
        "is_lymphoma",
        "start_year",
        "modality",
        "n_studies",
        "n_mentioning",
        (F.col("n_mentioning") / F.col("n_studies")).alias("share"),
        (
            F.sum("n_mentioning").over(rolling_window)
            / F.sum("n_studies").over(rolling_window)
        ).alias("share_3y"),
    )
