"""Queries that produce the standard reports and build the Gold tables."""

from pyspark.sql import DataFrame, SparkSession

from studylake.jobs.gold import build_star_schema, publish_imaging_subset
from studylake.plans import diseases, gold, questions, search, standardize
from studylake.queries import inputs
from studylake.queries.sql import STORED_CTES, clean_lower_sql
from studylake.scratch import materialize, create_scratch_folder
from studylake.sources.published import publish


def recruiting_count(spark: SparkSession, data: str) -> DataFrame:
    """Count all studies, lymphoma studies and recruiting lymphoma studies."""
    silver = inputs.silver(spark, data, "overall_status", "conditions", "keywords")
    counts = questions.recruiting_count(silver, "lymphoma")
    return counts.withColumnRenamed("n_matching", "n_lymphoma")


RECRUITING_COUNT_SQL = f"""WITH {STORED_CTES}
SELECT count(*) AS n_studies, count(*) FILTER (is_lymphoma) AS n_lymphoma,
    count(*) FILTER (is_lymphoma AND overall_status = 'RECRUITING') AS n_recruiting
FROM silver"""


def phase_distribution(spark: SparkSession, data: str) -> DataFrame:
    """Compute the count and share of studies in each phase."""
    silver = inputs.silver(spark, data, "phases")
    return questions.compute_phase_distribution(silver)


PHASE_DISTRIBUTION_SQL = f"""WITH {STORED_CTES}
SELECT phase_label, count(*) AS n_studies, count(*) / (SELECT count(*) FROM silver) AS share FROM silver GROUP BY 1"""


def active_countries(spark: SparkSession, data: str) -> DataFrame:
    """Return the top ten countries by active study count."""
    silver = inputs.silver(spark, data, "overall_status", "locations")
    return questions.active_countries(silver, 10)


ACTIVE_COUNTRIES_SQL = f"""WITH {STORED_CTES}
SELECT country, count(*) AS n_studies, row_number() OVER (ORDER BY n_studies DESC, country)::INT AS rank
FROM (SELECT unnest(country_set) AS country FROM silver WHERE is_active) GROUP BY country QUALIFY rank <= 10"""


def top_sponsors(spark: SparkSession, data: str) -> DataFrame:
    """Return the top ten lead sponsors by study count."""
    silver = inputs.silver(spark, data, "lead_sponsor_name")
    return questions.get_top_sponsors(silver, 10)


TOP_SPONSORS_SQL = f"""WITH {STORED_CTES}
SELECT lead_sponsor_name AS sponsor, count(*) AS n_studies,
    row_number() OVER (ORDER BY n_studies DESC, sponsor)::INT AS rank
FROM silver WHERE sponsor IS NOT NULL GROUP BY sponsor QUALIFY rank <= 10"""


def intervention_types(spark: SparkSession, data: str) -> DataFrame:
    """Count studies and interventions by intervention type."""
    silver = inputs.silver(spark, data, "interventions")
    return questions.count_intervention_types(silver)


INTERVENTION_TYPES_SQL = f"""WITH {STORED_CTES}
SELECT intervention_type, count(DISTINCT nct_id) AS n_studies, count(*) AS n_interventions
FROM (SELECT nct_id, unnest(intervention_types) AS intervention_type FROM silver) GROUP BY 1"""


def stale_trials(spark: SparkSession, data: str) -> DataFrame:
    """Find studies that have not been updated for over a year, or whose update date is unknown."""
    silver = inputs.silver(spark, data, "overall_status", "lead_sponsor_name")
    return questions.find_stale_trials(silver, inputs.AS_OF, 365)


STALE_TRIALS_SQL = f"""WITH {STORED_CTES}
SELECT nct_id, if(update_date IS NULL, 'unknown', 'stale') AS reason, update_date AS last_update_date,
    (DATE '{inputs.AS_OF}' - update_date)::INT AS age_days, overall_status, lead_sponsor_name
FROM silver WHERE update_date IS NULL OR age_days > 365"""


def overdue_results(spark: SparkSession, data: str) -> DataFrame:
    """The ended interventional studies that have posted no results over a year after their primary completion."""
    date_fields = ("primary_completion_date", "completion_date")
    silver = inputs.silver(
        spark,
        data,
        "overall_status",
        "study_type",
        "has_results",
        "lead_sponsor_name",
        *date_fields,
    )
    return questions.find_overdue_results(silver, inputs.AS_OF, 365)


OVERDUE_RESULTS_SQL = f"""WITH {STORED_CTES}
SELECT nct_id, overall_status, lead_sponsor_name, coalesce(primary_completion_date, completion_date) + 365 AS due_date,
    (DATE '{inputs.AS_OF}' - due_date)::INT AS days_overdue
FROM silver
WHERE overall_status IN ('COMPLETED', 'TERMINATED') AND study_type = 'INTERVENTIONAL'
    AND has_results IS NOT true AND days_overdue > 0"""


def trial_trends(spark: SparkSession, data: str) -> DataFrame:
    """Count studies by start year and status."""
    silver = inputs.silver(spark, data, "overall_status", "start_date")
    return questions.compute_trial_trends(silver)


TRIAL_TRENDS_SQL = f"""WITH {STORED_CTES}
SELECT year(start_date)::INT AS start_year, overall_status, count(*) AS n_studies FROM silver GROUP BY ALL"""


def imaging_usage(spark: SparkSession, data: str) -> DataFrame:
    """Count the studies that mention each imaging modality."""
    silver = inputs.silver(spark, data, "brief_title", "keywords", "interventions")
    return questions.imaging_usage(silver)


IMAGING_USAGE_SQL = f"""WITH {STORED_CTES}
SELECT modality, count(nct_id) AS n_studies, count(nct_id) / (SELECT nullif(count(*), 0) FROM silver) AS share
FROM modalities LEFT JOIN mentions USING (modality) GROUP BY modality"""


def imaging_trends(spark: SparkSession, data: str) -> DataFrame:
    """Compute imaging modality usage by start year for lymphoma and non-lymphoma studies."""
    silver = inputs.silver(
        spark,
        data,
        "brief_title",
        "start_date",
        "conditions",
        "keywords",
        "interventions",
    )
    return questions.compute_imaging_trends(silver)


IMAGING_TRENDS_SQL = f"""WITH {STORED_CTES},
yearly AS (
    SELECT is_lymphoma, year(start_date)::INT AS start_year, modality, count(*) AS n_studies,
        count(mentions.nct_id) AS n_mentioning
    FROM (FROM silver, modalities) LEFT JOIN mentions USING (nct_id, modality)
    WHERE start_date IS NOT NULL GROUP BY ALL
)
SELECT *, n_mentioning / n_studies AS share, sum(n_mentioning) OVER recent / sum(n_studies) OVER recent AS share_3y
FROM yearly WINDOW recent AS (PARTITION BY is_lymphoma, modality ORDER BY start_year RANGE 2 PRECEDING)"""


def saved_search_counts(spark: SparkSession, data: str) -> DataFrame:
    """Count the current studies that match each saved condition search."""
    silver = inputs.silver(spark, data, "overall_status", "conditions", "keywords")
    return search.count_saved_search_matches(silver, inputs.read_searches(spark, data))


SAVED_SEARCH_COUNTS_SQL = f"""WITH {STORED_CTES}
SELECT term_id, term, count(DISTINCT nct_id) AS n_studies,
    count(DISTINCT nct_id) FILTER (overall_status = 'RECRUITING') AS n_recruiting
FROM search_terms
LEFT JOIN (SELECT nct_id, overall_status, unnest(terms) AS phrase FROM silver) ON contains(phrase, {clean_lower_sql("term")})
GROUP BY ALL"""


def dashboard_totals(spark: SparkSession, data: str) -> DataFrame:
    """Publish the dashboard metrics as a cube over status, phase and country."""
    silver = inputs.silver(
        spark,
        data,
        "overall_status",
        "lead_sponsor_name",
        "phases",
        "conditions",
        "keywords",
        "locations",
    )
    return publish(
        gold.dashboard_totals(silver), create_scratch_folder(spark, "dashboard_totals")
    )


DASHBOARD_TOTALS_SQL = f"""WITH {STORED_CTES}
SELECT grouping(overall_status, phase_label, country)::INT AS level, overall_status, phase_label, country,
    count(DISTINCT nct_id) AS n_studies, count(DISTINCT nct_id) FILTER (is_lymphoma) AS n_lymphoma,
    count(DISTINCT lead_sponsor_name) AS n_sponsors
FROM (SELECT *, unnest(if(len(country_set) > 0, country_set, [NULL])) AS country FROM silver)
GROUP BY CUBE (overall_status, phase_label, country) HAVING count(*) > 0"""


def gold_star_build(spark: SparkSession, data: str) -> DataFrame:
    """Publish the star schema and read it back denormalized to one row per study and country."""
    silver = inputs.silver(
        spark,
        data,
        "overall_status",
        "start_date",
        "completion_date",
        "lead_sponsor_name",
        "phases",
        "locations",
    )
    return gold.denormalize_star_schema(
        build_star_schema(silver, create_scratch_folder(spark, "star"))
    )


def disease_rollup(spark: SparkSession, data: str) -> DataFrame:
    """Publish study, recruitment, imaging and median duration metrics for each disease, including its subtypes."""
    studies = materialize(inputs.silver(spark, data, *diseases.ROLLUP_FIELDS))
    vocabulary = inputs.read_diseases(spark, data)
    condition_names = standardize.with_disease_ids(
        standardize.standardize_condition_names(studies), vocabulary
    )
    return publish(
        diseases.disease_rollup(studies, condition_names, vocabulary),
        create_scratch_folder(spark, "diseases"),
    )


def lymphoma_imaging_subset(spark: SparkSession, data: str) -> DataFrame:
    """Publish lymphoma imaging studies with their full payloads, and return them without the payload column."""
    folder = create_scratch_folder(spark, "imaging_subset")
    return publish_imaging_subset(inputs.bronze(spark, data), folder, "lymphoma").drop(
        "payload"
    )


LYMPHOMA_IMAGING_SUBSET_SQL = f"""WITH {STORED_CTES}
SELECT nct_id, record_id, brief_title, overall_status, phase_label,
    string_agg(modality, ',' ORDER BY modality) AS modalities
FROM silver JOIN mentions USING (nct_id) WHERE is_lymphoma GROUP BY ALL"""
