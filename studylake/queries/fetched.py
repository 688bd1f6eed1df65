"""Queries over raw API responses, before they are loaded into Bronze."""

from pyspark.sql import DataFrame, SparkSession

from studylake.jobs.extract import archive_pages
from studylake.plans import inspection, pages, search, structure
from studylake.queries import inputs
from studylake.queries.sql import FETCHED_CTES, MODULES_CTE
from studylake.scratch import create_scratch_folder


def page_scan(spark: SparkSession, data: str) -> DataFrame:
    """Write all API responses to a landing folder and read them back unchanged."""
    return inputs.read_saved_pages(spark, data).drop("source_file")


PAGE_SCAN_SQL = (
    "SELECT page_id, fetched_at, query_cond, http_status, body FROM api_pages"
)


def page_counts(spark: SparkSession, data: str) -> DataFrame:
    """Classify each response as an HTTP error, malformed, empty or ok, and count its studies."""
    return pages.page_counts(inputs.pages(spark, data))


PAGE_COUNTS_SQL = f"WITH {FETCHED_CTES} SELECT page_id, outcome, n_studies FROM checked"


def study_explode(spark: SparkSession, data: str) -> DataFrame:
    """Explode valid pages into one row per study, with its JSON payload and input position."""
    return inputs.read_fetched_studies(spark, data)


def raw_archive(spark: SparkSession, data: str) -> DataFrame:
    """Archive the valid responses in full and read them back."""
    return archive_pages(
        inputs.pages(spark, data), create_scratch_folder(spark, "archive")
    )


def study_summary(spark: SparkSession, data: str) -> DataFrame:
    """Return the ID, title and status of each fetched study, including duplicates and studies with no ID."""
    studies = pages.extract_study_members(
        inputs.pages(spark, data), *inspection.SUMMARY_MEMBERS
    )
    return inspection.study_summary(studies)


STUDY_SUMMARY_SQL = f"""WITH {FETCHED_CTES}
SELECT page_id, position, nct_id, raw_brief_title AS brief_title, raw_overall_status AS overall_status FROM fetched"""


def extract_and_archive(spark: SparkSession, data: str) -> DataFrame:
    """Archive valid responses, report invalid ones, and list the archived studies."""
    studies = pages.extract_study_members(
        raw_archive(spark, data), *inspection.SUMMARY_MEMBERS
    )
    return inspection.study_summary(studies)


EXTRACT_AND_ARCHIVE_SQL = STUDY_SUMMARY_SQL


def condition_search(spark: SparkSession, data: str) -> DataFrame:
    """Return the fetched studies that mention lymphoma in a condition or keyword."""
    studies = pages.extract_study_members(
        inputs.pages(spark, data),
        *inspection.SUMMARY_MEMBERS,
        *inspection.CONDITION_MEMBERS,
    )
    return inspection.study_summary(inspection.condition_search(studies, "lymphoma"))


CONDITION_SEARCH_SQL = f"""{STUDY_SUMMARY_SQL}
WHERE len([t FOR t IN conditions || keywords IF contains(lower(t), 'lymphoma')]) > 0"""


def search_relevance(spark: SparkSession, data: str) -> DataFrame:
    """For each queried condition, count the returned studies that actually mention it."""
    return search.compute_search_relevance(inputs.pages(spark, data))


SEARCH_RELEVANCE_SQL = f"""WITH {FETCHED_CTES}
SELECT condition, count(*) AS n_studies,
    count(*) FILTER (len([t FOR t IN raw_conditions || raw_keywords IF contains(lower(t), condition)]) > 0)
        AS n_matching,
    n_matching / count(*) AS share
FROM fetched JOIN (SELECT page_id, condition FROM checked) USING (page_id) GROUP BY condition"""


def study_sample(spark: SparkSession, data: str) -> DataFrame:
    """Return the first five fetched studies in input order."""
    return inspection.get_first_studies(study_summary(spark, data), 5)


STUDY_SAMPLE_SQL = f"""SELECT row_number() OVER (ORDER BY page_id, position)::INT AS sample_rank, *
FROM ({STUDY_SUMMARY_SQL}) QUALIFY sample_rank <= 5"""


def study_profile(spark: SparkSession, data: str) -> DataFrame:
    """Return the main attributes and array sizes of each study in the landing files."""
    studies = pages.extract_study_members(
        inputs.read_saved_pages(spark, data), *inspection.PROFILE_MEMBERS
    )
    return inspection.study_profile(studies)


STUDY_PROFILE_SQL = f"""WITH {FETCHED_CTES}
SELECT page_id, position, nct_id, raw_overall_status AS overall_status, raw_start_date AS start_date,
    coalesce(array_to_string(raw_phases, '|'), '') AS phases, raw_study_type AS study_type,
    raw_lead_sponsor_name AS lead_sponsor_name, raw_lead_sponsor_class AS lead_sponsor_class,
    len(collaborator_names)::INT AS n_collaborators, len(conditions)::INT AS n_conditions,
    len(keywords)::INT AS n_keywords, len(intervention_names)::INT AS n_interventions,
    len(facilities)::INT AS n_locations, has_results
FROM fetched"""


def status_dates(spark: SparkSession, data: str) -> DataFrame:
    """Return the status and unparsed dates of each fetched study."""
    studies = pages.extract_study_members(
        inputs.pages(spark, data), *inspection.STATUS_MEMBERS
    )
    return inspection.select_status_dates(studies)


STATUS_DATES_SQL = f"""WITH {FETCHED_CTES}
SELECT page_id, position, nct_id, raw_brief_title AS brief_title, raw_overall_status AS overall_status,
    raw_status_verified_date AS status_verified_date, raw_start_date AS start_date,
    raw_primary_completion_date AS primary_completion_date, raw_completion_date AS completion_date,
    source_updated_at AS last_update_date
FROM fetched"""


def study_sponsors(spark: SparkSession, data: str) -> DataFrame:
    """Return the lead sponsor and first collaborator of each fetched study."""
    studies = pages.extract_study_members(
        inputs.pages(spark, data), *inspection.SPONSOR_MEMBERS
    )
    return inspection.select_sponsors(studies)


STUDY_SPONSORS_SQL = f"""WITH {FETCHED_CTES}
SELECT page_id, position, nct_id, raw_lead_sponsor_name AS lead_sponsor_name,
    raw_lead_sponsor_class AS lead_sponsor_class, raw_collaborator_names[1] AS first_collaborator
FROM fetched"""


def study_conditions(spark: SparkSession, data: str) -> DataFrame:
    """Return the conditions and keywords of each fetched study, in source order."""
    studies = pages.extract_study_members(
        inputs.pages(spark, data), *inspection.CONDITION_MEMBERS
    )
    return inspection.select_conditions(studies)


STUDY_CONDITIONS_SQL = f"""WITH {FETCHED_CTES}
SELECT page_id, position, nct_id, coalesce(array_to_string(raw_conditions, '|'), '') AS conditions,
    coalesce(array_to_string(raw_keywords, '|'), '') AS keywords
FROM fetched"""


def study_design(spark: SparkSession, data: str) -> DataFrame:
    """Return the full design module of each fetched study."""
    studies = pages.extract_study_members(
        inputs.pages(spark, data), *inspection.DESIGN_MEMBERS
    )
    return inspection.select_design(studies)


def first_intervention_location(spark: SparkSession, data: str) -> DataFrame:
    """Return the first intervention and first location of each fetched study."""
    studies = pages.extract_study_members(
        inputs.pages(spark, data), *inspection.FIRST_ELEMENT_MEMBERS
    )
    return inspection.select_first_intervention_and_location(studies)


FIRST_INTERVENTION_LOCATION_SQL = f"""WITH {FETCHED_CTES}
SELECT page_id, position, nct_id, raw_intervention_types[1] AS first_intervention_type,
    raw_intervention_names[1] AS first_intervention_name, raw_facilities[1] AS first_facility,
    raw_countries[1] AS first_country
FROM fetched"""


def nested_value_inspection(spark: SparkSession, data: str) -> DataFrame:
    """Extract each study's dates, sponsors, conditions, design and first array elements from the landing files."""
    studies = pages.extract_study_members(
        inputs.read_saved_pages(spark, data), *inspection.NESTED_VALUE_MEMBERS
    )
    return inspection.nested_values(studies)


def nested_object_inspection(spark: SparkSession, data: str) -> DataFrame:
    """Extract each study's date objects, lead sponsor and first array elements from the landing files, unmodified."""
    studies = pages.extract_study_members(
        inputs.read_saved_pages(spark, data), *inspection.NESTED_OBJECT_MEMBERS
    )
    return inspection.nested_objects(studies)


def study_structure_detail(spark: SparkSession, data: str) -> DataFrame:
    """Report field types, sizes or values, and missing modules for each study in the landing files."""
    return structure.describe_study_structure(
        pages.explode_studies(inputs.read_saved_pages(spark, data))
    )


def envelope_shape(spark: SparkSession, data: str) -> DataFrame:
    """Describe the types and sizes of the top-level fields in valid responses."""
    return structure.describe_envelope(inputs.pages(spark, data))


def study_shape(spark: SparkSession, data: str) -> DataFrame:
    """Describe the field types and sizes of the fetched studies and their protocol sections."""
    return structure.describe_study_fields(inputs.read_fetched_studies(spark, data))


def module_fields(spark: SparkSession, data: str) -> DataFrame:
    """Describe the field types and sizes of the seven protocol modules."""
    return structure.describe_module_fields(inputs.read_fetched_studies(spark, data))


def structure_inspection(spark: SparkSession, data: str) -> DataFrame:
    """Report the fields, types and sizes in the landing files, from the response envelope down to the modules."""
    return structure.build_structure_report(inputs.read_saved_pages(spark, data))


def module_presence(spark: SparkSession, data: str) -> DataFrame:
    """Count the fetched studies with and without each of the seven protocol modules."""
    return structure.module_presence(inputs.read_fetched_studies(spark, data))


MODULE_PRESENCE_SQL = f"""WITH {FETCHED_CTES}, {MODULES_CTE}
SELECT module, count(*) FILTER (len(json_keys(doc, '$.protocolSection.' || module)) > 0) AS n_present,
    count(page_id) - n_present AS n_lacking
FROM modules LEFT JOIN fetched ON true GROUP BY module"""
