"""Raw views of fetched studies: values are not cleaned, parsed or deduplicated.

Every function takes the output of `studylake.plans.pages.extract_study_members`, which must include the fields
in the corresponding `*_MEMBERS` constant.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studylake.functions.study import PAYLOAD_DATE_FIELDS
from studylake.functions.trials import matches_subject_term
from studylake.operators.ranking import top_k
from studylake.plans.pages import INPUT_ORDER
from studylake.schema import RAW_JSON_PATHS

_LEAD_SPONSOR = ("lead_sponsor_name", "lead_sponsor_class")
_COUNTED_LISTS = (
    "collaborators",
    "conditions",
    "keywords",
    "interventions",
    "locations",
)

SUMMARY_MEMBERS = ("brief_title", "overall_status")
STATUS_MEMBERS = (*SUMMARY_MEMBERS, *PAYLOAD_DATE_FIELDS, "last_update_date")
SPONSOR_MEMBERS = (*_LEAD_SPONSOR, "collaborators")
CONDITION_MEMBERS = ("conditions", "keywords")
DESIGN_MEMBERS = ("design",)
FIRST_ELEMENT_MEMBERS = ("interventions", "locations")
NESTED_VALUE_MEMBERS = (
    STATUS_MEMBERS
    + SPONSOR_MEMBERS
    + CONDITION_MEMBERS
    + DESIGN_MEMBERS
    + FIRST_ELEMENT_MEMBERS
)
NESTED_OBJECT_MEMBERS = (
    "brief_title",
    *[member for member in RAW_JSON_PATHS if member not in DESIGN_MEMBERS],
)
PROFILE_MEMBERS = (
    "overall_status",
    "start_date",
    "phases",
    "study_type",
    *_LEAD_SPONSOR,
    *_COUNTED_LISTS,
    "has_results",
)


def study_summary(studies: DataFrame) -> DataFrame:
    """Select the ID, title and status of each study."""
    return _select_with_keys(studies, *SUMMARY_MEMBERS)


def condition_search(studies: DataFrame, term: str) -> DataFrame:
    """Filter to studies with a condition or keyword that contains `term` (case-insensitive)."""
    return studies.filter(matches_subject_term(term))


def get_first_studies(studies: DataFrame, n: int = 5) -> DataFrame:
    """Return the first `n` rows in input order, with their `sample_rank`. Accepts any view from this module."""
    return top_k(studies, n, *INPUT_ORDER, rank="sample_rank").select(
        "sample_rank", *studies.columns
    )


def study_profile(studies: DataFrame) -> DataFrame:
    """Select the main attributes of each study and the sizes of its array fields."""
    size_columns = [
        F.coalesce(F.array_size(name), F.lit(0)).alias(f"n_{name}")
        for name in _COUNTED_LISTS
    ]
    design_columns = [_join_array("phases"), "study_type"]
    return _select_with_keys(
        studies,
        "overall_status",
        "start_date",
        *design_columns,
        *_LEAD_SPONSOR,
        *size_columns,
        "has_results",
    )


def select_status_dates(studies: DataFrame) -> DataFrame:
    """Select the title, status and five raw date strings of each study."""
    return _select_with_keys(studies, *STATUS_MEMBERS)


def select_sponsors(studies: DataFrame) -> DataFrame:
    """Select the lead sponsor and first collaborator of each study."""
    return _select_with_keys(studies, *_sponsor_columns())


def select_conditions(studies: DataFrame) -> DataFrame:
    """Select each study's conditions and keywords as pipe-delimited strings, in source order."""
    return _select_with_keys(studies, *_condition_columns())


def select_design(studies: DataFrame) -> DataFrame:
    """Select the full design module as JSON, including unknown fields, or `{}` if it is missing."""
    return _select_with_keys(studies, _design_column())


def select_first_intervention_and_location(studies: DataFrame) -> DataFrame:
    """Select the first intervention and first location of each study."""
    return _select_with_keys(studies, *_first_element_columns())


def nested_values(studies: DataFrame) -> DataFrame:
    """Select status dates, sponsors, conditions, design and first array elements in a single pass."""
    return _select_with_keys(
        studies,
        *STATUS_MEMBERS,
        *_sponsor_columns(),
        *_condition_columns(),
        _design_column(),
        *_first_element_columns(),
    )


def nested_objects(studies: DataFrame) -> DataFrame:
    """Select the date objects, lead sponsor and first element of each array as raw JSON, regardless of type."""
    return _select_with_keys(studies, *NESTED_OBJECT_MEMBERS)


def _select_with_keys(studies: DataFrame, *columns: Column | str) -> DataFrame:
    return studies.select(*INPUT_ORDER, "nct_id", *columns)


def _join_array(column_name: str) -> Column:
    return F.concat_ws("|", column_name).alias(column_name)


def _sponsor_columns() -> list[Column | str]:
    return [
        *_LEAD_SPONSOR,
        F.get("collaborators", 0)["name"].alias("first_collaborator"),
    ]


def _condition_columns() -> list[Column]:
    return [_join_array(column_name) for column_name in CONDITION_MEMBERS]


def _design_column() -> Column:
    return F.coalesce("design", F.lit("{}")).alias("design")


def _first_element_columns() -> list[Column]:
    intervention = F.get("interventions", 0)
    location = F.get("locations", 0)
    return [
        intervention["type"].alias("first_intervention_type"),
        intervention["name"].alias("first_intervention_name"),
        location["facility"].alias("first_facility"),
        location["country"].alias("first_country"),
    ]
