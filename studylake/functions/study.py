"""Extract study fields as columns, either raw or cleaned and typed.

Studies are stored as JSON text in pages, the feed and Bronze. Only the fields that a caller requests are
extracted. Field names and their JSON paths are defined in `studylake.schema`.
"""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from studylake.functions.json_text import extract_raw_values
from studylake.functions.parsing import (
    DOCUMENT,
    with_column_no_inline,
    with_parsed_struct,
)
from studylake.functions.text import ColumnOrName, clean, clean_code, read_date
from studylake.schema import (
    MEMBER_PATHS,
    RAW_JSON_PATHS,
    get_declared_type,
    build_nested_schema,
)

CleaningRule = Callable[[Column], Column]

PAYLOAD_DATE_FIELDS = (
    "status_verified_date",
    "start_date",
    "primary_completion_date",
    "completion_date",
)


def _make_array_rule(rule: CleaningRule) -> CleaningRule:
    return lambda values: F.coalesce(
        F.transform(values, lambda value: rule(value)), F.array()
    )


def _make_struct_rule(rules: Mapping[str, CleaningRule]) -> CleaningRule:
    return lambda value: F.struct(
        *[rule(value[name]).alias(name) for name, rule in rules.items()]
    )


_CLEANING_RULES: dict[str, CleaningRule] = {
    "brief_title": clean,
    "overall_status": clean_code,
    "study_type": clean_code,
    "lead_sponsor_name": clean,
    "lead_sponsor_class": clean_code,
    **dict.fromkeys((*PAYLOAD_DATE_FIELDS, "last_update_date"), read_date),
    "phases": _make_array_rule(clean_code),
    "conditions": _make_array_rule(clean),
    "keywords": _make_array_rule(clean),
    "collaborators": _make_array_rule(
        _make_struct_rule({"name": clean, "class": clean_code})
    ),
    "interventions": _make_array_rule(
        _make_struct_rule({"type": clean_code, "name": clean})
    ),
    "locations": _make_array_rule(
        _make_struct_rule({"facility": clean, "country": clean})
    ),
}


def build_study_schema(members: Iterable[str]) -> StructType:
    """Build a schema containing only the given study fields."""
    return build_nested_schema(
        {
            MEMBER_PATHS[member]: get_declared_type(MEMBER_PATHS[member])
            for member in members
        }
    )


def get_study_field(study_col: str, member: str) -> Column:
    """Return an uncleaned field from `study_col`, a struct parsed with a schema from `build_study_schema`.

    The result is null if the field is missing, JSON null or the wrong container type.
    """
    return F.col(f"{study_col}.{MEMBER_PATHS[member]}").alias(member)


def with_members(rows: DataFrame, text: str, *members: str) -> DataFrame:
    """Add the given fields from the study JSON column `text`, without cleaning them.

    Fields in `RAW_JSON_PATHS` are raw JSON of any type, except that `design` is null unless it is an object.
    """
    raw_paths = {
        member: RAW_JSON_PATHS[member] for member in members if member in RAW_JSON_PATHS
    }
    parsed_df = with_parsed_struct(
        rows,
        "_study",
        text,
        build_study_schema(member for member in members if member not in raw_paths),
    )
    if raw_paths:
        parsed_df = with_column_no_inline(
            parsed_df, "_whole", F.array(extract_raw_values(text, raw_paths))
        )
    columns = [
        (
            _get_raw_field(member)
            if member in raw_paths
            else get_study_field("_study", member)
        )
        for member in members
    ]
    return parsed_df.select(*rows.columns, *columns)


def _get_raw_field(member: str) -> Column:
    value = F.col(f"_whole.{member}")
    return (
        F.when(value.startswith("{"), value) if member == "design" else value
    ).alias(member)


def cleaned(member: str) -> Column:
    """Clean a `with_members` column for Silver. Arrays keep order, duplicates and null elements, and are never null."""
    rule = _CLEANING_RULES.get(member)
    return rule(F.col(member)).alias(member) if rule else F.col(member)


def with_cleaned_members(rows: DataFrame, text: str, *members: str) -> DataFrame:
    """Add the given fields from the study JSON column `text`, cleaned and typed."""
    return with_members(rows, text, *members).select(
        *rows.columns, *map(cleaned, members)
    )


def has_module(module: str) -> Column:
    """Return whether the study in `DOCUMENT` contains the module as a non-empty object."""
    return F.coalesce(DOCUMENT["protocolSection"][module].n_members() > 0, F.lit(False))


def has_study_id() -> Column:
    """Return whether `nct_id` is neither null nor empty. IDs are never trimmed, so a single space is a valid key."""
    return F.coalesce(F.col("nct_id") != "", F.lit(False))


def parse_update_date() -> Column:
    """Parse `source_updated_at` as a date."""
    return read_date("source_updated_at").alias("update_date")


def version_sort_key(
    sequence_col: str = "record_id", *payload_cols: ColumnOrName
) -> Column:
    """Build a sort key that orders study versions by update date (nulls first), then by a unique sequence column.

    `payload_cols` are appended to the struct so that its `max` also returns the latest version's values.
    """
    return F.struct(parse_update_date(), sequence_col, *payload_cols)
