"""Silver: the current version of every study, cleaned and typed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studylake.functions.study import (
    PAYLOAD_DATE_FIELDS,
    cleaned,
    parse_update_date,
    version_sort_key,
    with_members,
)
from studylake.functions.text import is_invalid_date
from studylake.operators.joins import lookup_join
from studylake.operators.ranking import last_per_key, top_k_per_key

# Maps each child table kind to its (name column, detail column).
CHILD_COLUMNS = {
    "phase": ("phase", None),
    "condition": ("condition", None),
    "keyword": ("keyword", None),
    "collaborator": ("name", "class"),
    "intervention": ("name", "type"),
    "location": ("facility", "country"),
}
ARRAY_COLUMNS = [f"{kind}s" for kind in CHILD_COLUMNS]
# The study fields stored in Silver.
MEMBERS = (
    "brief_title",
    "overall_status",
    "study_type",
    "has_results",
    *PAYLOAD_DATE_FIELDS,
    "lead_sponsor_name",
    "lead_sponsor_class",
    *ARRAY_COLUMNS,
)


def get_latest_snapshot(bronze: DataFrame) -> DataFrame:
    """Return the latest row per study with its `n_rows`. A late-arriving older version does not replace it."""
    return last_per_key(
        bronze, ["nct_id"], version_sort_key(), F.count("*").alias("n_rows")
    )


def get_study_versions(bronze: DataFrame, nct_ids: DataFrame | list[str]) -> DataFrame:
    """Return every stored version of the given studies. A list of ids is pushed down to the scan."""
    if isinstance(nct_ids, DataFrame):
        return lookup_join(
            bronze, nct_ids.select("nct_id").distinct(), ["nct_id"], "left_semi"
        ).select(*bronze.columns)
    return bronze.filter(F.col("nct_id").isin(nct_ids))


def to_silver_studies(
    snapshot: DataFrame, fields: Sequence[str] = MEMBERS
) -> DataFrame:
    """Replace `source_payload` with its cleaned `fields`, and `source_updated_at` with `last_update_date`.

    Also adds `n_bad_dates` if `fields` includes all four dates. Studies with invalid content are not dropped.
    """
    return _clean_members(_extract_members(snapshot, fields), fields)


def get_current_studies(
    bronze: DataFrame, fields: Sequence[str] = MEMBERS
) -> DataFrame:
    """Return Silver as a view over Bronze, like `to_silver_studies` applied to `get_latest_snapshot`.

    Payloads are parsed map-side and are never shuffled. Each task emits one row per study, with only the
    requested `fields`.
    """
    newest_first = (parse_update_date().desc(), F.desc("record_id"))
    return _clean_members(
        top_k_per_key(
            _extract_members(bronze, fields), ["nct_id"], 1, *newest_first
        ).drop("rank"),
        fields,
    )


def _extract_members(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    return with_members(df, "source_payload", *fields).drop("source_payload")


def _clean_members(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    cleaned_columns = [
        *map(cleaned, fields),
        parse_update_date().alias("last_update_date"),
    ]
    if set(PAYLOAD_DATE_FIELDS) <= set(fields):
        date_columns = (*PAYLOAD_DATE_FIELDS, "source_updated_at")
        cleaned_columns.append(
            sum(is_invalid_date(name).cast("int") for name in date_columns).alias(
                "n_bad_dates"
            )
        )
    passthrough_columns = [
        name
        for name in df.columns
        if name not in ("nct_id", "source_updated_at", *fields)
    ]
    return df.select("nct_id", *cleaned_columns, *passthrough_columns)


def explode_child_table(
    silver: DataFrame, kind: str, keep_empty: bool = False
) -> DataFrame:
    """Explode each study's array of the given `kind` into one row per element, with a 1-based `ordinal`.

    With `keep_empty`, a study without elements yields one row with a null ordinal.
    """
    name_column, detail_column = CHILD_COLUMNS[kind]
    explode = F.posexplode_outer if keep_empty else F.posexplode
    values = (
        [f"element.{name_column}", f"element.{detail_column}"]
        if detail_column
        else [F.col("element").alias(name_column)]
    )
    elements = silver.select("nct_id", explode(f"{kind}s").alias("index", "element"))
    return elements.select("nct_id", (F.col("index") + 1).alias("ordinal"), *values)


def to_common_child_schema(child: DataFrame, kind: str) -> DataFrame:
    """Convert a child table to the schema shared by all six, so that they can be unioned."""
    name_column, detail_column = CHILD_COLUMNS[kind]
    detail_value = F.col(detail_column) if detail_column else F.lit(None).cast("string")
    return child.select(
        "nct_id",
        F.lit(kind).alias("kind"),
        "ordinal",
        F.col(name_column).alias("name"),
        detail_value.alias("detail"),
    )


def select_study_attributes(silver: DataFrame) -> DataFrame:
    """Return Silver as a flat table, with each array replaced by its size."""
    return silver.select(
        "nct_id",
        "brief_title",
        "overall_status",
        "study_type",
        "has_results",
        *PAYLOAD_DATE_FIELDS,
        "last_update_date",
        "n_bad_dates",
        "lead_sponsor_name",
        "lead_sponsor_class",
        *[F.array_size(name).alias(f"n_{name}") for name in ARRAY_COLUMNS],
        "ingestion_run_id",
    )
