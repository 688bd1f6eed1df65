"""Extract studies from fetched API responses. None of these transformations requires a shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from studylake.functions.json_text import split_json_array
from studylake.functions.parsing import with_column_no_inline, with_parsed_struct
from studylake.functions.study import get_study_field, build_study_schema, with_members
from studylake.functions.text import ColumnOrName
from studylake.schema import RAW_JSON_PATHS

INPUT_ORDER = ["page_id", "position"]


def is_http_error() -> Column:
    """Return true for responses with an HTTP error status, regardless of the body."""
    return F.col("http_status") >= 400


def classify_pages(pages: DataFrame) -> DataFrame:
    """Add each page's `outcome`, `is_good` and `n_studies`.

    The outcome is `http_error` for status 400 or above, `malformed` unless the body is exactly one JSON object,
    `empty` if there are no studies, and `ok` otherwise. The last two are valid pages; the others have a null count.
    """
    # An empty struct schema lets the parser count studies without deserializing their fields.
    return _with_study_list(pages, StructType()).drop("_page")


def page_counts(pages: DataFrame) -> DataFrame:
    """Return the outcome and study count of each response."""
    return classify_pages(pages).select("page_id", "outcome", "n_studies")


def split_pages(pages: DataFrame) -> DataFrame:
    """Add the `classify_pages` columns and the raw JSON of each valid page's `studies` and response `envelope`."""
    with_parts = with_column_no_inline(
        pages, "_page", F.array(split_json_array(_body_unless_http_error(), "studies"))
    )
    part_columns = {"studies": F.col("_page.elements"), "envelope": F.col("_page.rest")}
    return (
        _with_outcome(with_parts, F.array_size("_page.elements"))
        .withColumns(part_columns)
        .drop("_page")
    )


def explode_studies(
    pages: DataFrame, carried: Sequence[ColumnOrName] = (), keep_empty: bool = False
) -> DataFrame:
    """Explode valid pages into one row per study: `page_id`, 1-based `position` and the raw `study` JSON.

    `carried` lists extra `classify_pages` columns to pass through. With `keep_empty`, a page without studies,
    valid or not, produces one row with a null position.
    """
    return _explode_study_lists(
        split_pages(pages).select("page_id", *carried, "studies"), keep_empty
    )


def extract_study_members(
    pages: DataFrame, *fields: str, carried: Sequence[ColumnOrName] = ()
) -> DataFrame:
    """Return one row per study in each valid page: `page_id`, `position`, `nct_id` and the raw values of `fields`.

    Unless a field is needed as raw JSON, fields are read directly from the page, so each body is parsed once
    without being split into per-study strings. `carried` lists page columns to pass through.
    """
    fields = tuple(dict.fromkeys(("nct_id", *fields)))
    if RAW_JSON_PATHS.keys() & fields:
        return with_members(explode_studies(pages, carried), "study", *fields).drop(
            "study"
        )
    study_arrays = _with_study_list(pages, build_study_schema(fields)).select(
        "page_id", *carried, "_page.studies"
    )
    return (
        _explode_study_lists(study_arrays)
        .select("*", *[get_study_field("study", field) for field in fields])
        .drop("study")
    )


def _explode_study_lists(
    study_arrays: DataFrame, keep_empty: bool = False
) -> DataFrame:
    explode = F.posexplode_outer if keep_empty else F.posexplode
    studies = study_arrays.select(
        "*", explode("studies").alias("position", "study")
    ).drop("studies")
    return studies.withColumn("position", F.col("position") + 1)


def _with_study_list(pages: DataFrame, study_schema: StructType) -> DataFrame:
    """Add the `classify_pages` columns and the parsed study array in `_page.studies`."""
    parsed = with_parsed_struct(
        pages,
        "_page",
        _body_unless_http_error(),
        StructType().add("studies", ArrayType(study_schema)),
    )
    n_studies = F.when(
        F.col("_page").isNotNull(), F.coalesce(F.array_size("_page.studies"), F.lit(0))
    )
    return _with_outcome(parsed, n_studies)


def _body_unless_http_error() -> Column:
    return F.when(~is_http_error(), F.col("body"))


def _with_outcome(pages: DataFrame, n_studies: Column) -> DataFrame:
    outcome = (
        F.when(is_http_error(), "http_error")
        .when(n_studies.isNull(), "malformed")
        .when(n_studies == 0, "empty")
        .otherwise("ok")
    )
    return pages.withColumns(
        {"n_studies": n_studies, "is_good": n_studies.isNotNull(), "outcome": outcome}
    )
