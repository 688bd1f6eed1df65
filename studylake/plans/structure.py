"""Profiling of the observed JSON fields, types and sizes, independent of the declared schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studylake.functions.json_tree import count_typed_paths
from studylake.functions.parsing import DOCUMENT, with_parsed_document
from studylake.functions.study import has_module, with_members
from studylake.functions.variant import JsonValue
from studylake.plans.pages import INPUT_ORDER, split_pages
from studylake.schema import MODULES


def _study_levels(study: JsonValue) -> dict[str, JsonValue]:
    return {"study": study, "protocolSection": study["protocolSection"]}


def _module_levels(study: JsonValue, modules: Sequence[str]) -> dict[str, JsonValue]:
    return {module: study["protocolSection"][module] for module in modules}


def _explode_members(
    df: DataFrame,
    id_columns: Sequence[str],
    parents: dict[str, JsonValue],
    needed: Sequence[str] = (),
) -> DataFrame:
    """Return one row per direct field of each parent, with its VARIANT `value`.

    A parent listed in `needed` gets a placeholder row if it has no fields.
    """
    parent_structs = [
        F.struct(F.lit(name).alias("parent"), node.members().alias("members"))
        for name, node in parents.items()
    ]
    value = JsonValue("value")
    return (
        df.select(*id_columns, F.inline(F.array(*parent_structs)))
        .select(
            *id_columns, "parent", F.explode_outer("members").alias("field", "value")
        )
        .filter(F.col("field").isNotNull() | F.col("parent").isin(*needed))
        .withColumn("json_type", F.coalesce(value.json_type(), F.lit("unavailable")))
        .withColumn("size", F.coalesce(value.n_members(), value.n_elements()))
    )


def _describe_members(
    df: DataFrame,
    id_columns: Sequence[str],
    parents: dict[str, JsonValue],
    detail: bool,
) -> DataFrame:
    """Describe each parent's direct fields: one row each with `detail`, otherwise aggregated by name and type."""
    json_type = F.col("json_type")
    scalar = F.when(
        ~json_type.isin("object", "array"), JsonValue("value").read("string")
    )
    fields = _explode_members(df, id_columns, parents).withColumn("value", scalar)
    if detail:
        return fields
    return fields.groupBy("parent", "field", "json_type").agg(
        F.count("*").alias("n_records"),
        F.min("size").alias("min_size"),
        F.max("size").alias("max_size"),
        F.min(F.when(json_type == "string", F.col("value"))).alias("min_value"),
    )


def describe_envelope(pages: DataFrame, detail: bool = False) -> DataFrame:
    """Describe the top-level fields of the valid responses."""
    return _describe_members(
        with_parsed_document(split_pages(pages), "envelope"),
        ["page_id"],
        {"page": DOCUMENT},
        detail,
    )


def describe_study_fields(studies: DataFrame, detail: bool = False) -> DataFrame:
    """Describe the direct fields of the studies and of their protocol sections."""
    return _describe_members(
        with_parsed_document(studies, "study"),
        INPUT_ORDER,
        _study_levels(DOCUMENT),
        detail,
    )


def describe_module_fields(
    studies: DataFrame, modules: Sequence[str] = MODULES, detail: bool = False
) -> DataFrame:
    """Describe the direct fields of the given modules."""
    return _describe_members(
        with_parsed_document(studies, "study"),
        INPUT_ORDER,
        _module_levels(DOCUMENT, modules),
        detail,
    )


def build_structure_report(pages: DataFrame) -> DataFrame:
    """Combine `describe_envelope`, `describe_study_fields` and `describe_module_fields` in one pass over `pages`."""
    json_texts = split_pages(pages).select(
        F.posexplode(F.concat(F.array("envelope"), "studies")).alias("position", "text")
    )
    is_page = F.col("position") == 0
    document = F.col(DOCUMENT.column)
    document_columns = [
        F.when(is_page, document).alias("page"),
        F.when(~is_page, document).alias("study"),
    ]
    page = JsonValue("page", DOCUMENT.path)
    study = JsonValue("study", DOCUMENT.path)
    parents = {"page": page, **_study_levels(study), **_module_levels(study, MODULES)}
    return _describe_members(
        with_parsed_document(json_texts, "text").select(*document_columns),
        [],
        parents,
        detail=False,
    )


def describe_study_structure(
    studies: DataFrame, nct_id: str | None = None
) -> DataFrame:
    """List each study's fields from the root down to its module fields, optionally filtered by `nct_id`.

    Objects and arrays have a `size`, floats a `float_value` and other non-null scalars a `value`. A module that is
    missing, empty or not an object gets one row of type `unavailable`.
    """
    with_ids = with_members(studies, "study", "nct_id")
    filtered = (
        with_ids if nct_id is None else with_ids.filter(F.col("nct_id") == nct_id)
    )
    id_columns = [*INPUT_ORDER, "nct_id"]
    parents = _study_levels(DOCUMENT) | _module_levels(DOCUMENT, MODULES)
    fields = _explode_members(
        with_parsed_document(filtered, "study"), id_columns, parents, needed=MODULES
    )
    json_type = F.col("json_type")
    value = JsonValue(fields["value"])
    return fields.select(
        *[*id_columns, "parent", "field", "json_type", "size"],
        F.when(
            json_type.isin("string", "integer", "boolean"), value.read("string")
        ).alias("value"),
        F.when(json_type == "float", value.read("double")).alias("float_value"),
    )


def module_presence(studies: DataFrame, modules: Sequence[str] = MODULES) -> DataFrame:
    """Count, per module, the studies that have it as a non-empty object and those that do not."""
    presence_counts = [
        F.count_if(has_module(module)).alias(module) for module in modules
    ]
    return (
        with_parsed_document(studies, "study")
        .agg(F.count("*").alias("n_studies"), *presence_counts)
        .unpivot("n_studies", list(modules), "module", "n_present")
        .select(
            "module",
            "n_present",
            (F.col("n_studies") - F.col("n_present")).alias("n_lacking"),
        )
    )


def detect_schema_drift(bronze: DataFrame) -> DataFrame:
    """List every JSON path and type in the stored payloads, at any depth, with the runs in which it appears."""
    return (
        count_typed_paths(bronze, "ingestion_run_id", "source_payload")
        .groupBy("path", "json_type")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count("*").alias("n_runs"),
            F.min("ingestion_run_id").alias("first_run"),
            F.max("ingestion_run_id").alias("last_run"),
        )
    )
