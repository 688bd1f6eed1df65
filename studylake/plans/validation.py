"""Schema validation for studies. The type checks are generated from `STUDY_SCHEMA`."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from studylake.functions.parsing import DOCUMENT, with_parsed_document
from studylake.functions.variant import JsonValue
from studylake.schema import STUDY_SCHEMA

ROOT_PATH = "$"


def with_type_violations(df: DataFrame, json_column: str) -> DataFrame:
    """Add `violations`: the distinct (path, found_type, expected_type) mismatches of the study in `json_column`.

    Missing fields, JSON nulls below the root and undeclared fields are allowed, and children of a mistyped value
    are not checked. A study that is not an object has one violation at the root, `unreadable` if it is not JSON.
    """
    root_type = F.coalesce(DOCUMENT.json_type(), F.lit("unreadable"))
    check_results = F.concat(*_build_nested_type_checks(DOCUMENT, STUDY_SCHEMA, ""))
    mismatches = F.array_distinct(
        F.filter(check_results, lambda result: result["found_type"] != "null")
    )
    violations = F.when(DOCUMENT.has_type("object"), mismatches).otherwise(
        F.array(_build_violation(ROOT_PATH, root_type, "object"))
    )
    return with_parsed_document(df, json_column).select(
        *df.columns, violations.alias("violations")
    )


def _build_violation(path: str, found_type: Column, expected_type: str) -> Column:
    return F.struct(
        F.lit(path).alias("path"),
        found_type.alias("found_type"),
        F.lit(expected_type).alias("expected_type"),
    )


def _build_type_checks(
    value: JsonValue, declared_type: DataType, path: str
) -> Iterator[Column]:
    """Yield array columns that check `value` and its descendants: a violation per type mismatch, otherwise null."""
    expected_type = (
        "object" if isinstance(declared_type, StructType) else declared_type.typeName()
    )
    yield F.array(
        F.when(
            ~value.has_type(expected_type),
            _build_violation(path, value.json_type(), expected_type),
        )
    )
    yield from _build_nested_type_checks(value, declared_type, path)


def _build_nested_type_checks(
    value: JsonValue, declared_type: DataType, path: str
) -> Iterator[Column]:
    if isinstance(declared_type, StructType):
        for field in declared_type:
            yield from _build_type_checks(
                value[field.name],
                field.dataType,
                f"{path}.{field.name}" if path else field.name,
            )
    elif isinstance(declared_type, ArrayType):

        def check_element(element: Column) -> Column:
            return F.concat(
                *_build_type_checks(
                    JsonValue(element), declared_type.elementType, f"{path}[]"
                )
            )

        yield F.coalesce(
            F.flatten(F.transform(value.elements(), check_element)), F.array()
        )
