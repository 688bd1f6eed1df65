"""Strict JSON parsing inside the JVM.

Spark's parsers stop after the first JSON value and ignore trailing content, which should make the input malformed.
To detect it, the input is wrapped in an array and followed by an end marker with a random name. The marker is the
second element only if the input was exactly one value.

The parser's limits on string length, number length and nesting depth are lifted. Valid JSON that still cannot be
parsed raises an error instead of being treated as malformed.
"""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DataType, StructField, StructType

from studylake.functions.text import ColumnOrName
from studylake.functions.variant import JsonValue

_END_MARKER = f"_end{uuid.uuid4().hex}"
_READER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_flaw",
    **dict.fromkeys(("maxStringLen", "maxNumLen", "maxNestingDepth"), str(2**31 - 1)),
}
_OPTIONS_SQL = (
    "map("
    + ", ".join(f"'{name}', '{value}'" for name, value in _READER_OPTIONS.items())
    + ")"
)
_REST_OF_STRING = r'((?:[^"\\]++|\\.)*+"?)'
# Field name length is the only parser limit that no option can raise.
_OVERLONG_FIELD_NAME = r'"[^"]{50000,}+"\s*+:'

DOCUMENT = JsonValue("_document", "$[0]")


def with_parsed_struct(
    df: DataFrame, output_col: str, json_col: ColumnOrName, schema: StructType
) -> DataFrame:
    """Parse `json_col` into `output_col` using `schema`; null unless the input is exactly one JSON object.

    Undeclared fields are skipped without being materialized, so narrow schemas are faster. `from_json` can drop
    the siblings of a field with a type mismatch. The few records it flags as corrupt are therefore reparsed level
    by level, which formats values identically and returns null for a container of the wrong type.
    """
    array_type = ArrayType(
        StructType([*schema, StructField(_END_MARKER, BooleanType())])
    )
    wrapped = _wrap_with_end_marker(json_col)
    # Prefix every string, including field names, with an underscore to distinguish it from a serialized container.
    prefixed = F.regexp_replace(wrapped, f'"{_REST_OF_STRING}', '"_$1')
    raw_values = _parse_untyped_field(prefixed, "__values", "array<string>")
    reparsed = F.call_function(
        "transform",
        raw_values,
        F.expr(f"level -> {_build_level_sql('level', array_type.elementType)}"),
    )

    def unwrap_single_value(values: Column) -> Column:
        return F.when(F.get(values, 1)[_END_MARKER], F.get(values, 0))

    parsed = F.array(
        F.from_json(
            wrapped,
            f"_values {array_type.simpleString()}, _flaw string",
            _READER_OPTIONS,
        )
    )
    repaired = F.transform(
        parsed, lambda x: F.when(x["_flaw"].isNull(), x["_values"]).otherwise(reparsed)
    )
    return with_column_no_inline(
        df, output_col, F.transform(repaired, unwrap_single_value)
    )


def with_parsed_document(df: DataFrame, json_col: ColumnOrName) -> DataFrame:
    """Parse all of `json_col`, including undeclared fields, for access through `DOCUMENT`.

    The document is null unless the input is exactly one JSON value. It must fit in a VARIANT, so pass a single
    study rather than a whole page.
    """
    document = F.col(DOCUMENT.column)
    is_single_value = F.try_variant_get(document, f"$[1].{_END_MARKER}", "boolean")
    parsed_df = with_column_no_inline(
        df,
        DOCUMENT.column,
        F.array(
            _parse_untyped_field(_wrap_with_end_marker(json_col), "_values", "variant")
        ),
    )
    return parsed_df.withColumn(DOCUMENT.column, F.when(is_single_value, document))


def with_column_no_inline(
    df: DataFrame, output_col: str, singleton_array: Column
) -> DataFrame:
    """Add an expensive column via `explode` so the optimizer cannot inline it into every downstream filter."""
    return df.withColumn(output_col, F.explode(singleton_array))


def _wrap_with_end_marker(json_col: ColumnOrName) -> Column:
    return F.concat(
        F.lit('{"_values":['), json_col, F.lit(f',{{"{_END_MARKER}":true}}]}}')
    )


def _parse_untyped_field(wrapped: Column, field: str, sql_type: str) -> Column:
    """Parse a field as a type that accepts any JSON, so a failure means invalid syntax or an exceeded limit."""
    is_json = F.from_json(wrapped, "_flaw string", _READER_OPTIONS)[
        "_flaw"
    ].isNull() | wrapped.rlike(_OVERLONG_FIELD_NAME)
    error = F.raise_error(
        F.concat(
            F.lit("This JSON is too large or too deep to read: "),
            F.left(wrapped, F.lit(200)),
        )
    )
    parsed = F.array(
        F.from_json(wrapped, f"{field} {sql_type}, _flaw string", _READER_OPTIONS)
    )
    return F.transform(
        parsed, lambda x: F.when(x["_flaw"].isNull(), x[field]).when(is_json, error)
    )[0]


def _build_level_sql(expr: str, data_type: DataType) -> str:
    """Build SQL that parses `expr`, whose strings are underscore-prefixed, as `data_type` one level at a time."""
    if isinstance(data_type, StructType):
        string_schema = (
            ", ".join(f"_{name} string" for name in data_type.names) or "struct<>"
        )
        fields_sql = ", ".join(
            f"{_build_level_sql(f'level._{field.name}', field.dataType)} AS `{field.name}`"
            for field in data_type
        )
        parse_sql = f"array(from_json({expr}, '{string_schema}', {_OPTIONS_SQL}))"
        return f"if(startswith({expr}, '{{'), transform({parse_sql}, level -> struct({fields_sql}))[0], NULL)"
    if isinstance(data_type, ArrayType):
        parse_sql = f"from_json({expr}, 'array<string>', {_OPTIONS_SQL})"
        element_sql = _build_level_sql("level", data_type.elementType)
        return f"if(startswith({expr}, '['), transform({parse_sql}, level -> {element_sql}), NULL)"
    if isinstance(data_type, BooleanType):
        return f"CASE {expr} WHEN 'true' THEN true WHEN 'false' THEN false END"
    return f"""if(startswith({expr}, '_'), substr({expr}, 2), regexp_replace({expr}, r'"_{_REST_OF_STRING}', '"$1'))"""
