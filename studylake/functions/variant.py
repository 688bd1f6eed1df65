"""Null-safe accessors for semi-structured JSON stored as Spark's VARIANT type."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from studylake.functions.text import ColumnOrName, lookup_value

# Maps each scalar VARIANT type produced by Spark's JSON parser to its JSON type.
_SCALAR_TYPES = {
    "STRING": "string",
    "BIGINT": "integer",
    "DECIMAL": "float",
    "DOUBLE": "float",
    "BOOLEAN": "boolean",
    "VOID": "null",
}


@dataclass(frozen=True)
class JsonValue:
    """A lazy JSON path into a VARIANT column. Indexing extends the path; data is only extracted on read.

    Missing fields and fields with a mismatched container type read as null.
    """

    column: ColumnOrName
    path: str = "$"

    def __getitem__(self, field_path: str) -> JsonValue:
        return JsonValue(self.column, f"{self.path}.{field_path}")

    def read(self, sql_type: str) -> Column:
        """Return the value cast to `sql_type`, or null if the cast fails."""
        return F.try_variant_get(self.column, self.path, sql_type)

    def boolean(self) -> Column:
        """Return the value if it is a JSON boolean, otherwise null. A plain cast would accept 1 and "yes"."""
        return F.when(self.has_type("boolean"), self.read("boolean"))

    def elements(self) -> Column:
        """Return a JSON array as an array of VARIANT, or null for other types."""
        return self.read("array<variant>")

    def members(self) -> Column:
        """Return a JSON object as a map of field name to VARIANT, or null for other types."""
        return self.read("map<string,variant>")

    def n_elements(self) -> Column:
        """Return the length of a JSON array without copying its elements, or null for other types."""
        return F.array_size(self.read("array<struct<>>"))

    def n_members(self) -> Column:
        """Return the number of distinct keys in a JSON object, or null for other types."""
        return F.array_size(F.map_keys(self.read("map<string,struct<>>")))

    def has_type(self, json_type: str) -> Column:
        """Return whether the value has the given JSON type (never null). Cheaper than comparing `json_type()`."""
        if json_type == "object":
            return self.read("struct<>").isNotNull()
        if json_type == "array":
            return self.n_elements().isNotNull()
        return self._scalar_type().eqNullSafe(json_type)

    def json_type(self) -> Column:
        """Return the type name (object, array, string, integer, float, boolean or null), or SQL null if missing."""
        return (
            F.when(self.has_type("object"), "object")
            .when(self.has_type("array"), "array")
            .otherwise(self._scalar_type())
        )

    def _scalar_type(self) -> Column:
        spark_type = F.substring_index(
            F.schema_of_variant(self.read("variant")), "(", 1
        )
        return lookup_value(spark_type, _SCALAR_TYPES)
