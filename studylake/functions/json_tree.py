"""Arrow-batched helpers to compare, diff and profile arbitrarily nested JSON.

These run in Python because Spark expressions cannot recurse and VARIANT text distinguishes `1e2` from `100`.
"""

import json
import sys
from collections import Counter
from collections.abc import Callable, Iterator
from decimal import Decimal
from functools import cache
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_UNREADABLE = ...
_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    int: "integer",
    float: "float",
    bool: "boolean",
}


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _normalize_number(spelling: str) -> int | list:
    """Canonicalize a numeric literal as an integer, or as a list tagged with a sentinel that JSON cannot contain."""
    sign, digits, exponent = (number := Decimal(spelling)).as_tuple()
    significand = "".join(map(str, digits)).rstrip("0")
    exponent += len(digits) - len(significand)
    if not significand or 0 <= exponent < 4000 - len(significand):
        return int(number)
    return [float("inf"), sign, significand, exponent]


def _make_parser(parse_float: Callable[[str], Any]) -> Callable[[str | None], Any]:
    decode = json.JSONDecoder(
        parse_float=parse_float, parse_constant=_reject_constant
    ).decode

    def parse(text: str | None) -> Any:
        try:
            return decode(text or "")
        except (ValueError, ArithmeticError, RecursionError):
            return _UNREADABLE

    return parse


def _to_canonical_json(value: Any) -> str:
    return json.dumps(value, sort_keys=True, check_circular=False)


def _encode_utf8(text: str) -> bytes:
    return text.encode("utf-8", "replace")


def _compare(ones: pa.Array, others: pa.Array) -> pa.Array:
    parse = _make_parser(_normalize_number)

    @cache
    def canonicalize(text: str) -> str:
        value = parse(text)
        return f"!{text}" if value is _UNREADABLE else _to_canonical_json(value)

    pairs = zip(ones.to_pylist(), others.to_pylist())
    return pa.array(
        [
            left is not None and canonicalize(left) == canonicalize(right)
            for left, right in pairs
        ],
        pa.bool_(),
    )


def json_equals(
    left_col: str, right_col: str, prefilter: Column | None = None
) -> Column:
    """Return whether two strings are identical or equal as JSON; false if either is null or `prefilter` is not true.

    Only pairs that the JVM-side checks cannot resolve are sent to Python.
    """
    left, right = F.col(left_col), F.col(right_col)
    prefilter = F.lit(True) if prefilter is None else prefilter
    needs_parsing = prefilter & (left != right)
    is_equivalent = F.arrow_udf(_compare, "boolean")(
        F.when(needs_parsing, left), F.when(needs_parsing, right)
    )
    return (prefilter & (left == right)).eqNullSafe(True) | is_equivalent


def _is_equal(old: Any, new: Any) -> bool:
    """Compare parsed values. Non-strings are also compared as canonical JSON, because `True == 1` in Python."""
    return old == new and (
        isinstance(old, str) or _to_canonical_json(old) == _to_canonical_json(new)
    )


def _iter_differences(old: dict, new: dict, prefix: str) -> Iterator[tuple[bytes, str]]:
    for name in old.keys() | new.keys():
        if name not in old or name not in new:
            yield _encode_utf8(prefix + name), "added" if name in new else "removed"
        elif isinstance(old[name], dict) and isinstance(new[name], dict):
            yield from _iter_differences(old[name], new[name], f"{prefix}{name}.")
        elif not _is_equal(old[name], new[name]):
            yield _encode_utf8(prefix + name), "changed"


def _diff_batch(earlier: pa.Array, later: pa.Array) -> pa.Array:
    parse = _make_parser(_normalize_number)

    def parse_object(text: str | None) -> dict:
        return value if isinstance(value := parse(text), dict) else {}

    pairs = zip(earlier.to_pylist(), later.to_pylist())
    changes = [
        sorted(set(_iter_differences(parse_object(old), parse_object(new), "")))
        for old, new in pairs
    ]
    return pa.array(
        changes, pa.list_(pa.struct([("path", pa.string()), ("change", pa.string())]))
    )


def diff_json_fields(earlier: str, later: str) -> Column:
    """Return the fields added, removed or changed between two JSON objects, treating other input as `{}`."""
    return F.arrow_udf(_diff_batch, "array<struct<path: string, change: string>>")(
        earlier, later
    )


def _collect_typed_paths(root: dict) -> set[tuple[str, type]]:
    typed_paths = set()
    stack = list(root.items())
    while stack:
        path, value = stack.pop()
        value_type = type(value)
        if value_type is dict:
            stack += [(f"{path}.{name}", child) for name, child in value.items()]
        elif value_type is list:
            stack += [(f"{path}[]", element) for element in value]
        elif value_type is int and not -(2**63) <= value < 2**63:
            value_type = float
        typed_paths.add((path, value_type))
    return typed_paths


def count_typed_paths(rows: DataFrame, group_col: str, json_col: str) -> DataFrame:
    """Count the rows containing each path and JSON type as `n_rows`, grouped by the string column `group_col`.

    Counts are pre-aggregated per Arrow batch to avoid exploding individual values into rows.
    """
    output_cols = [group_col, "path", "json_type", "n_rows"]

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parse = _make_parser(float)
        schema = pa.schema(
            zip(output_cols, [pa.string(), pa.string(), pa.string(), pa.int64()])
        )
        for batch in batches:
            counts: dict[str, Counter] = {}
            for key, document in zip(
                batch[0].to_pylist(), map(parse, batch[1].to_pylist())
            ):
                if isinstance(document, dict):
                    counts.setdefault(key, Counter()).update(
                        _collect_typed_paths(document)
                    )
            records = [
                (key, _encode_utf8(path), _TYPE_NAMES.get(value_type, "null"), count)
                for key, path_counts in counts.items()
                for (path, value_type), count in path_counts.items()
            ]
            if records:
                yield pa.record_batch(list(map(list, zip(*records))), schema=schema)

    partial_counts_df = rows.select(group_col, json_col).mapInArrow(
        count_batches,
        f"{group_col} string, path string, json_type string, n_rows bigint",
    )
    return partial_counts_df.groupBy(group_col, "path", "json_type").agg(
        F.sum("n_rows").alias("n_rows")
    )
