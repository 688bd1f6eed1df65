"""Extract and set values in JSON text without reserializing them.

Spark's parsers only return parsed values, which rounds long numbers and changes how strings are escaped. Values
that must match the source exactly are therefore sliced by offset, in Arrow batches. There is no size limit, but
JSON that is nested too deeply for Python raises an error.
"""

import json
import re
import sys
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from studylake.functions.text import ColumnOrName

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A JSON path, as a sequence of field names and zero-based array indexes.
Path = Sequence[str | int]

_WHITESPACE = re.compile(r"[ \t\r\n]*")
_CLOSING_BRACKETS = {"{": "}", "[": "]"}


class _Place(NamedTuple):
    """The span of a JSON value in the source text, plus the spans of its children if it was expanded."""

    start: int
    end: int
    parts: dict

    def find(self, path: Path) -> "_Place | None":
        span = self.parts.get(path[0]) if path else self
        return span.find(path[1:]) if span and path else span


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _make_locator(paths: Iterable[Path]) -> Callable[[str | None], _Place | None]:
    """Build a span parser that expands containers along `paths` and returns None unless given one JSON object."""
    decode = json.JSONDecoder(
        parse_int=len, parse_float=len, parse_constant=_reject_constant
    ).raw_decode
    paths_to_expand = {
        tuple(path[:length]) for path in paths for length in range(len(path) + 1)
    }

    def consume(text: str, pos: int, token: str = "") -> int:
        pos = _WHITESPACE.match(text, pos).end()
        if not text.startswith(token, pos):
            raise ValueError(f"Expected {token}")
        return _WHITESPACE.match(text, pos + len(token)).end()

    def parse_span(text: str, start: int, path: tuple) -> _Place:
        closing = _CLOSING_BRACKETS.get(text[start : start + 1])
        if not closing or path not in paths_to_expand:
            return _Place(start, decode(text, start)[1], {})
        children, pos = {}, consume(text, start + 1)
        while not text.startswith(closing, pos):
            key = len(children)
            pos = consume(text, pos, "," if children else "")
            if closing == "}":
                consume(text, pos, '"')
                key, pos = decode(text, pos)
                pos = consume(text, pos, ":")
            children[key] = parse_span(text, pos, (*path, key))
            pos = consume(text, children[key].end)
        return _Place(start, pos + 1, children)

    def locate(text: str | None) -> _Place | None:
        try:
            root = parse_span(text or "", consume(text or "", 0), ())
        except ValueError:
            return None
        return (
            root
            if text[root.start] == "{" and consume(text, root.end) == len(text)
            else None
        )

    return locate


def split_json_array(json_col: ColumnOrName, field: str) -> Column:
    """Split a JSON object into the raw `elements` of the array `field` and the `rest`, with each element set to 0.

    Returns null unless the input is exactly one JSON object. A missing or non-array field yields no elements.
    """

    def split_batch(texts: pa.Array) -> pa.Array:
        locate = _make_locator([[field]])

        def split(text: str | None) -> dict | None:
            if not (root := locate(text)):
                return None
            array_span = root.find([field])
            if not array_span or text[array_span.start] != "[":
                return {"elements": [], "rest": text}
            elements = [
                text[span.start : span.end] for span in array_span.parts.values()
            ]
            rest = f"{text[: array_span.start]}{[0] * len(elements)}{text[array_span.end :]}"
            return {"elements": elements, "rest": rest}

        output_fields = {"elements": pa.list_(pa.string()), "rest": pa.string()}
        return pa.array(
            [split(scalar.as_py()) for scalar in texts], pa.struct(output_fields)
        )

    return F.arrow_udf(split_batch, "struct<elements: array<string>, rest: string>")(
        json_col
    )


def extract_raw_values(json_col: ColumnOrName, paths: Mapping[str, Path]) -> Column:
    """Return a struct of the raw JSON at each named path, with null for missing or JSON null values."""

    def extract_batch(texts: pa.Array) -> pa.Array:
        locate = _make_locator(path[:-1] for path in paths.values())

        def extract(text: str | None) -> dict:
            spans = (
                {name: root.find(path) for name, path in paths.items()}
                if (root := locate(text))
                else {}
            )
            values = {
                name: text[span.start : span.end]
                for name, span in spans.items()
                if span
            }
            return {name: value for name, value in values.items() if value != "null"}

        return pa.array(
            [extract(scalar.as_py()) for scalar in texts],
            pa.struct(dict.fromkeys(paths, pa.string())),
        )

    return F.arrow_udf(
        extract_batch, f"struct<{', '.join(f'{name}: string' for name in paths)}>"
    )(json_col)


def set_json_fields(
    json_col: ColumnOrName, parent: str, fields: ColumnOrName
) -> Column:
    """Set `fields`, a map of field names to raw JSON values, in the object under the top-level key `parent`.

    All other content is preserved, except that a non-object root or parent is replaced with an object.
    """

    def update_batch(texts: pa.Array, field_maps: pa.Array) -> pa.Array:
        locate = _make_locator([[]])

        def set_field(text: str | None, name: str, value: str) -> str:
            if not (root := locate(text)) or not root.parts:
                return f"{{{json.dumps(name)}:{value}}}"
            if existing := root.find([name]):
                return f"{text[: existing.start]}{value}{text[existing.end :]}"
            return f"{text[: root.end - 1]},{json.dumps(name)}:{value}}}"

        def update_document(text: str | None, entries: list[tuple[str, str]]) -> str:
            span = (root := locate(text)) and root.find([parent])
            parent_json = text[span.start : span.end] if span else "{}"
            for name, value in entries:
                parent_json = set_field(parent_json, name, value)
            return set_field(text, parent, parent_json)

        return pa.array(
            map(update_document, texts.to_pylist(), field_maps.to_pylist()), pa.string()
        )

    return F.arrow_udf(update_batch, "string")(json_col, fields)
