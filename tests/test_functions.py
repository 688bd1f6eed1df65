"""Value-level tests for the parsing and cleaning rules. All corrupted inputs are synthetic."""

import json
from datetime import date
from itertools import chain, product

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from studylake.functions import trials
from studylake.functions.json_tree import (
    count_typed_paths,
    json_equals,
    diff_json_fields,
)
from studylake.functions.parsing import (
    DOCUMENT,
    with_parsed_document,
    with_parsed_struct,
)
from studylake.functions.study import with_cleaned_members, with_members
from studylake.functions.text import (
    clean,
    clean_code,
    normalize_text,
    is_invalid_date,
    read_date,
    sorted_distinct,
)
from tests.support.compare import assert_rows
from tests.support.tables import study


def assert_column_values(spark, column, expected: dict) -> None:
    """Assert that `column`, evaluated on `text` and its parsed document, has the expected value for each input."""
    df = spark.createDataFrame([(text,) for text in expected], "text string")
    assert (
        dict(with_parsed_document(df, "text").select("text", column).collect())
        == expected
    )


def assert_field_values(spark, field: str, expected: dict, reader=with_members) -> None:
    """Assert that `reader` extracts the expected value of `field` from each study JSON string."""
    df = spark.createDataFrame([(text,) for text in expected], "text string")
    assert dict(reader(df, "text", field).collect()) == expected


def test_clean_trims_only_spaces_tabs_and_newlines(spark):
    assert_column_values(
        spark,
        clean("text"),
        {" a b\t\r\n": "a b", "\xa0a": "\xa0a", "\fa": "\fa", " \n": None, None: None},
    )


def test_case_conversion_follows_unicode_rules(spark):
    assert_column_values(
        spark,
        normalize_text("text"),
        {" LEUCÉMIE": "leucémie", "МЕЛАНОМА": "меланома", "İ": "İ".lower()},
    )
    assert_column_values(
        spark, clean_code("text"), {"phase1 ": "PHASE1", "straße": "STRASSE"}
    )


def test_date_parsing_accepts_partial_dates_and_rejects_invalid_ones(spark):
    valid = {
        "2020-02-29": date(2020, 2, 29),
        " 2020-03\n": date(2020, 3, 1),
        "0001": date(1, 1, 1),
    }
    invalid = [
        "2021-02-29",
        "2020-13",
        "0000",
        "2020-1-1",
        "20200101",
        "2020-01-01T00:00",
        "2020\u2028",
        "２０２０",
        "soon",
    ]
    assert_column_values(
        spark, read_date("text"), valid | dict.fromkeys([*invalid, "", None])
    )
    assert_column_values(
        spark,
        is_invalid_date("text"),
        dict.fromkeys([*valid, " ", None], False) | dict.fromkeys(invalid, True),
    )


def test_sorted_distinct_orders_by_code_point(spark):
    array_col = F.lit(["😀", "b", None, "ﬁ", "B", "b"])
    assert spark.range(1).select(sorted_distinct(array_col)).first()[0] == [
        "B",
        "b",
        "ﬁ",
        "😀",
    ]


def test_parsing_requires_exactly_one_json_value(spark):
    malformed = ["", " ", "{", "{} x", "{} {}", "{},{}", "{}]", "{},0]"]
    malformed += ["{'a':1}", '{"a":NaN}', '{"a":1,}', "\ufeff{}"]
    assert_column_values(
        spark,
        DOCUMENT.json_type(),
        dict.fromkeys([*malformed, None]) | {" {}\r\n": "object"},
    )


def test_json_types(spark):
    json_types = {"[]": "array", '"1"': "string", "true": "boolean", "null": "null"}
    json_types |= dict.fromkeys(["-0", str(2**63 - 1)], "integer")
    assert_column_values(
        spark,
        DOCUMENT.json_type(),
        json_types | dict.fromkeys(["1.0", "1e2", str(2**63)], "float"),
    )


def test_json_keys_are_case_sensitive_and_last_duplicate_wins(spark):
    expected = {'{"a":"x","a":"y"}': "y", '{"a":"x","a":null}': None, '{"A":1}': None}
    assert_column_values(spark, DOCUMENT["a"].read("string"), expected)
    assert_column_values(
        spark, DOCUMENT.n_members(), {'{"a":1,"a":2,"b":null}': 2, "{}": 0, "[1]": None}
    )


def test_non_string_values_in_string_fields_are_read_as_compact_json(spark):
    cases = [
        (7, "7"),
        (True, "true"),
        ([1, "é"], '[1,"é"]'),
        ({"a": None}, '{"a":null}'),
        (None, None),
    ]
    assert_field_values(
        spark,
        "brief_title",
        {json.dumps(study(brief_title=value)): parsed for value, parsed in cases},
    )


def test_boolean_fields_accept_only_json_booleans(spark):
    cases = [(True, True), (False, False), ("true", None), (1, None), (None, None)]
    assert_field_values(
        spark,
        "has_results",
        {json.dumps(study(has_results=value)): parsed for value, parsed in cases},
    )


def test_cleaned_arrays_preserve_order_duplicates_and_null_elements_and_default_to_empty(
    spark,
):
    cases = [
        (["b ", None, "", "b"], ["B", None, None, "B"]),
        ("PHASE2", []),
        ('["a"]', []),
        ({}, []),
        (None, []),
    ]
    expected = {json.dumps(study(phases=value)): parsed for value, parsed in cases}
    assert_field_values(spark, "phases", expected, with_cleaned_members)


def test_type_mismatch_does_not_affect_sibling_fields(spark):
    sites = [
        {"country": "X"},
        "text",
        [{"country": "nested"}],
        7,
        "",
        {"facility": 8, "country": "Y"},
    ]
    text = json.dumps(
        study(
            phases={"a": [1]},
            locations=sites,
            overall_status="RECRUITING",
            has_results=True,
        )
    )
    df = spark.createDataFrame([(text,)], "text string")
    parsed_row = (
        with_members(df, "text", "phases", "locations", "overall_status", "has_results")
        .drop("text")
        .first()
    )
    assert parsed_row == (
        None,
        [(None, "X"), None, None, None, None, ("8", "Y")],
        "RECRUITING",
        True,
    )


def test_module_is_returned_as_raw_json_only_if_it_is_an_object(spark):
    cases = [
        ({"unknown": [1]}, '{"unknown": [1]}'),
        ({}, "{}"),
        ("{}", None),
        ([], None),
        (None, None),
    ]
    assert_field_values(
        spark,
        "design",
        {json.dumps(study(design=value)): parsed for value, parsed in cases},
    )


def test_struct_parsing_requires_exactly_one_object_and_last_duplicate_key_wins(spark):
    expected = {
        '{"a":["x"]} ': ["x"],
        '{"a":1,"a":["y"]}': ["y"],
        '{"a":["x"],"a":1}': None,
        '{"A":["x"]}': None,
    }
    trailing_content = ['{"a":["x"]} x', '{"a":["x"]},{}', '{"a":["x"]},"b":1']
    invalid = [
        '{"a":["x"],"b":tru}',
        '{"a":["x"],"b":NaN}',
        '{"a":["x"]',
        "{'a':[]}",
        '[{"a":["x"]}]',
    ]
    expected |= dict.fromkeys(trailing_content + invalid)
    df = spark.createDataFrame([(text,) for text in expected], "text string")
    parsed_df = with_parsed_struct(
        df, "read", "text", StructType.fromDDL("a array<string>")
    )
    assert dict(parsed_df.select("text", "read.a").collect()) == expected


def test_extract_modalities(spark):
    expected = {
        "fdg-pet/ct": ["PET_CT"],
        "pet \t- ct and contrast ct": ["CT", "PET_CT"],
        "pet|ct": ["CT", "PET"],
        "positron emission, magnetic resonance, ultrasonography, spect": [
            "MRI",
            "PET",
            "SPECT",
            "ULTRASOUND",
        ],
        "competence, prospective, spectrum, carpet, ct_score, ctdna, ct2": [],
        "éct, mrié": ["CT", "MRI"],
    }
    assert_column_values(spark, trials.extract_modalities("text"), expected)


def test_json_equals_compares_semantically(spark):
    equal_groups = [
        [
            '{"a":100,"b":"é"}',
            '{ "b": "\\u00e9", "a": 1e2 }',
            '{"a":0,"b":"é","a":100.00}',
        ],
        ["0.0000001", "1e-7", "10.0E-8"],
        ["0", "-0", "-0.0", "0e9"],
        ["1e999999", "10e999998"],
        *[
            [text]
            for text in (
                "0.1",
                "0.10000000000000000001",
                "-0.1",
                "1",
                "true",
                '"1"',
                "[1,2]",
                "[2,1]",
            )
        ],
        *[[text] for text in ("{}", '{"a":null}', "null", "{", "{ ", "NaN", "")],
    ]
    pairs_df = spark.createDataFrame(
        product([*chain(*equal_groups), None], repeat=2), "one string, other string"
    )
    expected = [pair for group in equal_groups for pair in product(group, repeat=2)]
    assert_rows(pairs_df.filter(json_equals("one", "other")), expected)


def test_json_diff_recurses_into_objects_and_treats_other_values_as_leaves(spark):
    old = '{"same": 1.0, "flag": 1, "list": [0], "gone": {"x": 1}, "deep": {"a": {"b": 1}, "c": null}, "kind": {}}'
    new = '{"same": 1, "flag": true, "list": [false], "deep": {"a": {"b": 2}}, "kind": [], "new": null}'
    pairs_df = spark.createDataFrame(
        [(old, new), ("[]", "{")], "old string, new string"
    )
    expected = [(path, "changed") for path in ("flag", "list", "deep.a.b", "kind")]
    expected += [("gone", "removed"), ("deep.c", "removed"), ("new", "added")]
    assert_rows(pairs_df.select(F.inline(diff_json_fields("old", "new"))), expected)


def test_paths_are_found_at_any_depth(spark):
    df = spark.createDataFrame(
        [("r", '{"a":' * 60 + "[1, 2]" + "}" * 60)], "run string, text string"
    )
    paths_df = count_typed_paths(df, "run", "text").filter(
        F.col("json_type") == "integer"
    )
    assert_rows(paths_df, [("r", ".".join("a" * 60) + "[]", "integer", 1)])
