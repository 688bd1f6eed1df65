"""Test that page size, numeric literals and adjacent records never drop or alter a study, using synthetic pages."""

import json
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studylake.functions import json_text
from studylake.jobs.ingest import append_to_bronze
from studylake.plans import inspection
from studylake.plans.loading import with_run_metadata
from studylake.plans.pages import (
    page_counts,
    split_pages,
    explode_studies,
    extract_study_members,
)
from studylake.plans.validation import with_type_violations
from studylake.schema import PAGE_SCHEMA
from tests.support import plain
from tests.support.compare import assert_rows
from tests.support.tables import START, study


def pages(spark, *bodies: str) -> DataFrame:
    return spark.createDataFrame(
        [(i, START, None, 200, body) for i, body in enumerate(bodies)], PAGE_SCHEMA
    )


def make_study_json_with_literal(
    literal: str, field: str = "design", nct_id: str = "A"
) -> str:
    """Return a study JSON string with `literal` inserted verbatim as the value of `field`."""
    return json.dumps(study(**{"nct_id": nct_id, field: "?"})).replace('"?"', literal)


def body(*studies: str) -> str:
    return f'{{"studies": [{", ".join(studies)}]}}'


def test_page_exceeding_variant_size_limit_retains_all_studies(spark):
    padding = F.repeat(
        F.concat(F.lit('{"note": "'), F.repeat(F.lit("x"), 140_000), F.lit('"},')), 1000
    )
    last_study = make_study_json_with_literal('"{x}"', "phases")
    pages_df = pages(spark, "").withColumn(
        "body",
        F.concat("body", F.lit('{"studies": ['), padding, F.lit(f"{last_study}]}}")),
    )
    assert explode_studies(pages_df).count() == 1001


def test_exceeding_parser_limit_raises_instead_of_marking_page_malformed(spark):
    with pytest.raises(Exception, match="too large or too deep"):
        page_counts(pages(spark, f'{{"{"n" * 60_000}": 1}}')).collect()


def test_numeric_literals_and_escapes_are_preserved_verbatim(spark):
    design = f'{{"n": [1e400, 1e-400, 9.007199254740993e15, {"2" * 41}, 1.10], "text": "a\\ud83db"}}'
    pages_df = pages(spark, body(make_study_json_with_literal(design), '"{x}"'))
    assert explode_studies(pages_df).first().study == make_study_json_with_literal(
        design
    )
    actual_design = (
        inspection.select_design(extract_study_members(pages_df, "design"))
        .first()
        .design
    )
    assert json.loads(actual_design, parse_float=Decimal) == json.loads(
        design, parse_float=Decimal
    )


def test_trailing_content_is_not_mistaken_for_end_of_input(spark):
    suffixes = [',{"_is_end":true}]} <html>', ',{"_is_end":1}', "]}", ",{}"]
    pages_df = pages(spark, *[body("{}") + suffix for suffix in suffixes])
    assert {
        row.outcome
        for check in (page_counts, split_pages)
        for row in check(pages_df).collect()
    } == {"malformed"}
    violations_df = with_type_violations(pages_df, "body").select(
        F.inline("violations")
    )
    assert_rows(violations_df, [("$", "unreadable", "object")] * len(suffixes))


@pytest.mark.parametrize(
    "neighbour",
    [
        '"text"',
        make_study_json_with_literal("[7, {}]", "locations"),
        '{"protocolSection": []}',
    ],
)
def test_mistyped_study_does_not_affect_other_studies_on_page(spark, neighbour):
    literals = [
        "1.0",
        "1.50",
        "1e2",
        "2" * 41,
        '{"b": "_\\"", "a": ["{}"]}',
        '"_x"',
        '"{}"',
        '"true"',
        "true",
    ]
    studies = [make_study_json_with_literal(literal, "nct_id") for literal in literals]
    rows = extract_study_members(
        pages(spark, body(*studies), body(*studies, neighbour)), "locations"
    ).collect()
    baseline_ids, mixed_ids = (
        [row.nct_id for row in sorted(rows) if row.page_id == page_id]
        for page_id in (0, 1)
    )
    assert (
        baseline_ids == mixed_ids[:-1]
        and baseline_ids[0] == "1.0"
        and baseline_ids[4] == '{"b":"_\\"","a":["{}"]}'
    )


@given(
    st.lists(
        st.sampled_from([*'{}[],: \n"1', '"a"', '"a":', '{"a":[', "]}", "null"]),
        max_size=12,
    ).map("".join)
)
def test_locator_accepts_input_iff_it_is_a_single_json_object(text):
    assert bool(json_text._make_locator([["a", 0]])(text)) == isinstance(
        plain.parse_json(text), dict
    )


def test_set_json_fields_preserves_surrounding_text(spark):
    cases = {
        '{ "n": 1.10, "p": {"m": 0, "k": 1e400} }': '{ "n": 1.10, "p": {"m": [1], "k": 1e400} }',
        '{"p": {"k": 1} }\n': '{"p": {"k": 1,"m":[1]} }\n',
        '{"p": "text", "n": 1}': '{"p": {"m":[1]}, "n": 1}',
        '{"n": 1}': '{"n": 1,"p":{"m":[1]}}',
        "<html>": '{"p":{"m":[1]}}',
    }
    df = spark.createDataFrame(
        [(text, {"m": "[1]"}) for text in cases], "text string, new map<string, string>"
    )
    assert (
        dict(df.select("text", json_text.set_json_fields("text", "p", "new")).collect())
        == cases
    )
