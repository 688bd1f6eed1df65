"""Tests for analysis results against hand-computed values on synthetic studies, and for the main physical plans."""

import io
import re
from contextlib import redirect_stdout

import pytest

from studylake.functions import json_tree
from studylake.models.metrics import area_under_roc
from studylake.models.predictors import early_stop_risk, phase_imputation
from studylake.plans import questions, search, standardize, structure
from studylake.plans.changes import detect_incremental_changes
from studylake.plans.linkage import enrich_with_facilities
from studylake.plans.silver import get_current_studies, select_study_attributes
from studylake.queries import gold, inputs, silver
from studylake.queries.catalog import all_queries
from studylake.schema import BRONZE_SCHEMA, FEED_SCHEMA, PAGE_SCHEMA
from studylake.sources.tables import read_table
from tests.support.compare import assert_matches_sql, assert_rows, get_executed_plan
from tests.support.tables import START, make_bronze_row, make_delivery_row, studies


def get_shuffled_columns(df) -> set[str]:
    """Return the names of all shuffle input columns in the physical plan of `df`."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    return set(
        re.findall(
            r"(\w+)#", " ".join(re.findall(r"\) Exchange\nInput (.*)", plan.getvalue()))
        )
    )


def test_current_studies_are_deduplicated_map_side_without_shuffling_payloads(
    spark, hot_data
):
    current_df = get_current_studies(inputs.bronze(spark, hot_data))
    assert "source_payload" not in get_shuffled_columns(
        current_df
    ) and "row_number(), 1, Partial" in get_executed_plan(current_df)
    assert_matches_sql(
        select_study_attributes(current_df), silver.SILVER_BUILD_SQL, hot_data
    )


def test_only_versions_needing_json_comparison_reach_python_udf(spark, monkeypatch):
    original_compare = json_tree._compare

    def checked_compare(left, right):
        assert len(payloads := left.drop_null().to_pylist()) <= 1 and all(
            "respelt" in payload for payload in payloads
        )
        return original_compare(left, right)

    monkeypatch.setattr(json_tree, "_compare", checked_compare)
    bronze_rows = [
        make_bronze_row(i, "r1", nct_id=nct_id, last_update_date="2020")
        for i, nct_id in enumerate(["A", "respelt"])
    ]
    incoming = [("B", "2020"), ("A", "2019"), ("A", "2021"), ("A", "2020")]
    feed_rows = [
        make_delivery_row(i, "r2", nct_id=nct_id, last_update_date=updated)
        for i, (nct_id, updated) in enumerate(incoming)
    ]
    feed_rows += [
        make_delivery_row(4, "r2", last_update_date="2020", nct_id="respelt")
    ] * 9
    changes_df = detect_incremental_changes(
        spark.createDataFrame(feed_rows, FEED_SCHEMA),
        spark.createDataFrame(bronze_rows, BRONZE_SCHEMA),
    )
    assert_rows(
        changes_df[["delivery_id", "change"]],
        enumerate(["new", "outdated", "updated", "unchanged", "unchanged"]),
    )


def test_query_on_large_history_shuffles_only_required_columns(
    spark, odd_data, as_if_large
):
    current_df = get_current_studies(
        inputs.bronze(spark, odd_data), ["start_date", "overall_status"]
    )
    shuffled_columns = get_shuffled_columns(questions.compute_trial_trends(current_df))
    assert {"start_date", "overall_status"} <= shuffled_columns
    assert (
        not {"source_payload", "_document", "locations", "brief_title"}
        & shuffled_columns
    )


@pytest.mark.parametrize(
    "name", ["condition_search", "load_report", "active_countries", "sponsor_portfolio"]
)
def test_json_is_parsed_once_in_jvm(spark, odd_data, name):
    plan = get_executed_plan(all_queries()[name].run(spark, odd_data))
    assert plan.count("from_json(StructField(_values,") == 1 and "Python" not in plan


@pytest.mark.parametrize(
    "name", ["freshness_report", "run_volume_anomalies", "ingestion_lag", "load_report"]
)
def test_monitoring_queries_prune_source_payload(spark, odd_data, name):
    assert "source_payload" not in get_executed_plan(
        all_queries()[name].run(spark, odd_data)
    )


def test_saved_searches_above_inline_limit_use_equi_join(spark, odd_data, as_if_large):
    searches_df = read_table(spark, odd_data, "search_terms")
    counts_df = search.count_saved_search_matches(
        inputs.silver(spark, odd_data), searches_df, max_inline_terms=2
    )
    assert_matches_sql(counts_df, gold.SAVED_SEARCH_COUNTS_SQL, odd_data)
    assert not any(
        strategy in get_executed_plan(counts_df)
        for strategy in ("NestedLoop", "Cartesian", "Broadcast")
    )


def test_describe_envelope_detail_returns_one_row_per_field(spark):
    pages_df = spark.createDataFrame(
        [(1, START, None, 200, '{"studies": [1, 2], "n": 2.5, "x": null}')], PAGE_SCHEMA
    )
    fields_df = structure.describe_envelope(pages_df, detail=True).select(
        "page_id", "field", "json_type", "size", "value"
    )
    expected = [
        (1, "studies", "array", 2, None),
        (1, "n", "float", None, "2.5"),
        (1, "x", "null", None, None),
    ]
    assert_rows(fields_df, expected)


def test_standardizes_condition_names(spark):
    common_conditions = [
        "Breast Cancer",
        "B-Cell Lymphoma",
        "Lymphoma",
        "Rectal Cancer",
    ]
    common_conditions += ["Recurrent Glioma", "Lung Cancer (Stage III)"]
    expected = {
        "Breast Neoplasms": ("breast cancer", None, None),
        "Cancer of the\xa0Breast.": ("breast cancer", None, None),
        "Stage IV breastcancer": ("breast cancer", "IV", None),
        "Lymphome à cellules B": ("b-cell lymphoma", None, None),
        "Leucémie aiguë": ("acute leukemia", None, None),
        "T-Cell Lymphoma": ("t-cell lymphoma", None, None),
        "High-Risk Childhood 淋巴瘤": ("lymphoma", None, "childhood, high risk"),
        "Recurent lyphma": ("lymphoma", None, "recurrent"),
        "Lug cance (Stage II)": ("lung cancer", "II", None),
        "Lipoma": ("lipoma", None, None),
        "Renal Cancer": ("renal cancer", None, None),
        "Advanced": ("advanced", None, "advanced"),
        "???": ("???", None, None),
    }
    studies_df = studies(
        spark,
        *[{"conditions": common_conditions}] * 20,
        *[{"conditions": [raw_name, None]} for raw_name in expected],
    )
    standardized = {
        row.condition: row[1:4]
        for row in standardize.standardize_condition_names(studies_df).collect()
    }
    assert {
        raw_name: standardized[raw_name.lower()] for raw_name in expected
    } == expected


def test_sites_link_to_at_most_one_facility_in_same_country(spark):
    facility_rows = [
        (1, "ST. OLDA HOSPITAL", "ARLAND", 100, True),
        (2, "Northgate Clinic", "Arland", 20, False),
        (3, "Harbour Clinic A", "Arland", 5, False),
        (4, "Harbour Clinic B", "Arland", 7, False),
    ]
    sites_by_study = {
        "spelt otherwise, twice": [
            ("St Olda Hospital", "Arland"),
            ("st-olda hospital ", "arland"),
        ],
        "typo": [("Northgte Clinic", "Arland"), ("St Olda Hospital", "Arland")],
        "exact beats near": [("Harbour Clinic B", "Arland")],
        "ambiguous": [("Harbour Clinic C", "Arland")],
        "elsewhere": [
            ("Northgate Clinic", "Borea"),
            ("Northgate Clinic", None),
            (None, "Arland"),
        ],
        "no sites": [],
    }
    studies_df = studies(
        spark,
        *[
            {
                "nct_id": nct_id,
                "locations": [
                    {"facility": facility, "country": country}
                    for facility, country in sites
                ],
            }
            for nct_id, sites in sites_by_study.items()
        ],
    )
    facilities_df = spark.createDataFrame(
        facility_rows, ["facility_id", "name", "country", "beds", "is_teaching"]
    )
    expected = [
        ("spelt otherwise, twice", 2, 2, 0, 1, 1, 100),
        ("typo", 2, 2, 1, 2, 1, 120),
        ("exact beats near", 1, 1, 0, 1, 0, 7),
        ("ambiguous", 1, 0, 0, 0, 0, None),
        ("elsewhere", 2, 0, 0, 0, 0, None),
        ("no sites", 0, 0, 0, 0, 0, None),
    ]
    assert_rows(
        enrich_with_facilities(studies_df, facilities_df).drop("overall_status"),
        expected,
    )


def test_area_under_roc_gives_ties_half_credit(spark):
    scores_df = spark.createDataFrame(
        [(0, 0.1), (0, 0.4), (1, 0.4), (1, 0.8)], "label int, risk double"
    )
    assert_rows(area_under_roc(scores_df, "label", "risk"), [(4, 0.875)])
    assert_rows(
        area_under_roc(
            scores_df.selectExpr("label", "risk / 1e6 AS risk"), "label", "risk"
        ),
        [(4, 0.875)],
    )


def test_holdout_studies_are_excluded_from_training(spark, tmp_path):
    base_trial = {"study_type": "INTERVENTIONAL"}
    studies_df = studies(
        spark,
        base_trial
        | {"nct_id": "A1", "overall_status": "COMPLETED", "phases": ["PHASE1"]},
        base_trial
        | {"nct_id": "A5", "overall_status": "TERMINATED", "phases": ["PHASE3"]},
    )
    assert_rows(
        early_stop_risk(studies_df, str(tmp_path / "risk")).select("risk"), [(0.5,)] * 2
    )
    assert_rows(
        phase_imputation(studies_df, str(tmp_path / "phase")).select("predicted_phase"),
        [("PHASE1",)] * 2,
    )
