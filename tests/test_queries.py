"""Check every catalog query against its reference SQL, or against a brute-force result if it has no SQL."""

import pytest

from studylake.queries.catalog import all_queries

QUERIES = all_queries()
# Queries that order all rows of a study or of an entire table.
ORDERED_QUERIES = [
    "record_ids",
    "bronze_table_setup",
    "bronze_load",
    "incremental_load",
    "study_version_history",
    "study_as_of_lookup",
    "payload_change_paths",
    "site_changes",
    "run_churn",
    "ingestion_lag",
    "stream_watch_digest",
]
# Queries that return rows, train a model or iterate even on empty input.
ALWAYS_NONEMPTY_QUERIES = [
    "module_presence",
    "recruiting_count",
    "imaging_usage",
    "trial_duration",
    "dashboard_totals",
    "quality_report",
    "intervention_combinations",
    "approx_frequent_facilities",
    "collaboration_distance",
    "disease_rollup",
    "page_load_outcomes",
    "early_stop_risk",
    "duration_prediction",
    "phase_imputation",
    "trial_topics",
]


@pytest.mark.parametrize("name", QUERIES)
def test_query_on_edge_case_data(check_query, odd_data, name):
    check_query(name, odd_data)


@pytest.mark.parametrize("name", ORDERED_QUERIES)
def test_query_on_skewed_data(check_query, hot_data, as_if_large, name):
    check_query(name, hot_data)


@pytest.mark.parametrize("name", ALWAYS_NONEMPTY_QUERIES)
def test_query_on_empty_tables(check_query, empty_data, name):
    check_query(name, empty_data)


@pytest.mark.parametrize(
    "name",
    ["early_stop_risk", "duration_prediction", "phase_imputation", "trial_topics"],
)
def test_models_outperform_baselines_on_sample_data(check_query, data_root, name):
    check_query(name, str(data_root / "sf0.1"))


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name.startswith("approx_")]
)
def test_approximate_queries_stay_within_error_bounds_on_sample_data(
    check_query, data_root, name
):
    check_query(name, str(data_root / "sf0.1"))
