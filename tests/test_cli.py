"""CLI tests against a lake populated from a single synthetic response file."""

import uuid

import pytest

from studylake import Lake
from studylake.cli import main
from studylake.products import PRODUCTS
from studylake.queries.catalog import all_queries
from studylake.schema import FACILITY_SCHEMA, FEED_SCHEMA
from studylake.sources.landing import save_deliveries
from tests.support.compare import assert_rows
from tests.support.tables import make_delivery_row, make_page_row, make_sites, study

# Maps each product to (one of its output tables, column to check, expected values).
EXPECTED_OUTPUTS = {
    "dashboard": ("gold/stale_trials", "nct_id", ["NCT2"]),
    "star": ("star/dim_country", "country", ["Borea"]),
    "imaging-subset": ("exports/lymphoma_imaging", "modalities", ["PET_CT"]),
    "repaired": ("repaired/log", "outcome", ["never_seen"] * 8),
    "history": ("history/versions", "version", [1, 1]),
    "monitoring": ("monitoring/freshness", "age_days", [14]),
    "suspect-studies": (
        "quality/violations",
        "rule",
        ["no_condition", "no_lead_sponsor", "no_title"],
    ),
    "standard-names": (
        "silver/standard_conditions",
        "standard_name",
        ["hodgkin lymphoma"],
    ),
    "landscape": ("landscape/sponsor_portfolio", "n_active", [1]),
    "network": ("network/distance", "hops", [0]),
    "models": ("models/early_stop/scores", "risk", [0.5, 0.5]),
}


@pytest.fixture(scope="module")
def response(tmp_path_factory) -> str:
    recruiting = study(
        nct_id="NCT1",
        brief_title="PET/CT study",
        overall_status="Recruiting",
        last_update_date="2026-01",
        lead_sponsor_name="Cove",
        conditions=["Hodgkin Lymphoma"],
        locations=make_sites("Borea"),
    )
    path = tmp_path_factory.mktemp("landing") / "response.json"
    path.write_text(
        make_page_row(0, recruiting, study(nct_id="NCT2"), recruiting, {})[-1], "utf-8"
    )
    return str(path)


@pytest.fixture(scope="module")
def feed(spark, tmp_path_factory) -> str:
    deliveries = [
        make_delivery_row(
            1,
            "r2",
            nct_id="NCT1",
            overall_status="COMPLETED",
            last_update_date="2026-02",
        ),
        make_delivery_row(2, "r2", nct_id="NCT3", phases="no list"),
    ]
    feed_dir = str(tmp_path_factory.mktemp("feed"))
    save_deliveries(spark.createDataFrame(deliveries, FEED_SCHEMA), feed_dir)
    return feed_dir


@pytest.fixture(scope="module")
def lake(spark, response, tmp_path_factory) -> Lake:
    """Return a refreshed lake. Tests may add tables but must not modify its Bronze and Silver layers."""
    lake = Lake(spark, str(tmp_path_factory.mktemp("lake")), "cli.raw_studies")
    assert (
        main(
            [
                "refresh",
                "--input",
                response,
                "--lake",
                lake.folder,
                "--table",
                lake.bronze_table,
            ]
        )
        == 0
    )
    return lake


def test_list_prints_every_query_with_description(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(all_queries()) and all(
        line.endswith(".") for line in lines
    )


def test_query_publishes_full_result_regardless_of_row_limit(spark, odd_data, tmp_path):
    assert (
        main(
            [
                "query",
                "module_presence",
                "--data",
                odd_data,
                "--rows",
                "1",
                "--output",
                f"{tmp_path}/out",
            ]
        )
        == 0
    )
    assert Lake(spark, str(tmp_path)).read("out").count() == 7


def test_refresh_builds_gold_tables_from_response_file(lake):
    assert_rows(lake.read("gold/recruiting_count"), [(2, 1, 1)])


@pytest.mark.parametrize("product", PRODUCTS)
def test_every_product_is_published(lake, product):
    table, column, expected = EXPECTED_OUTPUTS[product]
    assert (
        main(
            [
                "publish",
                product,
                "--lake",
                lake.folder,
                "--table",
                lake.bronze_table,
                "--as-of",
                "2026-01-15",
            ]
        )
        == 0
    )
    assert sorted(row[column] for row in lake.read(table).collect()) == expected


def test_link_matches_sites_to_facility_directory(spark, lake, tmp_path):
    spark.createDataFrame(
        [(1, "SITE", "borea", 80, True)], FACILITY_SCHEMA
    ).write.parquet(f"{tmp_path}/directory")
    assert (
        main(["link", "--lake", lake.folder, "--directory", f"{tmp_path}/directory"])
        == 0
    )
    assert_rows(
        lake.read("gold/study_facilities").select("nct_id", "total_beds"),
        [("NCT1", 80), ("NCT2", None)],
    )


def test_stream_processes_backlog_one_file_per_batch(lake, feed):
    assert (
        main(
            [
                "stream",
                "alerts",
                "--input",
                feed,
                "--lake",
                lake.folder,
                "--files-per-batch",
                "1",
            ]
        )
        == 0
    )
    alerts_df = lake.read("streams/alerts/table").select(
        "nct_id", "old_status", "new_status"
    )
    assert_rows(alerts_df, [("NCT1", "RECRUITING", "COMPLETED")])


def test_feed_is_validated_loaded_and_merged(spark, feed, tmp_path, capsys):
    lake = Lake(spark, str(tmp_path), "cli_feed.raw_studies")
    lake.silver.build(lake.bronze.read(), kinds=())
    assert main(["validate", "--input", feed, "--lake", lake.folder]) == 0
    assert_rows(
        lake.read("deliveries").select("delivery_id", "route"),
        [(1, "passed"), (2, "quarantine")],
    )
    assert (
        main(
            [
                "load-changes",
                "--input",
                feed,
                "--lake",
                lake.folder,
                "--table",
                lake.bronze_table,
            ]
        )
        == 0
    )
    assert "r2: 2 appended, 0 skipped" in capsys.readouterr().out
    assert main(["merge", "--input", feed, "--lake", lake.folder]) == 0
    assert_rows(lake.silver.studies().select("nct_id"), [("NCT1",), ("NCT3",)])


def test_inspect_filters_by_condition(spark, response, capsys):
    assert (
        main(["inspect", "summary", "--input", response, "--condition", "LYMPHOMA"])
        == 0
    )
    stdout = capsys.readouterr().out
    assert "NCT1" in stdout and "NCT2" not in stdout


def test_load_database_requires_database_url(spark, response, capsys, monkeypatch):
    monkeypatch.delenv("STUDYLAKE_DATABASE_URL", raising=False)
    assert main(["load-database", "--input", response]) == 1
    assert "STUDYLAKE_DATABASE_URL" in capsys.readouterr().err
    monkeypatch.setenv(
        "STUDYLAKE_DATABASE_URL",
        f"jdbc:derby:memory:test_{uuid.uuid4().hex};create=true",
    )
    assert main(["load-database", "--input", response]) == 0
    assert "4 found, 2 inserted, 2 skipped" in capsys.readouterr().out


def test_missing_input_is_reported_without_traceback(spark, tmp_path, capsys):
    assert main(["load", "--input", f"{tmp_path}/absent", "--lake", str(tmp_path)]) == 1
    assert "does not exist" in capsys.readouterr().err
