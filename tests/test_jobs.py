"""Test batch jobs under reruns, failures and restarts, using synthetic studies and injected failures."""

import json
import uuid

import pytest
from studylake.jobs import gold
from studylake.jobs.silver import SilverLayer
from studylake.plans.gold import denormalize_star_schema
from studylake.plans.loading import with_run_metadata
from studylake.plans.quality import quality_report
from studylake.plans.silver import get_current_studies, to_silver_studies
from studylake.queries import inputs
from studylake.schema import BRONZE_SCHEMA, FEED_SCHEMA, PAGE_SCHEMA
from studylake.sources.published import PublishedTable
from tests.support.compare import assert_rows
from tests.support.failures import stopping_at
from tests.support.tables import (
    make_bronze_row,
    make_delivery_row,
    make_page_row,
    make_sites,
    study,
)

PAGES = [
    make_page_row(
        1,
        study(nct_id="A", brief_title="Étude"),
        study(nct_id="B"),
        study(nct_id="A"),
        study(nct_id=""),
        {},
    ),
    make_page_row(2, study(nct_id="X"), status=503),
    make_page_row(
        3, study(nct_id="C"), study(nct_id="B", brief_title="Later"), study(nct_id=" ")
    ),
]


def test_merge_replaces_all_child_rows_and_recovers_from_failure(spark, tmp_path):
    old_fields = {"last_update_date": "2020", "locations": make_sites("X", "Y")}
    existing_rows = [
        make_bronze_row(i, "r1", nct_id=nct_id, **old_fields)
        for i, nct_id in enumerate("ABC")
    ]
    feed = [
        make_delivery_row(1, "r2", nct_id="A", last_update_date="2020-01-01"),
        make_delivery_row(
            2, "r2", nct_id="B", last_update_date="2021", locations=make_sites("Z")
        ),
        make_delivery_row(3, "r2", nct_id="C", locations=make_sites("too old")),
        make_delivery_row(4, "r2", nct_id="D", locations=make_sites("W")),
    ]
    feed = spark.createDataFrame(feed, FEED_SCHEMA)
    layer = SilverLayer(spark, str(tmp_path))
    layer.build(spark.createDataFrame(existing_rows, BRONZE_SCHEMA), kinds=["location"])
    with stopping_at(PublishedTable, "upsert", call=2):
        layer.merge(feed)

    layer = SilverLayer(spark, str(tmp_path))
    assert_rows(
        layer.merge(feed), [("A", "replaced"), ("B", "replaced"), ("D", "inserted")]
    )
    rows_before_rerun = sorted(layer.studies().collect())
    layer.merge(feed)
    assert sorted(layer.studies().collect()) == rows_before_rerun
    assert_rows(
        layer.child("location").drop("facility"),
        [("B", 1, "Z"), ("C", 1, "X"), ("C", 2, "Y"), ("D", 1, "W")],
    )


def test_incremental_update_matches_full_rebuild(spark, odd_data, tmp_path):
    bronze_df = inputs.bronze(spark, odd_data)
    updated = SilverLayer(spark, f"{tmp_path}/updated")
    rebuilt = SilverLayer(spark, f"{tmp_path}/rebuilt")
    updated.update(bronze_df.filter("record_id <= 2500"))
    with stopping_at(PublishedTable, "upsert", call=7):
        updated.update(bronze_df.filter("record_id > 2500"))
    updated.update(bronze_df.filter("record_id > 2500"))
    rebuilt.build(bronze_df)
    assert sorted(updated.studies().collect()) == sorted(rebuilt.studies().collect())
    assert_rows(updated.all_children(), rebuilt.all_children().collect())


def test_dimension_keys_are_stable_when_new_values_are_added(spark, tmp_path):
    def build_denormalized_rows(names: str) -> list:
        rows = [
            make_bronze_row(
                1, "r1", nct_id=name, lead_sponsor_name=name, locations=make_sites(name)
            )
            for name in names
        ]
        star_schema = gold.build_star_schema(
            to_silver_studies(spark.createDataFrame(rows, BRONZE_SCHEMA)), str(tmp_path)
        )
        return denormalize_star_schema(star_schema).collect()

    initial_rows = build_denormalized_rows("M")
    rebuilt_rows = build_denormalized_rows("AM")
    assert len(rebuilt_rows) == 2 and initial_rows[0] in rebuilt_rows


def test_coverage_adds_new_rows_without_rereading_history(spark, tmp_path):
    initial_rows = [
        make_bronze_row(1, "r1", nct_id="A", lead_sponsor_name="S"),
        make_bronze_row(2, "r1", nct_id="B"),
    ]
    new_rows = [
        make_bronze_row(3, "r1", nct_id="C"),
        make_bronze_row(
            4, "r2", nct_id="A", lead_sponsor_name="T", locations=make_sites("X")
        ),
    ]
    gold.update_coverage(
        spark.createDataFrame(initial_rows, BRONZE_SCHEMA), str(tmp_path)
    )
    coverage_df = gold.update_coverage(
        spark.createDataFrame(initial_rows[1:] + new_rows, BRONZE_SCHEMA), str(tmp_path)
    )
    assert_rows(coverage_df, [("r1", 3, 3, 1, 0), ("r2", 4, 3, 2, 1)])
