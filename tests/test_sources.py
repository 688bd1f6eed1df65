"""Tests for landing files, the archive, published tables and Bronze constraints. All corrupt files are synthetic."""

import json
import os
import uuid
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from studylake.plans.pages import (
    classify_pages,
    page_counts,
    explode_studies,
    extract_study_members,
)
from studylake.plans.silver import get_study_versions
from studylake.schema import BRONZE_SCHEMA, PAGE_SCHEMA
from studylake.scratch import materialize, scratch_scope, get_shared_folder
from studylake.sources.archive import write_archive, read_archive
from studylake.sources.landing import read_pages, save_pages
from studylake.sources.published import PublishedTable, publish, read_published
from tests.support.compare import assert_rows
from tests.support.tables import START, make_page_row, study


def test_standalone_files_are_numbered_after_bundles_in_filename_order(spark, tmp_path):
    save_pages(
        spark.createDataFrame([make_page_row(5, study(nct_id="A"))], PAGE_SCHEMA),
        str(tmp_path),
    )
    (tmp_path / "p10.json").write_text(make_page_row(0, {}, {}, {})[-1])
    (tmp_path / "p9.json").write_text('{"studies": 1, "studies": [{}, null]}')
    (tmp_path / "p11.json").write_text('{"studies": []} trailing')
    (tmp_path / "p12.json").write_bytes(b'{"studies": ["\xff"]}')
    expected = [
        (5, "ok", 1),
        (6, "ok", 2),
        (7, "ok", 3),
        (8, "malformed", None),
        (9, "malformed", None),
    ]
    assert_rows(page_counts(read_pages(spark, str(tmp_path))), expected)
    assert_rows(
        page_counts(read_pages(spark, str(tmp_path / "p10.json"))), [(1, "ok", 3)]
    )


def test_every_landing_file_is_classified_with_its_source_path(spark, tmp_path):
    landing_dir = tmp_path / "é, 100%"
    save_pages(spark.createDataFrame([make_page_row(1)], PAGE_SCHEMA), str(landing_dir))
    (landing_dir / "_old").mkdir()
    expected = dict.fromkeys(["b.json", "_d.json", "_old/e.json"], "malformed") | {
        "part-1.json": "ok",
        "r.txt": "ok",
    }
    for filename in expected:
        (landing_dir / filename).write_text(
            "" if filename == "b.json" else make_page_row(0, {})[-1]
        )
    outcomes_df = (
        classify_pages(read_pages(spark, str(landing_dir)))
        .filter("page_id > 1")
        .select("source_file", "outcome")
    )
    assert_rows(
        outcomes_df,
        [
            (f"file:{landing_dir}/{filename}", outcome)
            for filename, outcome in expected.items()
        ],
    )
    assert_rows(
        page_counts(read_pages(spark, str(landing_dir / "r.txt"))), [(1, "ok", 1)]
    )


def test_corrupt_bundle_line_is_classified_as_malformed(spark, tmp_path):
    (tmp_path / "bundles").mkdir()
    (tmp_path / "bundles/part-0.json").write_text(
        '{"page_id": 1, "http_status": 200, "body": "{}"}\n{"page_id": \n'
    )
    assert_rows(
        page_counts(read_pages(spark, str(tmp_path))),
        [(1, "empty", 0), (None, "malformed", None)],
    )


def test_string_elements_are_not_parsed_as_studies(spark):
    valid_study = study(nct_id="A")
    study_arrays = [
        [valid_study, None],
        [json.dumps(valid_study), valid_study],
        ["7", 7, "null", [valid_study]],
    ]
    pages_df = spark.createDataFrame(
        [
            make_page_row(page_id, *studies)
            for page_id, studies in enumerate(study_arrays)
        ],
        PAGE_SCHEMA,
    )
    assert [
        json.loads(row.study) for row in sorted(explode_studies(pages_df).collect())
    ] == sum(study_arrays, [])
    assert_rows(extract_study_members(pages_df).dropna(), [(0, 1, "A"), (1, 2, "A")])


def test_explode_studies_preserves_numeric_precision(spark):
    study_json = '{"n":0.12345678901234567890123}'
    pages_df = spark.createDataFrame(
        [(1, START, None, 200, f'{{"studies": [{study_json}]}}')], PAGE_SCHEMA
    )
    assert_rows(explode_studies(pages_df), [(1, 1, study_json)])


def test_large_response_round_trips_without_truncation(spark, tmp_path):
    body = F.concat(
        F.lit('{"studies": ['),
        F.repeat(F.lit(f'{{"note": "{"x" * 990}"}},'), 21_000),
        F.lit("{}]}"),
    )
    save_pages(
        spark.createDataFrame([make_page_row(1)], PAGE_SCHEMA).withColumn("body", body),
        str(tmp_path),
    )
    assert_rows(page_counts(read_pages(spark, str(tmp_path))), [(1, "ok", 21_001)])


def test_archive_uses_json_lines_and_preserves_text_and_numbers(spark, tmp_path):
    body = '{\r\n\t"page": "Étude 淋巴瘤\\n ,\\"page\\":",\n  "n": 1.10\n}'
    write_archive(spark.createDataFrame([make_page_row(1)], PAGE_SCHEMA), str(tmp_path))
    write_archive(
        spark.createDataFrame([(-2, START, None, 206, body)], PAGE_SCHEMA),
        str(tmp_path),
    )
    archive_text = "".join(
        part_file.read_text("utf-8")
        for part_file in tmp_path.glob("00000002-full/part-*")
    )
    assert json.loads(archive_text) == {
        "page_id": -2,
        "http_status": 206,
        "page": json.loads(body),
    }
    assert "Étude 淋巴瘤" in archive_text and "1.10" in archive_text
    (row,) = read_archive(spark, str(tmp_path)).collect()
    assert (row.page_id, row.http_status, json.loads(row.body)) == (
        -2,
        206,
        json.loads(body),
    )


def test_failed_write_leaves_published_table_unchanged(spark, tmp_path):
    publish(spark.range(3), str(tmp_path))
    with pytest.raises(Exception, match="broken"):
        publish(
            spark.range(9).filter(F.assert_true(F.col("id") < 8, "broken").isNull()),
            str(tmp_path),
        )
    assert read_published(spark, str(tmp_path)).count() == 3
    assert publish(spark.range(5), str(tmp_path)).count() == 5


def test_upserts_replace_all_rows_per_key_and_are_periodically_compacted(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("studylake.sources.published._WRITES_BEFORE_MERGE", 2)
    table = PublishedTable(spark, str(tmp_path), keys=["key"])
    batches = [
        [("a", 1), ("a", 2), ("b", 3), (None, 4)],
        [("a", 5), ("a", 6)],
        [(None, 7), ("a", 8)],
        [("c", 9)],
    ]
    for batch_id, rows in enumerate(batches):
        table.upsert(spark.createDataFrame(rows, "key string, value int"), batch_id)
    table.upsert(spark.createDataFrame([("replayed", 0)], "key string, value int"), 3)
    assert_rows(table.read(), [("a", 8), ("b", 3), (None, 7), ("c", 9)])
    assert len(table.superseded()) == 3
    with pytest.raises(ValueError, match="keys must be given"):
        read_published(spark, str(tmp_path))


@pytest.mark.parametrize("kind", ["append", "upsert"])
def test_small_writes_are_compacted_without_rewriting_large_table(
    spark, tmp_path, monkeypatch, kind
):
    monkeypatch.setattr("studylake.sources.published._WRITES_BEFORE_MERGE", 3)
    table = PublishedTable(spark, str(tmp_path), keys=["id"])
    table.replace(spark.range(50_000).withColumn("batch", F.lit(-1)))
    for batch_id in [*range(9), 8]:
        getattr(table, kind)(
            spark.createDataFrame([(batch_id % 4, batch_id)], "id bigint, batch int"),
            batch_id,
        )
    assert_rows(
        table.read().filter("batch >= 0"),
        [(n % 4, n) for n in range(0 if kind == "append" else 5, 9)],
    )
    active_dirs = {
        Path(file_path).parent.name for file_path in table.read().inputFiles()
    }
    assert "00000001-full" in active_dirs and len(active_dirs) <= 4
    assert len(active_dirs) + len(table.superseded()) == len(os.listdir(tmp_path))


def test_scratch_tables_use_shared_folder_and_scope_deletes_only_its_own_tables(spark):
    def get_table_dir(df) -> Path:
        return Path(df.inputFiles()[0].removeprefix("file:")).parent

    outer_dir = get_table_dir(materialize(spark.range(1)))
    with scratch_scope(spark):
        scoped_dir = get_table_dir(materialize(spark.range(1)))
    assert outer_dir.is_relative_to(get_shared_folder(spark).path.removeprefix("file:"))
    assert outer_dir.exists() and not scoped_dir.exists()
