"""Test every operator and stage on nulls, long texts, duplicate rows, conflicting column names and empty tables."""

import random
import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import corpus_pipeline
from studylake.llm.bpe import ByteTokenizer, encode_documents, read_ranks
from studylake.llm.documents import workspace
from studylake.llm.exact_dedup import mark_duplicates
from studylake.llm.fingerprints import fingerprint_documents
from studylake.llm.jaccard_join import near_duplicate_groups
from studylake.llm.lm_scoring import score_likelihood
from studylake.llm.mixing import plan_mix
from studylake.llm.pii import find_personal_data
from studylake.llm.quality import score_quality
from studylake.llm.secret_scan import find_secrets
from studylake.llm.toxicity import score_toxicity
from tests.llm.support import SCHEMA, documents, random_text
from tests.support.compare import get_executed_plan

SHORT, OTHER, LONG = (random_text(random.Random(n), n) for n in (40, 50, 30_000))
ROWS = [
    (1, SHORT, "en", "a"),
    (1, SHORT, "en", "a"),
    (2, SHORT, None, None),
    (3, None, "en", "a"),
    (4, "", "de", "b"),
    (5, LONG, "en", "b"),
    (None, OTHER, "en", None),
    (None, None, None, None),
]
CONFLICTING_COLUMNS = """key value name score size serial row queue position width n_rows count token band step set node label end
    quality keep kept keep_id fingerprint secrets personal_data token_ids n_tokens held_out toxic language drawn_id
    n_bytes target taken epoch slice is_lossless _key_hash x""".split()
OPERATORS = {
    "fingerprints": fingerprint_documents,
    "quality": score_quality,
    "toxicity": lambda docs: score_toxicity(
        docs, docs.selectExpr("doc_id", "doc_id % 2 AS toxic")
    ),
    "secrets": find_secrets,
    "mix": lambda docs: plan_mix(docs, [2, 1]).report(),
    "tokens": lambda docs: encode_documents(docs, ByteTokenizer(read_ranks())),
    "personal data": find_personal_data,
    "exact copies": mark_duplicates,
    "likelihood": lambda docs: score_likelihood(docs, F.col("doc_id") == 2),
    "near copies": near_duplicate_groups,
}
STAGES = {
    name: lambda docs, run=run: run(docs.sparkSession, docs, "")
    for name, run in corpus_pipeline.STAGES
}
ALL_IDS = [row[0] for row in ROWS]
EXPECTED_IDS = {
    "quality_classifier": [1, 1, 2, 5, None],
    "exact_dedup": [2, 4, 5, None],
    "ngram_jaccard_join": [1, 3, 4, 5, None, None],
    "source_mixing": [1, 1, 1, 1, 2, 2, 5, None, None],
}


@pytest.fixture(scope="module")
def results(spark) -> dict:
    """Return futures of each operator's dtypes and rows per table. Planning dominates, so they run concurrently."""
    conflicts = {name: F.lit("own") for name in CONFLICTING_COLUMNS} | {
        "a.b": F.create_map(F.lit(1), F.lit(2))
    }
    tables = {
        kind: spark.createDataFrame(rows, SCHEMA)
        for kind, rows in (("odd", ROWS), ("empty", []))
    }

    def run_operator(operator, docs: DataFrame) -> tuple[list, list]:
        result = operator(docs.withColumns(conflicts))
        return result.dtypes, result.collect()

    with workspace(spark), ThreadPoolExecutor(4) as pool:
        return {
            (name, kind): pool.submit(run_operator, operator, docs)
            for name, operator in (OPERATORS | STAGES).items()
            for kind, docs in tables.items()
        }


@pytest.mark.parametrize("name", OPERATORS | STAGES)
def test_edge_case_rows_yield_expected_ids_and_non_null_outputs(results, name):
    columns, rows = results[name, "odd"].result()
    assert sorted((row.doc_id for row in rows), key=str) == EXPECTED_IDS.get(
        name, ALL_IDS
    )
    nullable_columns = ("doc_id", "text", "lang", "source", "keep_id", "component_id")
    assert all(
        row[column] is not None
        for row in rows
        for column, _ in columns
        if column not in nullable_columns
    )


@pytest.mark.parametrize("name", OPERATORS | STAGES)
def test_empty_input_returns_same_schema_and_no_rows(results, name):
    assert results[name, "empty"].result() == (results[name, "odd"].result()[0], [])


@pytest.mark.parametrize("name", EXPECTED_IDS)
def test_stages_preserve_input_values(results, name):
    _, rows = results[name, "odd"].result()
    assert all(
        row[:4] in ROWS and row[4:] == (*["own"] * len(CONFLICTING_COLUMNS), {1: 2})
        for row in rows
    )


@pytest.mark.parametrize("name", ["fingerprints", "secrets", "personal data"])
def test_scans_avoid_python_udfs_and_shuffles(spark, name):
    assert not re.search(
        "Python|Arrow|Exchange",
        get_executed_plan(OPERATORS[name](documents(spark, [SHORT]))),
    )
