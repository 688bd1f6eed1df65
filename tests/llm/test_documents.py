import pytest
from pyspark.sql import functions as F

from studylake.llm.documents import document_key, filter_by_keys
from tests.llm.support import SCHEMA
from tests.support.compare import assert_rows


@pytest.mark.parametrize(
    "bitmap_rows", [1, 2**18], ids=["full bitmap", "sparse bitmap"]
)
def test_filter_by_keys_returns_exact_matches(
    spark, as_if_large, monkeypatch, bitmap_rows
):
    monkeypatch.setattr("studylake.llm.documents._BITMAP_ROWS", bitmap_rows)
    expected = [
        (None, None),
        (1, "twice"),
        (1, "twice"),
        *[(doc_id, "some") for doc_id in range(-200, 200)],
    ]
    excluded = [(None, "other"), *[(doc_id, "other") for doc_id in range(500)]]
    docs_df = spark.createDataFrame(
        [(*pair, None, None) for pair in expected + excluded], SCHEMA
    )
    keyed_df = docs_df.select(document_key().alias("key"), "doc_id", "text")
    keys_df = keyed_df.filter(~F.col("text").eqNullSafe("other")).select("key")
    assert_rows(filter_by_keys(keyed_df, keys_df).drop("key"), expected)
    assert filter_by_keys(keyed_df, keys_df.limit(0)).isEmpty()
