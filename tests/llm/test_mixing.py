import random
from collections import Counter

import pytest

from studylake.errors import SettingError
from studylake.llm.mixing import plan_mix
from studylake.session import session_settings
from tests.llm.support import SCHEMA
from tests.support.compare import assert_rows

SOURCES = ["B", "a", "hot", "small", "\uffff", "𝒳", None]
MULTI_PARTITION_CONF = {
    "spark.sql.shuffle.partitions": "7",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    sources = rng.choices(SOURCES, [3, 3, 9, 1, 3, 3, 3], k=600)
    return spark.createDataFrame(
        [(n, "w\t" * rng.randrange(30), "en", s) for n, s in enumerate(sources)], SCHEMA
    )


@pytest.fixture(scope="module")
def mix(spark, docs):
    with session_settings(spark, MULTI_PARTITION_CONF):
        return plan_mix(docs, (5, 2, 1), budget_ratio=1.5, max_epochs=2)


def redistribute_budget(capacities: dict, weights: dict, budget: float) -> dict:
    shares = {
        source: budget * weight / sum(weights.values())
        for source, weight in weights.items()
    }
    capped = {
        source: capacities[source]
        for source in shares
        if shares[source] > capacities[source]
    }
    remaining = {
        source: weight for source, weight in weights.items() if source not in capped
    }
    return (
        capped
        | redistribute_budget(capacities, remaining, budget - sum(capped.values()))
        if capped
        else shares
    )


def test_redistributes_excess_budget_and_meets_targets(mix):
    rows = mix.report().collect()
    sizes = Counter()
    taken = Counter()
    for row in rows:
        sizes[row.source] += row["size"]
        taken[row.source] += row.taken
    targets = redistribute_budget(
        sizes + sizes, dict(zip(SOURCES, [5, 2, 1] * 3)), 1.5 * sizes.total()
    )
    assert len(rows) == 600 and targets["small"] == 2 * sizes["small"] == taken["small"]
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    assert taken == pytest.approx(targets, abs=30)
    assert all(
        row.taken in (0, row["size"], 2 * row["size"])
        and row.source_size == sizes[row.source]
        for row in rows
    )


def test_stream_uses_fair_queuing_and_stops_at_budget(docs, mix):
    rows = {row.doc_id: row for row in mix.report().collect()}
    queued_words = Counter()
    doc_counts = Counter()
    finish_times = []
    for doc in mix.stream(docs).collect():
        doc_counts[doc.doc_id] += 1
        queued_words[doc.source] += len(doc.text.split())
        finish_times.append(queued_words[doc.source] / rows[doc.doc_id].target)
        assert (doc_counts[doc.doc_id] == 2) == (
            queued_words[doc.source] > rows[doc.doc_id].source_size
        )
    assert finish_times == sorted(finish_times)
    assert all(
        row.taken == doc_counts[doc_id] * row["size"] for doc_id, row in rows.items()
    )
    assert (
        0 <= 1.5 * sum(row["size"] for row in rows.values()) - queued_words.total() < 30
    )


def test_mix_is_independent_of_partitioning(docs, mix):
    assert_rows(
        plan_mix(docs.repartition(5), (5, 2, 1), 1.5, 2).report(),
        mix.report().collect(),
    )


def test_handles_named_weights_and_duplicate_rows(spark):
    rows = [(1, "a b", "en", "x")] * 3 + [
        (2, "c", "en", None),
        (3, "d", "en", "unlisted"),
        (4, None, "en", "x"),
    ]
    docs = spark.createDataFrame(rows, SCHEMA)
    mix = plan_mix(docs, {"x": 4, None: 1}, budget_ratio=5 / 8)
    expected = [
        (1, 4.0, 2),
        (1, 4.0, 2),
        (1, 4.0, 0),
        (2, 1.0, 1),
        (3, 0.0, 0),
        (4, 4.0, 0),
    ]
    assert_rows(mix.report().select("doc_id", "target", "taken"), expected)
    assert [row.doc_id for row in mix.stream(docs).collect()] == [1, 1, 2]


def test_rejects_negative_weights(docs):
    with pytest.raises(SettingError):
        plan_mix(docs, {"a": -1})
