import random
from fractions import Fraction
from itertools import combinations, product

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from studylake.llm import exact_dedup, queries
from studylake.llm import jaccard_join as joins
from studylake.llm.exact_dedup import drop_duplicates, mark_duplicates
from studylake.llm.parity_sketch import SizeBands, shingle_sets
from tests.llm.support import SCHEMA, column, documents, apply_random_edits, random_text
from tests.support.compare import assert_rows
from tests.support.failures import fail_first_task_attempts


@pytest.mark.parametrize("name", ["exact_duplicates", "near_duplicates"])
def test_reports_match_reference_sql(spark, data_root, name):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_root}/sf0.01/documents.parquet").create_view(
            "documents"
        )
        expected = conn.sql(getattr(queries, f"{name.upper()}_SQL"))
        actual_df = getattr(queries, name)(spark, f"{data_root}/sf0.01")
        assert actual_df.columns == expected.columns
        assert_rows(actual_df, expected.fetchall())


def test_exact_dedup_distinguishes_short_texts_when_frequent_blocks_are_split(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(exact_dedup, "_LEAST_RUN_ROWS", 50)
    texts = ["".join(letters) for n in range(8) for letters in product("ab", repeat=n)]
    texts += (
        [text.upper() for text in texts[::3]]
        + ["abab"] * 150
        + [None, "é", "É", "Aé", "aé", "a\0", "a "]
    )
    normalized = [(text or "").encode().lower() for text in texts]
    keep_ids = {text: doc_id for doc_id, text in enumerate(normalized)}
    expected = [
        (n, keep_ids[text], normalized.count(text), n == keep_ids[text])
        for n, text in enumerate(normalized)
    ]
    marked_df = mark_duplicates(
        fail_first_task_attempts(documents(spark, texts)), block_bytes=2
    )
    assert_rows(marked_df.select("doc_id", "keep_id", "group_size", "kept"), expected)


def test_exact_dedup_handles_duplicate_and_null_ids(spark):
    pairs = [(1, "a"), (2, "A"), (2, "A"), (2, "b"), (None, "b"), (None, "c")]
    docs_df = spark.createDataFrame([(*pair, None, None) for pair in pairs], SCHEMA)
    marks = [
        (2, 3, False),
        (2, 3, True),
        (2, 3, True),
        (2, 2, True),
        (2, 2, False),
        (None, 1, True),
    ]
    assert_rows(
        mark_duplicates(docs_df).drop("lang", "source"),
        [pair + mark for pair, mark in zip(pairs, marks)],
    )
    assert_rows(
        drop_duplicates(docs_df).select("doc_id", "text"),
        [(2, "A"), (2, "b"), (None, "c")],
    )


@given(
    st.sets(st.integers(0, 300), min_size=1),
    st.sets(st.integers(0, 300), max_size=4),
    st.integers(1, 20),
)
def test_sketches_have_no_false_negatives(left, sym_diff, threshold_numerator):
    bands = SizeBands(Fraction(threshold_numerator, 20))
    right = left ^ sym_diff
    sets = shingle_sets(
        pa.array([" ".join(map(str, side)) for side in (left, right)]), 1
    )
    is_similar = Fraction(len(left & right), len(left | right)) >= bands.threshold
    assert bands.is_within(len(sym_diff), len(left) + len(right)) == is_similar
    if is_similar:
        band = min(map(len, sets)).bit_length()
        assert np.bitwise_count(
            bands.sketch(sets[0], band) ^ bands.sketch(sets[1], band)
        ).sum() <= len(sym_diff)
        n_equal = (
            bands.segment_keys(sets[0], band) == bands.segment_keys(sets[1], band)
        ).sum()
        assert all(
            band in bands.bands_of(len(s))
            and n_equal >= bands.min_equal_segments(len(s), band)
            for s in sets
        )


def make_near_duplicate_texts() -> list[str | None]:
    """Generate near-duplicate clusters and chains at varied text lengths, texts sharing a passage, and short texts."""
    rng = random.Random(1)
    texts = [
        None,
        "",
        " \n",
        "",
        "a",
        "A",
        "a b",
        "a\tb ",
        "b a",
        "É",
        "é",
        "x " * 9,
        "x " * 30,
    ]
    for n_words in (12, 34, 67, 130, 260):
        base = variant = random_text(rng, n_words)
        texts += [
            apply_random_edits(rng, base, rng.randint(0, 1 + n_words // 30))
            for _ in range(40)
        ]
        texts += [
            variant := apply_random_edits(rng, variant, 1 + n_words // 60)
            for _ in range(15)
        ]
    passage = random_text(rng, 60)
    texts += [f"{passage} {random_text(rng, n % 30)}" for n in range(60)]
    rng.shuffle(texts)
    return texts


def brute_force_similar_pairs(
    texts: list[str | None], width: int, threshold: float
) -> tuple[list[set], list[tuple]]:
    tokenized = [(text or "").encode().lower().split() for text in texts]
    sets = [
        {tuple(w[i : i + width]) for i in range(max(len(w) - width + 1, bool(w)))}
        for w in tokenized
    ]
    pairs = [(a, b) for a, b in combinations(range(len(sets)), 2) if sets[a]]
    edges = [(a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b])) for a, b in pairs]
    return sets, [edge for edge in edges if edge[2] >= threshold]


@pytest.mark.parametrize(("width", "threshold"), [(4, 0.85), (2, 0.4)])
def test_near_duplicate_groups_match_brute_force_with_small_tiles(
    spark, as_if_large, monkeypatch, width, threshold
):
    monkeypatch.setattr(joins, "_BLOCK_SETS", 9)
    texts = make_near_duplicate_texts()
    sets, edges = brute_force_similar_pairs(texts, width, threshold)
    components = np.arange(len(texts))
    for src, dst, _ in edges:
        low, high = sorted(components[[src, dst]])
        components[components == high] = low
    actual_df = joins.near_duplicate_groups(
        fail_first_task_attempts(documents(spark, texts)), width, threshold
    )
    assert_rows(actual_df, zip(range(len(texts)), map(len, sets), components.tolist()))


def test_jaccard_join_finds_all_similar_pairs_of_distinct_sets(spark, monkeypatch):
    monkeypatch.setattr(joins, "_BLOCK_SETS", 16)
    texts = make_near_duplicate_texts()
    sets, edges = brute_force_similar_pairs(texts, 5, 0.8)
    classes = [
        sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(sets)
    ]
    joined = joins.jaccard_join(documents(spark, texts))
    assert column(joined.members, "class_id") == classes
    assert_rows(
        joined.links,
        [
            edge
            for edge in edges
            if classes[edge[0]] == edge[0] and classes[edge[1]] == edge[1]
        ],
    )


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    words = random_text(random.Random(2), 200).split()
    texts = [
        " ".join([*words[: n % 200], f"own{n}", *words[n % 200 + 1 :]])
        for n in range(3000)
    ]
    original_tiles, row_counts = joins._tiles, []

    def tiles_spy(*args):
        row_counts.append(original_tiles(*args).count())
        return original_tiles(*args)

    monkeypatch.setattr(joins, "_tiles", tiles_spy)
    assert column(joins.drop_near_duplicates(documents(spark, texts)), "doc_id") == [0]
    hub_pass_count, remaining_count = row_counts
    assert hub_pass_count < 6 * len(texts) and remaining_count == 0


def test_near_dedup_handles_duplicate_and_null_ids(spark):
    pairs = [
        (None, "a"),
        (5, "A"),
        (5, "A"),
        (5, "b"),
        (3, "b "),
        (None, "c"),
        (7, None),
        (8, ""),
    ]
    docs_df = spark.createDataFrame([(*pair, None, None) for pair in pairs], SCHEMA)
    expected = [
        (None, 1, 5),
        (5, 1, 5),
        (5, 1, 5),
        (5, 1, 3),
        (3, 1, 3),
        (None, 1, None),
        (7, 0, 7),
        (8, 0, 8),
    ]
    assert_rows(joins.near_duplicate_groups(docs_df), expected)
