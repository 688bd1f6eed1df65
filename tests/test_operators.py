"""Test the generic operators against reference implementations, using synthetic data with one hot key."""

import random
from collections import defaultdict
from itertools import combinations, pairwise, product
from unittest.mock import Mock

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from studylake.operators import graph, ordered, similarity
from studylake.operators.joins import lookup_join
from studylake.operators.ordered import (
    RunningMax,
    OrderedGroups,
    Lag,
    RunningSum,
    composite_sort_key,
    with_row_number,
)
from studylake.operators.ranking import top_k_per_key
from studylake.operators.similarity import find_nearest_neighbours
from studylake.operators.spelling import with_edit_signatures
from studylake.scratch import materialize
from studylake.session import session_settings
from tests.brute_force import networks as brute_force
from tests.support.compare import assert_rows, get_executed_plan


def make_skewed_df(spark, n_rows: int):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 500)
    return spark.range(n_rows, numPartitions=8).select(key.alias("key"), "id")


def test_ordered_groups_match_native_window_functions(spark, as_if_large):
    rng = random.Random(0)
    positions = rng.sample(range(-100, 100), 150) + [
        10**15 + offset for offset in range(150)
    ]
    data = [
        (
            rng.choice(["hot", "hot", None, str(pos % 40)]),
            pos,
            rng.choice([None, *range(9)]),
        )
        for pos in positions
    ]
    df = spark.createDataFrame(data, "key string, place bigint, value int")
    window = Window.partitionBy("key").orderBy("place")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = df.select(
        "*",
        F.sum("value").over(preceding),
        F.max("value").over(preceding),
        F.lag("value").over(window),
    )
    aggregates = {
        "total": RunningSum("value"),
        "greatest": RunningMax("value"),
        "previous": Lag("value"),
    }
    assert_rows(
        OrderedGroups(df, ["key"], "place").look_back(df, **aggregates),
        expected_df.collect(),
    )


def test_hot_key_is_distributed_across_partitions(spark, as_if_large):
    df = make_skewed_df(spark, 3000)
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, shuffle_conf):
        running_counts_df = OrderedGroups(df, ["key"], "id").look_back(
            df, n=RunningSum(F.lit(1))
        )
        partition_stats = (
            running_counts_df.groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.max("n"))
            .collect()
        )
    assert max(row[1] for row in partition_stats) < 3000 / 8
    assert max(row[2] for row in partition_stats) == df.filter("key = 0").count() - 1


def test_row_numbers_follow_string_order_across_slices(spark, as_if_large):
    names = sorted("".join(chars) for chars in product('aB"ﬁ😀', repeat=3))
    df = spark.createDataFrame([(name,) for name in reversed(names)], "name string")
    assert_rows(
        with_row_number(df, "name", "number", after=2**40),
        zip(names, range(2**40 + 1, 2**41)),
    )


@pytest.mark.parametrize("slice_rows", ["1", "7", "5000"])
def test_consecutive_rows_are_paired_exactly_once_across_slices(spark, slice_rows):
    sort_keys = sorted(
        bytes(octets)
        for length in range(4)
        for octets in product([0, 34, 127, 128, 255], repeat=length)
    )
    df = spark.createDataFrame(list(enumerate(sort_keys))[::-1], "id int, place binary")
    with session_settings(spark, {ordered.SLICE_ROWS_SETTING: slice_rows}):
        pairs_df = ordered.with_previous_row(df, "place", ["id"])
        assert ordered.with_previous_row(df.limit(0), "place", ["id"]).isEmpty()
    assert_rows(
        pairs_df.selectExpr("previous.id AS before", "id"),
        pairwise(range(len(sort_keys))),
    )


def test_consecutive_row_pairs_are_distributed_across_partitions(spark, as_if_large):
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, shuffle_conf):
        pairs_df = ordered.with_previous_row(spark.range(3000), "id", ["id"])
        partition_sizes = [
            n for _, n in pairs_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 2999 and max(partition_sizes) < 3000 / 8


def test_composite_sort_key_orders_by_string_then_number(spark):
    pairs = list(
        product(["", "r", "r ", "r1", "é"], [-(2**63), -10, -9, 0, 9, 10, 2**63 - 1])
    )
    df = spark.createDataFrame(pairs[::-1], "run string, number bigint")
    assert [
        tuple(row) for row in df.orderBy(composite_sort_key("run", "number")).collect()
    ] == pairs


def test_lookup_join_splits_skewed_partition_when_joining_to_own_aggregate(
    spark, as_if_large
):
    df = make_skewed_df(spark, 60_000)
    skew_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with session_settings(spark, skew_conf):
        assert "skew=true" not in get_executed_plan(
            df.join(df.groupBy("key").count(), "key")
        )
        assert "skew=true" in get_executed_plan(
            lookup_join(df, df.groupBy("key").count(), ["key"])
        )


def test_top_k_per_key_applies_limit_before_shuffle(spark):
    top_k_df = top_k_per_key(make_skewed_df(spark, 900), ["key"], 2, F.desc("id"))
    assert "row_number(), 2, Partial" in get_executed_plan(top_k_df)
    assert_rows(top_k_df.filter("key = 0"), [(0, 897, 1), (0, 894, 2)])


def test_connected_components_of_long_chain_and_star_graph(spark):
    chain = [f"c{i}" for i in random.Random(0).sample(range(300), 300)]
    edges = [
        *pairwise(chain),
        *[("hub", f"a{i}") for i in range(150)],
        ("x", "y"),
        ("y", "x"),
        ("z", "z"),
    ]
    adjacency = defaultdict(set)
    for source, target in edges:
        adjacency[source].add(target)
        adjacency[target].add(source)
    expected = [
        (node, min(component))
        for node, component in brute_force.components(adjacency).items()
        if node != min(component)
    ]
    assert_rows(
        graph.connected_components(
            spark.createDataFrame(edges, "source string, target string")
        ),
        expected,
    )


def test_shortest_paths_break_ties_by_smallest_predecessor(spark):
    edges = list(map(tuple, ["ob", "oa", "ab", "ac", "bc", "cd", "xy"]))
    edges_df = spark.createDataFrame(edges, "source string, target string")
    paths_df = graph.shortest_paths(
        spark.createDataFrame([("o",)], "node string"), graph.symmetrize_edges(edges_df)
    )
    assert_rows(
        paths_df,
        [("o", 0, None), ("a", 1, "o"), ("b", 1, "o"), ("c", 2, "a"), ("d", 3, "c")],
    )


def test_shortest_paths_on_long_chain_leave_no_union_in_plan(spark):
    chain = [f"c{i}" for i in range(25)]
    edges_df = graph.symmetrize_edges(
        spark.createDataFrame(pairwise(chain), "source string, target string")
    )
    paths_df = graph.shortest_paths(
        spark.createDataFrame([("c0",)], "node string"), edges_df
    )
    assert_rows(paths_df, zip(chain, range(25), [None, *chain]))
    assert "Union" not in get_executed_plan(paths_df)


def test_strings_share_signature_iff_within_one_edit(spark):
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in product("a😀 ", repeat=length)
    ]
    signatures_df = with_edit_signatures(
        spark.createDataFrame([(text,) for text in texts], "text string"), "text"
    )
    groups = signatures_df.groupBy("signature").agg(F.collect_set("text")).collect()
    actual_pairs = {
        pair for group in groups for pair in combinations(sorted(group[1]), 2)
    }
    assert actual_pairs == {
        pair
        for pair in combinations(sorted(texts), 2)
        if brute_force.within_one_edit(*pair)
    }


@pytest.mark.parametrize("threshold", [0.6, 0.35])
def test_nearest_neighbours_are_exact_for_small_sets_and_approximate_for_large_sets(
    spark, threshold
):
    rng = random.Random(0)
    vocabulary = [f"t{i}" for i in range(45)]
    base_sets = [
        rng.sample(vocabulary, size)
        for size in (1, 3, 4, 6, 9, 10, 11, 12, 16, 30, 13, 14)
    ]
    term_sets = {f"copy{i:03d}": set(base_sets[7]) for i in range(100)}
    for i in range(200):
        sampled_terms = {term for term in rng.choice(base_sets) if rng.random() < 0.85}
        term_sets[f"item{i:03d}"] = sampled_terms | {
            rng.choice([*vocabulary[:8], f"own{i}"])
        }
    items_df = spark.createDataFrame(
        [(item, list(terms)) for item, terms in term_sets.items()], ["item", "terms"]
    )
    brute_force.assert_approximate_neighbors(
        find_nearest_neighbours(items_df, 3, threshold),
        term_sets,
        3,
        threshold,
        share=0.99,
    )
    small_sets = {item: terms for item, terms in term_sets.items() if len(terms) <= 9}
    neighbours_df = find_nearest_neighbours(
        items_df.filter("size(terms) <= 9"), 3, threshold
    )
    assert_rows(
        neighbours_df, brute_force.find_nearest_neighbors(small_sets, 3, threshold)
    )


def test_large_near_duplicate_sets_avoid_all_pairs_comparison(spark, monkeypatch):
    base_terms = {f"t{i}" for i in range(14)}
    term_sets = {
        f"item{i:03d}": base_terms
        | {f"a{i // 2}", f"b{i // 3}", *[f"c{i % 200}"] * (i % 2)}
        for i in range(600)
    }
    items_df = spark.createDataFrame(
        [(item, list(terms)) for item, terms in term_sets.items()], ["item", "terms"]
    )
    scoring_spy = Mock(wraps=similarity._best_members)
    monkeypatch.setattr(similarity, "_best_members", scoring_spy)
    brute_force.assert_approximate_neighbors(
        find_nearest_neighbours(items_df, 5, 0.6), term_sets, 5, 0.6, share=0.99
    )
    _, candidates_df, *_ = scoring_spy.call_args.args
    assert candidates_df.count() <= (2 * similarity._N_ORDERS + 6) * len(term_sets)


def test_candidate_count_scales_linearly_for_large_sets_with_skewed_terms(
    spark, monkeypatch
):
    rng = random.Random(0)
    scoring_spy = Mock(wraps=similarity._best_members)
    candidate_counts = []
    monkeypatch.setattr(similarity, "_best_members", scoring_spy)
    for n_items in (2000, 1000):
        samples = [
            sorted(range(1, 301), key=lambda term: rng.expovariate(term**-1.7))[:16]
            for _ in range(n_items)
        ]
        term_sets = {
            f"item{i}": set(map(str, terms)) for i, terms in enumerate(samples)
        }
        items_df = spark.createDataFrame(
            [(item, list(terms)) for item, terms in term_sets.items()],
            ["item", "terms"],
        )
        neighbours_df = find_nearest_neighbours(items_df, 5, 0.6)
        candidate_counts.append(scoring_spy.call_args.args[1].count())
    assert (
        candidate_counts[0] <= 2.2 * candidate_counts[1] and not neighbours_df.isEmpty()
    )
    brute_force.assert_approximate_neighbors(
        neighbours_df, term_sets, 5, 0.6, share=0.9
    )


def test_dissimilar_large_sets_skip_term_lookup_and_orderings_are_not_materialized(
    spark, monkeypatch
):
    rng = random.Random(0)
    join_spy = Mock(wraps=lookup_join)
    materialize_spy = Mock(wraps=materialize)
    vocabulary = [f"t{i}" for i in range(300)]
    term_sets = {f"item{i}": set(rng.sample(vocabulary, 16)) for i in range(300)}
    # Each pair shares 12 of its 20 distinct terms, so its Jaccard similarity is exactly at the threshold.
    for i in range(20):
        terms = rng.sample(vocabulary, 20)
        term_sets |= {f"twin{i}a": set(terms[:16]), f"twin{i}b": set(terms[4:])}
    items_df = spark.createDataFrame(
        [(item, list(terms)) for item, terms in term_sets.items()], ["item", "terms"]
    )
    monkeypatch.setattr(similarity, "lookup_join", join_spy)
    for module in (similarity, ordered):
        monkeypatch.setattr(module, "materialize", materialize_spy)
    assert_rows(
        find_nearest_neighbours(items_df, 5, 0.6),
        brute_force.find_nearest_neighbors(term_sets, 5, 0.6),
    )
    (n_lookups,) = [
        call.args[0].count()
        for call in join_spy.call_args_list
        if call.args[2] == ["other"]
    ]
    n_materialized = sum(
        call.args[0].count() for call in materialize_spy.call_args_list
    )
    assert n_lookups <= 2 * len(term_sets) and n_materialized <= 3 * len(term_sets)
