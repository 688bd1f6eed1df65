"""Graph algorithms implemented as iterative joins.

A graph is a DataFrame of `edges` with `source` and `target` columns. No step collects a node's neighbours, so the
cost of a high-degree node is proportional to its edge count. Every iteration is written to shared storage.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studylake.operators.joins import lookup_join
from studylake.scratch import materialize, create_scratch_folder

_PAGE_RANK_CHECKPOINT_INTERVAL = 5


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return every edge in both directions, preserving its other columns."""
    directions = F.array(
        F.struct("source", "target"),
        F.struct(F.col("target").alias("source"), F.col("source").alias("target")),
    )
    return edges.select(
        *[name for name in edges.columns if name not in ("source", "target")],
        F.inline(directions),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with the minimum node id in its `component`. The minimum nodes themselves are omitted.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014), which collapse a path of any length in a logarithmic number of iterations.
    """
    pairs = edges.select(
        F.greatest("source", "target").alias("high"),
        F.least("source", "target").alias("low"),
    )
    pairs = materialize(pairs.filter(F.col("high") != F.col("low")).distinct())
    while not _is_star_forest(pairs):
        pairs = materialize(_small_star(_large_star(pairs)))
    return pairs.selectExpr("high AS node", "low AS component")


def _find_min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    """Return the minimum neighbour (`least`) of each node that has a smaller one, with the node in `node_col`."""
    return edges.groupBy(F.col("high").alias(node_col)).agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    joined = lookup_join(edges, _find_min_neighbours(edges, "low"), ["low"], "left")
    return joined.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = lookup_join(edges, _find_min_neighbours(edges, "high"), ["high"])
    return joined.select(new_high.alias("high"), F.col("least").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if every node with a smaller neighbour has no other neighbour."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        ((F.max("is_high") == 1) & (F.count("*") > 1)).alias("is_unsettled")
    )
    return nodes.filter("is_unsettled").isEmpty()


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Return each `node` with its `strength` (total edge `weight`) and weighted PageRank `score`.

    `edges` must contain each edge once in each direction. Isolated nodes distribute their score across all nodes.
    They always share the same score, so it is tracked as a scalar instead of as rows.
    """
    strengths = edges.groupBy(F.col("source").alias("node")).agg(
        F.sum("weight").alias("strength")
    )
    nodes = materialize(nodes.join(strengths, "node", "left").fillna(0, "strength"))
    n_nodes, n_isolated = nodes.agg(
        F.count("*"), F.count_if(F.col("strength") == 0)
    ).first()
    n_nodes = max(n_nodes, 1)
    transition_weight = damping * F.col("weight") / F.col("strength")
    transitions = lookup_join(
        edges.withColumnRenamed("source", "node"), nodes, ["node"]
    )
    transitions = materialize(
        transitions.select("node", "target", transition_weight.alias("part"))
    )

    # Every node receives the base score regardless of its edges; isolated nodes receive nothing else.
    base_score = 1 / n_nodes
    scores = nodes.select("node", F.lit(base_score).alias("score"))
    for iteration in range(1, iterations + 1):
        base_score = (1 - damping + damping * n_isolated * base_score) / n_nodes
        contribs = lookup_join(transitions, scores, ["node"]).selectExpr(
            "target AS node", "part * score AS amount"
        )
        scores = contribs.groupBy("node").agg(
            (F.sum("amount") + base_score).alias("score")
        )
        if iteration % _PAGE_RANK_CHECKPOINT_INTERVAL == 0:
            scores = materialize(scores)
    return nodes.join(scores, "node", "left").fillna(base_score, "score")


def shortest_paths(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each `node` reachable from `start_nodes`, its distance in `hops` and its smallest predecessor (`via`).

    Uses breadth-first search. `edges` must contain both directions, so neighbours are at most one level apart and
    each new level is checked against only the last two instead of all visited nodes. Edges are written once,
    bucketed by source, and each hop reads only its frontier's buckets (a single bucket when following a chain).
    """
    spark = edges.sparkSession
    folder = create_scratch_folder(spark, "paths")
    bucket = F.pmod(
        F.xxhash64("source"), F.lit(int(spark.conf.get("spark.sql.shuffle.partitions")))
    ).cast("int")
    edges = edges.select("source", "target", bucket.alias("bucket"))
    edges.hint("rebalance", "bucket").write.parquet(
        f"{folder}/links", partitionBy="bucket"
    )
    edges = spark.read.schema(edges.schema).parquet(f"{folder}/links")

    level = start_nodes.select(
        "node", F.lit(0).alias("hops"), F.lit(None).cast("string").alias("via")
    )
    reader = spark.read.schema(level.schema).option("recursiveFileLookup", True)
    previous_level = level.limit(0)
    for hops in count():
        level.write.parquet(f"{folder}/levels/{hops}")
        level = reader.parquet(f"{folder}/levels/{hops}")
        frontier = level.selectExpr("node AS source", "hops + 1 AS hops")
        if not (buckets := frontier.agg(F.collect_set(bucket)).first()[0]):
            return reader.parquet(f"{folder}/levels")
        out_edges = lookup_join(
            edges.filter(F.col("bucket").isin(buckets)), frontier, ["source"]
        )
        # Visited nodes get null hops, which sort first, so the min below discards any new path to them.
        seen = previous_level.union(level).select("node")
        paths = out_edges.selectExpr(
            "target AS node", "hops", "source AS via"
        ).unionByName(seen, allowMissingColumns=True)
        best_paths = paths.groupBy("node").agg(
            F.min(F.struct("hops", "via")).alias("path")
        )
        previous_level = level
        level = best_paths.select("node", "path.*").dropna(subset="hops")


def transitive_closure(edges: DataFrame) -> DataFrame:
    """Return every `source` and `target` connected by a directed path. Each iteration doubles the path length."""
    closure = materialize(edges.distinct())
    previous_count = None
    while previous_count != (previous_count := closure.count()):
        prefixes = closure.selectExpr("source", "target AS middle")
        extended = lookup_join(
            prefixes, closure.selectExpr("source AS middle", "target"), ["middle"]
        ).drop("middle")
        closure = materialize(closure.unionByName(extended).distinct())
    return closure
