"""Collaboration graph analysis and trial similarity search.

Two organizations share an edge if one leads a study that lists the other as a collaborator.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studylake.functions.text import sorted_distinct_lower, sorted_distinct
from studylake.operators import graph
from studylake.operators.joins import lookup_join
from studylake.operators.similarity import find_nearest_neighbours
from studylake.scratch import materialize


class CollaborationGraph(NamedTuple):
    """Graph of `organizations` (node, n_led) and bidirectional `links` (source, target, weight as a study count)."""

    organizations: DataFrame
    links: DataFrame


def build_collaboration_graph(silver: DataFrame) -> CollaborationGraph:
    """Build the graph by counting (lead sponsor, participant) pairs in a single pass over the studies."""
    participants = sorted_distinct(
        F.array_append("collaborators.name", F.col("lead_sponsor_name"))
    )
    pairs = silver.select(
        F.col("lead_sponsor_name").alias("source"),
        F.explode(participants).alias("target"),
    )
    pairs = materialize(pairs.groupBy("source", "target").count())
    n_led = F.when(F.col("source") == F.col("target"), F.col("count")).otherwise(0)
    edges = graph.symmetrize_edges(pairs.filter(F.col("source") != F.col("target")))
    return CollaborationGraph(
        organizations=pairs.groupBy(F.col("target").alias("node")).agg(
            F.sum(n_led).alias("n_led")
        ),
        links=edges.groupBy("source", "target").agg(F.sum("count").alias("weight")),
    )


def find_collaboration_components(network: CollaborationGraph) -> DataFrame:
    """Return each organization's connected component (labeled by its minimum node), component size and degree."""
    organizations, edges = network
    components = graph.connected_components(edges)
    component_sizes = components.groupBy(F.col("component").alias("network")).agg(
        (F.count("*") + 1).alias("network_size")
    )
    degrees = edges.groupBy(F.col("source").alias("node")).agg(
        F.count("*").alias("n_partners")
    )
    labeled_nodes = (
        organizations.join(components, "node", "left")
        .join(degrees, "node", "left")
        .withColumn("network", F.coalesce("component", "node"))
    )
    return (
        lookup_join(labeled_nodes, component_sizes, ["network"], "left")
        .fillna({"network_size": 1, "n_partners": 0})
        .select(
            F.col("node").alias("organization"), "network", "network_size", "n_partners"
        )
    )


def rank_organizations(
    network: CollaborationGraph, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each organization's weighted degree and PageRank, weighting edges by the number of joint studies."""
    organizations, edges = network
    ranked = graph.page_rank(organizations.select("node"), edges, iterations, damping)
    return ranked.withColumnRenamed("node", "organization")


def collaboration_distance(network: CollaborationGraph) -> DataFrame:
    """Compute each organization's shortest-path distance and predecessor from the sponsor leading the most studies."""
    organizations, edges = network
    source_node = (
        organizations.filter(F.col("n_led") > 0)
        .orderBy(F.desc("n_led"), "node")
        .limit(1)
    )
    paths = graph.shortest_paths(source_node, edges)
    return organizations.join(paths, "node", "left").select(
        F.col("node").alias("organization"), "hops", "via"
    )


def find_similar_trials(
    silver: DataFrame, k: int = 5, threshold: float = 0.6, min_terms: int = 3
) -> DataFrame:
    """Find each study's `k` most similar studies by shared conditions, keywords and interventions."""
    terms = sorted_distinct_lower(
        F.concat("conditions", "keywords", "interventions.name")
    )
    study_terms = materialize(
        silver.select(F.col("nct_id").alias("item"), terms.alias("terms"))
    )
    neighbours = find_nearest_neighbours(
        study_terms.filter(F.array_size("terms") >= min_terms), k, threshold
    )
    return neighbours.withColumnsRenamed(
        {"item": "nct_id", "neighbour": "similar_nct_id"}
    )
