"""Exact Jaccard similarity self-join on word shingles, using parity sketches.

1. Sketch each document in its size bands and collapse identical sets into one equivalence class.
2. Apply a prefix filter. Two linked sets differ in at most `k` segments, so with segments ordered rarest first they
   share one of their first `k + 1`. Most sets have that many unique segments and are pruned, even with boilerplate.
3. For each segment, choose the most typical set with that segment in its prefix as the hub. A hub's neighbourhood is
   every set whose prefix contains one of its segments, and every link lies within some neighbourhood.
4. Compare members with their hub, which resolves a group of near duplicates in linear time. Only the unmatched
   members are then compared with the others, tile by tile. Each comparison filters on the Hamming distance of the
   sketches before verifying against the full sets.

No links are lost to sampling or caps. Shingles are represented by 64-bit hashes.
"""

import hashlib
from collections.abc import Iterator
from fractions import Fraction
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studylake.errors import SettingError
from studylake.llm.batches import from_list_array, map_text, to_list_array
from studylake.llm.documents import (
    document_key,
    select_documents,
    text_or_empty,
    filter_by_keys,
    workspace,
)
from studylake.llm.parity_sketch import SizeBands, intersection_size, shingle_sets
from studylake.operators.graph import connected_components
from studylake.operators.joins import lookup_join, never_broadcast
from studylake.scratch import materialize

SHINGLE_WORDS = 5
THRESHOLD = 0.8
# Approximate maximum number of sets and shingles per block. Each tile compares two blocks.
_BLOCK_SETS = 256
_BLOCK_SHINGLES = 2**20
# Approximate number of links a task contracts at a time, and the corresponding number of Arrow batches.
_CONTRACTED_LINKS = 1_000_000
_CONTRACTED_BATCHES = 100
_SKETCHED_TYPE = """struct<
    n_shingles: bigint, digest: binary, sketches: array<struct<band: int, min_equal: int, segments: array<bigint>>>
>"""


class SimilarityJoin(NamedTuple):
    """Join result: `members` has each row's `doc_id` and `class_id`; `links` has the `similarity` of linked classes."""

    members: DataFrame
    links: DataFrame


def near_duplicate_groups(
    docs: DataFrame, width: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id`, the minimum id in its connected component.

    Each text is ASCII-lowercased and converted to its set of `width`-word shingles. Shorter texts form one shingle,
    and long texts are not truncated. Two documents are linked if their Jaccard similarity is at least `threshold`.
    Null texts and texts with no words have empty sets and no links. Repeated rows are preserved, and `component_id`
    is null only if the component has no other id. Other columns are ignored, and empty input gives empty output.
    """
    groups = _find_duplicate_groups(docs, width, threshold)
    return groups.select(
        "key.doc_id", "n_shingles", F.col("component.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the lowest-id row of each of the `near_duplicate_groups`, unchanged. Repeated rows are returned once."""
    return select_documents(
        docs, _find_duplicate_groups(docs, width, threshold).filter("key = component")
    )


def jaccard_join(
    docs: DataFrame, width: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> SimilarityJoin:
    """Find all links between distinct shingle sets, each identified by its minimum document id.

    Link count is quadratic in group size; `near_duplicate_groups` needs only a few, and handles edge cases the same.
    """
    with workspace(docs.sparkSession) as persist_result:
        search = _SimilaritySearch(docs, width, threshold)
        all_members = search.neighbourhoods.withColumn("label", F.col("node"))
        links = search.compare(all_members, skip_connected=False).select(
            F.least("source", "target").alias("low"),
            F.greatest("source", "target").alias("high"),
            "similarity",
        )
        return SimilarityJoin(
            persist_result(
                search.membership().selectExpr("key.doc_id", "node.doc_id AS class_id")
            ),
            persist_result(
                links.distinct().selectExpr(
                    "low.doc_id AS class_id", "high.doc_id AS other_id", "similarity"
                )
            ),
        )


def _find_duplicate_groups(docs: DataFrame, width: int, threshold: float) -> DataFrame:
    with workspace(docs.sparkSession) as persist_result:
        search = _SimilaritySearch(docs, width, threshold)
        role = F.when(F.col("node") == F.col("hub.node"), "hub").otherwise("member")
        hub_links = search.compare(
            search.neighbourhoods.withColumn("label", role), skip_connected=False
        )

        # Members linked to the same hub in any neighbourhood share a label and do not need to be compared.
        labels = hub_links.groupBy(F.col("target").alias("node")).agg(
            F.max("hub")["node"].alias("label")
        )
        members = search.neighbourhoods.filter(role == "member").join(
            labels, "node", "left"
        )
        members = materialize(members.withColumn("label", F.coalesce("label", "node")))
        member_links = search.compare(members, skip_connected=True)

        components = connected_components(
            _contract_links(hub_links.union(member_links).select("source", "target"))
        )
        rows = lookup_join(search.membership(), components, ["node"], "left")
        return persist_result(
            rows.select(
                "key", "n_shingles", F.coalesce("component", "node").alias("component")
            )
        )


class _SimilaritySearch:
    """Materialized tables for one join. A `node` is a class of identical sets, identified by its minimum key."""

    def __init__(self, docs: DataFrame, width: int, threshold: float):
        if width < 1 or not 0 < threshold <= 1:
            raise SettingError(
                "A shingle needs at least one word, and the threshold must lie above 0 and up to 1."
            )
        self.bands = SizeBands(Fraction(threshold).limit_denominator(10**6))
        texts = docs.select(document_key().alias("key"), text_or_empty().alias("text"))
        sketched = texts.select(
            "key", _compute_sketches(width, self.bands).alias("set")
        )
        self.sketched = materialize(
            sketched.select(
                "key", "set.*", F.monotonically_increasing_id().alias("serial")
            )
        )
        classes = self.sketched.filter("n_shingles > 0").groupBy(
            "digest", "sketches.band", "sketches.min_equal"
        )
        self.classes = materialize(
            classes.agg(
                F.min("key").alias("node"),
                F.min("serial").alias("serial"),
                F.count("*").alias("n_copies"),
            )
        )
        self.neighbourhoods = materialize(
            _find_hub_neighbourhoods(materialize(self._listed_segments()))
        )

        candidate_keys = self.neighbourhoods.select(F.col("node").alias("key"))
        candidates = filter_by_keys(texts, candidate_keys).dropDuplicates(["key"])
        self.sets = materialize(
            candidates.select(
                F.col("key").alias("node"), _compute_shingles(width).alias("shingles")
            )
        )

    def membership(self) -> DataFrame:
        """Return the `key`, `n_shingles` and `node` of every row. Each empty set is its own node."""
        rows = lookup_join(
            self.sketched, self.classes.select("digest", "node"), ["digest"], "left"
        )
        return rows.select("key", "n_shingles", F.coalesce("node", "key").alias("node"))

    def compare(self, members: DataFrame, skip_connected: bool) -> DataFrame:
        """Find links between a neighbourhood's members with different labels, putting its most common label in `target`."""
        bands = self.bands

        def compare_tile(tile: pa.Table) -> pa.Table:
            links = np.array(
                list(_iter_tile_links(tile, bands, skip_connected)), float
            ).reshape(-1, 3)
            sources, targets = (
                tile.select(["node", "hub"]).take(links[:, side].astype(int))
                for side in (0, 1)
            )
            return pa.table(
                {
                    "source": sources["node"],
                    "target": targets["node"],
                    "similarity": links[:, 2],
                    "hub": sources["hub"],
                }
            )

        node_type, hub_type = (
            members.schema[name].dataType.simpleString() for name in ("node", "hub")
        )
        tiles = (
            _tiles(members)
            .join(never_broadcast(self.sets), "node")
            .groupBy("band", "hub", "left", "right")
        )
        schema = (
            f"source {node_type}, target {node_type}, similarity double, hub {hub_type}"
        )
        return materialize(tiles.applyInArrow(compare_tile, schema))

    def _listed_segments(self) -> DataFrame:
        """Return, per node and band, the prefix segments (the `k + 1` rarest) shared with another set, if any."""
        # This is by far the largest row count in the join, so each row carries only two numbers.
        sketch_id = (F.col("serial") * 64 + F.col("band")).alias("sketch_id")
        segments = self.sketched.select("serial", F.inline("sketches")).select(
            sketch_id, _explode_segments()
        )
        counts = materialize(
            segments.groupBy("segment").agg(F.count("*").alias("n")).filter("n > 1")
        )
        # A set's segments are spread across all partitions, so map-side aggregation would not reduce the shuffle.
        repeated = (
            never_broadcast(segments)
            .join(counts, "segment")
            .repartition("sketch_id")
            .groupBy("sketch_id")
        )
        repeated = repeated.agg(
            F.collect_list(F.struct("n", "segment")).alias("repeated")
        )
        nodes = self.classes.select(
            "node", "serial", "n_copies", F.inline(F.arrays_zip("band", "min_equal"))
        )
        shared = F.sort_array(
            F.filter("repeated", lambda entry: entry["n"] > F.col("n_copies"))
        )
        nodes = repeated.join(nodes.select("*", sketch_id), "sketch_id").withColumn(
            "shared", shared
        )
        prefix_length = F.size("shared") - F.col("min_equal") + 1
        typicality = F.aggregate("shared.n", F.lit(0.0), lambda total, n: total + n)
        return nodes.filter(prefix_length > 0).select(
            "band",
            "node",
            typicality.alias("typicality"),
            F.slice("shared.segment", 1, prefix_length).alias("segments"),
        )


def _compute_sketches(width: int, bands: SizeBands) -> Column:
    def sketch_texts(texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts, width)
        band_ranges = [bands.bands_of(len(shingles)) for shingles in sets]
        entries = [
            (shingles, band)
            for shingles, band_range in zip(sets, band_ranges)
            for band in band_range
        ]
        sketches = pa.StructArray.from_arrays(
            [
                pa.array([band for _, band in entries], pa.int32()),
                pa.array(
                    [
                        bands.min_equal_segments(len(shingles), band)
                        for shingles, band in entries
                    ],
                    pa.int32(),
                ),
                to_list_array(
                    [bands.segment_keys(*entry) for entry in entries], np.int64
                ),
            ],
            ["band", "min_equal", "segments"],
        )
        return pa.StructArray.from_arrays(
            [
                pa.array(map(len, sets), pa.int64()),
                pa.array(
                    [hashlib.sha256(shingles).digest()[:16] for shingles in sets],
                    pa.binary(),
                ),
                pa.ListArray.from_arrays(
                    np.cumsum([0, *map(len, band_ranges)], dtype=np.int32), sketches
                ),
            ],
            ["n_shingles", "digest", "sketches"],
        )

    return map_text(F.col("text"), sketch_texts, _SKETCHED_TYPE)


def _compute_shingles(width: int) -> Column:
    return map_text(
        F.col("text"),
        lambda texts: to_list_array(shingle_sets(texts, width), np.int64),
        "array<bigint>",
    )


def _explode_segments() -> Column:
    return F.explode("segments").alias("segment")


def _find_hub_neighbourhoods(prefixes: DataFrame) -> DataFrame:
    """Return, per `band` and `hub`, every `node` whose prefix has one of the hub's segments, including the hub."""
    postings = prefixes.select("band", "node", "typicality", _explode_segments())
    hubs = postings.groupBy("segment", "band").agg(
        F.max(F.struct("typicality", "node")).alias("hub")
    )
    return (
        lookup_join(postings, hubs, ["segment", "band"], "left")
        .select("band", "hub", "node")
        .distinct()
    )


def _tiles(members: DataFrame) -> DataFrame:
    """Assign each member to a `block` and replicate it to every tile (`left`, `right`) that includes that block.

    Members with a neighbourhood's most common label are passive: their blocks come last and pair only with active ones.
    """
    label_counts = members.groupBy("band", "hub", "label").count()
    sizes = label_counts.groupBy("band", "hub").agg(
        F.sum("count").alias("n"), F.max(F.struct("count", "label")).alias("top")
    )
    n_active = F.col("n") - F.col("top.count")
    is_active = F.col("label") != F.col("top.label")
    sets_per_block = F.least(
        F.lit(_BLOCK_SETS), F.ceil(_BLOCK_SHINGLES / F.pow(2.0, "band"))
    )
    active_blocks = F.ceil(n_active / sets_per_block)
    passive_blocks = F.ceil(F.col("top.count") / sets_per_block)
    node_hash = F.xxhash64("node")
    return (
        lookup_join(members, sizes.filter(n_active > 0), ["band", "hub"])
        .withColumn(
            "block",
            F.when(is_active, F.pmod(node_hash, active_blocks)).otherwise(
                active_blocks + F.pmod(node_hash, passive_blocks)
            ),
        )
        .withColumn(
            "partner",
            F.explode(
                F.sequence(
                    F.lit(0), active_blocks + is_active.cast("int") * passive_blocks - 1
                )
            ),
        )
        .filter((F.col("block") != F.col("partner")) | (n_active > 1))
        .select(
            *["band", "hub", "block", "node", F.col("label").cast("string")],
            F.least("block", "partner").alias("left"),
            F.greatest("block", "partner").alias("right"),
        )
    )


def _iter_tile_links(
    tile: pa.Table, bands: SizeBands, skip_connected: bool
) -> Iterator[tuple[int, int, float]]:
    """Yield the row indices and similarity of each link in the tile. With `skip_connected`, each link merges two labels."""
    sets = [shingles.view(np.uint64) for shingles in from_list_array(tile["shingles"])]
    sizes = np.array([len(shingles) for shingles in sets])
    sketches = np.stack(
        [bands.sketch(shingles, tile["band"][0].as_py()) for shingles in sets]
    )
    labels = (
        tile["label"].combine_chunks().dictionary_encode().indices.to_numpy().copy()
    )
    blocks = tile["block"].to_numpy()
    left, right = (
        np.flatnonzero(blocks == tile[side][0].as_py()) for side in ("left", "right")
    )

    for i in left:
        candidates = right[
            (labels[right] != labels[i]) & ((blocks[right] != blocks[i]) | (right > i))
        ]
        distances = np.bitwise_count(sketches[candidates] ^ sketches[i]).sum(
            axis=1, dtype=np.int64
        )
        for j in candidates[bands.is_within(distances, sizes[i] + sizes[candidates])]:
            if labels[j] == labels[i]:
                continue
            n_shared = intersection_size(sets[i], sets[j])
            total_size = sizes[i] + sizes[j]
            if bands.is_within(total_size - 2 * n_shared, total_size):
                yield i, j, n_shared / (total_size - n_shared)
                if skip_connected:
                    labels[labels == labels[j]] = labels[i]


def _contract_links(links: DataFrame) -> DataFrame:
    """Contract each partition's links into star graphs, preserving the connected components."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch_group in batched(batches, _CONTRACTED_BATCHES):
            endpoints = pa.concat_arrays(
                [batch[side] for side in ("source", "target") for batch in batch_group]
            )
            keys = np.column_stack(
                [field.cast(pa.int64()).fill_null(0) for field in endpoints.flatten()]
            )
            _, first_indices, node_ids = np.unique(
                keys, axis=0, return_index=True, return_inverse=True
            )
            roots = _label_components(node_ids.reshape(2, -1), len(first_indices))
            yield pa.record_batch(
                {
                    "source": endpoints.take(first_indices),
                    "target": endpoints.take(first_indices[roots]),
                }
            )

    return links.coalesce(links.count() // _CONTRACTED_LINKS + 1).mapInArrow(
        contract_partition, links.schema
    )


def _label_components(endpoints: np.ndarray, n_nodes: int) -> np.ndarray:
    """Label each node with the minimum node id in its component, using tree hooking and pointer jumping."""
    parents = np.arange(n_nodes)
    while (parents[endpoints[0]] != parents[endpoints[1]]).any():
        np.minimum.at(
            parents, parents[endpoints].max(axis=0), parents[endpoints].min(axis=0)
        )
        while (parents != parents[parents]).any():
            parents = parents[parents]
    return parents
