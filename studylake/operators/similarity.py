"""Nearest-neighbour search over sets by Jaccard similarity, in time linear in the number of sets.

1. A term unique to one item can never be shared, so each item is reduced to its size and its "core" of remaining
   terms. Items with the same size and core form an equivalence class, which is searched only once.
2. For short cores, enumerate every subset large enough to be the intersection with a neighbour. Among classes that
   share a subset, those of smallest set size are the most similar to all others, so only those few are matched. A true
   neighbour is always among them for the subset equal to the actual intersection, so results are exact among short cores.
3. Long cores have too many subsets, so only those that omit the rarest terms are enumerated, which finds near-duplicates.
   Comparing adjacent classes in a fixed number of MinHash orderings finds most of the remaining neighbours.
4. A bitmap of each core prunes most of these pairs as they are generated, but never one that meets the threshold.
   The exact similarity of every remaining candidate is computed from its terms.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from studylake.operators.graph import symmetrize_edges
from studylake.operators.joins import lookup_join
from studylake.operators.ordered import with_previous_row
from studylake.operators.ranking import top_k_per_key
from studylake.scratch import materialize

# At a threshold of 0.6, a core of this length generates 130 subsets.
_SHORT_CORE = 9
_N_ORDERS = 48
_HASHES_PER_ORDER = 8


def find_nearest_neighbours(items: DataFrame, k: int, threshold: float) -> DataFrame:
    """For each `item` with its distinct `terms`, find the `k` nearest neighbours with similarity >= `threshold`.

    Returns `item`, `neighbour`, `similarity` and `rank`; ties are broken by neighbour id. Similarities
    are exact, but a neighbour may be missed if either item has a long core.
    """
    if not 0.1 < threshold <= 1:
        raise ValueError("The threshold must be above 0.1 and at most 1.")
    cores = materialize(_build_core_term_sets(items, threshold))
    # A class is represented by its lowest item id, `lead`. Only its first k + 1 members can be returned as neighbours.
    classes = materialize(
        top_k_per_key(cores, ["class_id"], k + 1, "item")
        .groupBy("class_id", "core", "size")
        .agg(F.min("item").alias("lead"), F.collect_list("item").alias("members"))
        .withColumn("length", F.array_size("core"))
    )
    subsets = _enumerate_subsets(classes, threshold).unionByName(
        _enumerate_suffixes(classes, threshold)
    )
    subset_matches = materialize(_match_subsets(subsets, k, threshold))
    candidates = (
        classes.select("lead", F.col("lead").alias("other"))
        .union(subset_matches.select("lead", "other"))
        .withColumn("at_most", F.lit(1.0))
        .unionByName(_find_minhash_candidates(classes, threshold))
    )
    # Keep k + 1 matches per class, because one of them may be a self-match.
    top_matches = _best_members(classes, candidates, k + 1, threshold)
    nearest = F.slice(F.filter("best", lambda x: x["neighbour"] != F.col("item")), 1, k)
    return (
        lookup_join(cores.select("item", "class_id"), top_matches, ["class_id"], "left")
        .select("item", F.posexplode(nearest).alias("index", "near"))
        .select(
            "item",
            "near.neighbour",
            "near.similarity",
            (F.col("index") + 1).alias("rank"),
        )
    )


def _jaccard(intersection_size: Column, size_col: str, other_size_col: str) -> Column:
    return intersection_size / (
        F.col(size_col) + F.col(other_size_col) - intersection_size
    )


def _build_core_term_sets(items: DataFrame, threshold: float) -> DataFrame:
    """Return the `core` (rarest term first), `size` and `class_id` of each item that can meet the threshold."""
    item_terms = items.select(
        "item", F.array_size("terms").alias("size"), F.explode("terms").alias("term")
    )
    shared_term_counts = item_terms.groupBy("term").count().filter(F.col("count") > 1)
    shared_term = F.when(F.col("count").isNotNull(), F.struct("count", "term"))
    return (
        lookup_join(item_terms, shared_term_counts, ["term"], "left")
        .groupBy("item", "size")
        .agg(F.sort_array(F.collect_list(shared_term))["term"].alias("core"))
        .filter(F.array_size("core") / F.col("size") >= threshold)
        .withColumn("class_id", F.unhex(F.md5(F.to_json(F.struct("size", "core")))))
    )


def _build_subset_masks(spark: SparkSession, threshold: float) -> DataFrame:
    """For each short core `length`, build the bit `mask` of every subset that could meet the threshold."""
    mask, length = F.col("mask"), F.col("length")
    return (
        spark.range(2**_SHORT_CORE, numPartitions=1)
        .select(
            F.col("id").alias("mask"),
            F.explode(F.sequence(F.lit(1), F.lit(_SHORT_CORE))).alias("length"),
        )
        .withColumn("shared", F.bit_count(mask))
        .filter(
            (mask < F.pow(F.lit(2), length)) & (F.col("shared") / length >= threshold)
        )
    )


def _enumerate_subsets(classes: DataFrame, threshold: float) -> DataFrame:
    """Return one row per short core and `subset` of `shared` terms, keyed by the XOR of the term hashes."""
    hashes = [
        F.xxhash64(F.get("core", bit)).alias(f"hash{bit}") for bit in range(_SHORT_CORE)
    ]
    subset_hash = F.expr(
        " ^ ".join(f"(hash{bit} * bit_get(mask, {bit}))" for bit in range(_SHORT_CORE))
    )
    # Safe to broadcast: there are fewer than 2 ** (_SHORT_CORE + 1) masks, regardless of the input.
    masks = F.broadcast(_build_subset_masks(classes.sparkSession, threshold))
    return (
        classes.select("lead", "size", "length", *hashes)
        .join(masks, "length")
        .filter(F.col("shared") / F.col("size") >= threshold)
        .select(subset_hash.alias("subset"), "lead", "size", "shared")
    )


def _enumerate_suffixes(classes: DataFrame, threshold: float) -> DataFrame:
    """Return subset rows for long cores, limited to the suffixes left by successively dropping the rarest term."""
    suffix = F.slice("core", -F.col("shared"), F.col("shared"))
    subset_hash = F.aggregate(
        suffix,
        F.lit(0).cast("bigint"),
        lambda acc, term: acc.bitwiseXOR(F.xxhash64(term)),
    )
    return (
        classes.filter(F.col("length") > _SHORT_CORE)
        .withColumn("shared", F.explode(F.sequence(F.lit(1), "length")))
        .filter(F.col("shared") / F.col("size") >= threshold)
        .select(subset_hash.alias("subset"), "lead", "size", "shared")
    )


def _match_subsets(subsets: DataFrame, k: int, threshold: float) -> DataFrame:
    """For each class, find the top `k` `other` classes sharing a subset, ranked by the implied `similarity` lower bound."""
    smallest_classes = (
        top_k_per_key(subsets, ["subset"], k + 1, "size", "lead")
        .groupBy("subset")
        .agg(F.collect_list(F.struct("lead", "size")).alias("smallest"))
        .filter(F.array_size("smallest") > 1)
    )
    # A materialized table is reshuffled for the join, so skewed subsets are split without the extra key of `lookup_join`.
    pairs = (
        subsets.join(materialize(smallest_classes), "subset")
        .select(
            "lead", "size", "shared", F.inline("smallest").alias("other", "other_size")
        )
        .withColumn("similarity", _jaccard(F.col("shared"), "size", "other_size"))
        .filter((F.col("lead") != F.col("other")) & (F.col("similarity") >= threshold))
        .groupBy("lead", "other")
        .agg(F.max("similarity").alias("similarity"))
    )
    return top_k_per_key(pairs, ["lead"], k, F.desc("similarity"), "other")


def _minhash_sort_key() -> Column:
    """Build a binary key that sorts classes by `order`, then their smallest term hashes for it, then `lead`."""

    def hash_term(term: Column) -> Column:
        return F.lpad(
            F.hex(F.shiftrightunsigned(F.xxhash64("order", term), 40)), 6, "0"
        )

    signature = F.rpad(
        F.concat_ws("", F.sort_array(F.transform("core", hash_term))),
        6 * _HASHES_PER_ORDER,
        "0",
    )
    return F.concat(
        F.unhex(F.hex("order")),
        F.unhex(signature),
        F.concat_ws("", "lead").cast("binary"),
    )


def _term_bitmap(terms_col: str) -> Column:
    """Build a 64-bit bitmap by hashing each term to one bit."""
    zero = F.lit(0).cast("bigint")
    one = F.lit(1).cast("bigint")
    bits = F.transform(
        terms_col,
        lambda term: F.call_function("shiftleft", one, F.pmod(F.hash(term), F.lit(64))),
    )
    return F.aggregate(bits, zero, lambda bitmap, bit: bitmap.bitwiseOR(bit))


def _overlap_upper_bound(
    length_col: str, bitmap_col: str, other_bitmap_col: str
) -> Column:
    """Return an upper bound on the terms two cores share. Each bit missing from the other implies a missing term."""
    return F.col(length_col) - F.bit_count(
        F.col(bitmap_col).bitwiseAND(F.bitwise_not(other_bitmap_col))
    )


def _find_minhash_candidates(classes: DataFrame, threshold: float) -> DataFrame:
    """Pair classes adjacent in any of `_N_ORDERS` MinHash orderings, with the similarity upper bound `at_most`.

    More similar sets tend to share a longer prefix. A class has at most two neighbours per ordering, however
    common its prefix is. Cores too short to match a long one are excluded, as are pairs of short cores,
    which subset matching already covers.
    """
    keyed_classes = (
        classes.filter(F.col("length") / (_SHORT_CORE + 1) >= threshold)
        .withColumn("bitmap", _term_bitmap("core"))
        .withColumn("order", F.explode(F.sequence(F.lit(1), F.lit(_N_ORDERS))))
        .select(
            "order",
            "lead",
            "size",
            "length",
            "bitmap",
            _minhash_sort_key().alias("place"),
        )
    )
    max_overlap = F.least(
        _overlap_upper_bound("length", "bitmap", "previous.bitmap"),
        _overlap_upper_bound("previous.length", "previous.bitmap", "bitmap"),
    )
    pairs = (
        with_previous_row(keyed_classes, "place", ["order", "lead"])
        .filter(
            (F.col("order") == F.col("previous.order"))
            & (F.greatest("length", "previous.length") > _SHORT_CORE)
        )
        .withColumn("at_most", _jaccard(max_overlap, "size", "previous.size"))
        .selectExpr("lead AS source", "previous.lead AS target", "at_most")
    )
    return symmetrize_edges(pairs).withColumnsRenamed(
        {"source": "lead", "target": "other"}
    )


def _best_members(
    classes: DataFrame, candidates: DataFrame, n: int, threshold: float
) -> DataFrame:
    """For each class, collect the `n` most similar members of its candidate classes into the sorted array `best`.

    Terms are expensive to shuffle, so they are joined only to candidates whose upper bound `at_most` meets the threshold.
    """
    pairs = (
        candidates.filter(F.col("at_most") >= threshold)
        .select("lead", "other")
        .distinct()
    )
    other_classes = classes.select(
        F.col("lead").alias("other"),
        F.struct("core", "size", "members").alias("theirs"),
    )
    intersection_size = F.array_size(F.array_intersect("core", "theirs.core"))
    # `other` may be skewed, but each `lead` has few candidates, so the ranking can reuse the shuffle on `lead`.
    scored = (
        lookup_join(pairs, other_classes, ["other"])
        .join(classes, "lead")
        .select(
            "lead",
            "class_id",
            _jaccard(intersection_size, "size", "theirs.size").alias("similarity"),
            "theirs.members",
        )
        .filter(F.col("similarity") >= threshold)
        .select(
            "lead", "class_id", F.explode("members").alias("neighbour"), "similarity"
        )
    )
    return (
        top_k_per_key(
            scored, ["lead", "class_id"], n, F.desc("similarity"), "neighbour"
        )
        .groupBy("lead", "class_id")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("rank", "neighbour", "similarity"))
            ).alias("best")
        )
        .drop("lead")
    )
