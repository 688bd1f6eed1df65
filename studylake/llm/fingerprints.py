"""Document fingerprints based on Theobald, Siddharth and Paepcke, "SpotSigs" (2008).

Stop words are frequent in prose and rare in menus, lists and banners, so a fingerprint of the words that follow them
captures a page's main content and ignores most boilerplate. Implemented entirely with column expressions.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studylake.errors import SettingError
from studylake.llm.arrays import bind_once
from studylake.llm.common_words import COMMON_WORDS
from studylake.llm.documents import text_or_empty
from studylake.operators.joins import lookup_join

_SIGNATURE_BITS = 48


@dataclass(frozen=True)
class SpotSigs:
    """A configurable scheme for computing and comparing SpotSigs fingerprints.

    A signature is an anchor word followed by a chain of `chain_length` content words, spaced `spot_distance` content
    words apart. The start of a text also counts as an anchor, so fingerprints are never empty. Similarities below
    `min_likeness` are reported as 0, which lets most pairs be pruned by set size alone.
    """

    anchors: Sequence[str] = COMMON_WORDS
    chain_length: int = 2
    spot_distance: int = 1
    min_likeness: float = 0.05

    def __post_init__(self):
        if (
            not 0 < self.min_likeness < 1
            or min(self.chain_length, self.spot_distance) < 1
        ):
            raise SettingError(
                "min_likeness must lie between 0 and 1, and a chain needs a length and a distance."
            )

    def fingerprint(self, text: Column) -> Column:
        """Return a struct with the text's sorted set of hashed `signatures` and its size bucket (`partition`)."""
        words = F.regexp_extract_all(
            F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
        )
        return bind_once(
            bind_once(words, self._signatures),
            lambda signatures: F.struct(
                self._partition(F.size(signatures)).alias("partition"),
                signatures.alias("signatures"),
            ),
        )

    def likeness(self, left: Column, right: Column) -> Column:
        """Return the Jaccard similarity of two fingerprints, or 0 if it is below `min_likeness`.

        The sets are intersected only if their size buckets are equal or adjacent and their size ratio allows a match.
        """
        sizes = [F.size(left["signatures"]), F.size(right["signatures"])]
        is_candidate = (F.abs(left["partition"] - right["partition"]) <= 1) & (
            F.least(*sizes) / F.greatest(*sizes) >= self.min_likeness
        )

        def jaccard(n_shared: Column) -> Column:
            similarity = n_shared / (sizes[0] + sizes[1] - n_shared)
            return F.when(similarity >= self.min_likeness, similarity)

        n_shared = F.size(F.array_intersect(left["signatures"], right["signatures"]))
        return F.coalesce(
            F.when(is_candidate, bind_once(n_shared, jaccard)), F.lit(0.0)
        )

    def _signatures(self, words: Column) -> Column:
        def is_anchor(word: Column) -> Column:
            return word.isin(*self.anchors)

        def build_signatures(content_words: Column) -> Column:
            def hash_chain(anchor: Column, n_content_before: Column) -> Column:
                chain_indices = [
                    n_content_before + (i + 1) * self.spot_distance - 1
                    for i in range(self.chain_length)
                ]
                chain_hash = F.xxhash64(
                    anchor, *[F.get(content_words, index) for index in chain_indices]
                )
                return F.shiftrightunsigned(chain_hash, 64 - _SIGNATURE_BITS)

            anchor_positions = F.array_compact(
                F.transform(words, lambda word, pos: F.when(is_anchor(word), pos))
            )
            signatures = F.transform(
                anchor_positions,
                lambda pos, n_anchors: hash_chain(words[pos], pos - n_anchors),
            )
            return F.concat(F.array(hash_chain(F.lit(""), F.lit(0))), signatures)

        return F.sort_array(
            F.array_distinct(
                bind_once(
                    F.filter(words, lambda word: ~is_anchor(word)), build_signatures
                )
            )
        )

    def _partition(self, size: Column) -> Column:
        """Return the logarithmic size bucket. Similar sets always fall in the same or adjacent buckets."""
        return F.floor(F.log(size) / (1e-9 - math.log(self.min_likeness))).cast("int")


def fingerprint_documents(docs: DataFrame, scheme: SpotSigs = SpotSigs()) -> DataFrame:
    """Add a `fingerprint` column computed from each text, ignoring case and punctuation.

    All rows and other columns are preserved, and equal texts get equal fingerprints. Null and empty texts get the
    fingerprint of a text with no words. Long texts are not truncated, and empty input gives empty output.
    """
    return docs.withColumn("fingerprint", scheme.fingerprint(text_or_empty()))


def compare_pairs(
    fingerprints: DataFrame, pairs: DataFrame, scheme: SpotSigs = SpotSigs()
) -> DataFrame:
    """Compute the similarity (`likeness`) of each (`doc_id`, `other_id`) pair from `fingerprint_documents` output.

    Pairs with a null or unknown id are dropped. An id with several fingerprints produces one row per fingerprint.
    """
    joined = pairs.select("doc_id", "other_id")
    for id_col in ("doc_id", "other_id"):
        lookup = fingerprints.select(
            F.col("doc_id").alias(id_col), F.col("fingerprint").alias(f"of_{id_col}")
        )
        joined = lookup_join(joined, lookup, [id_col])
    similarity = scheme.likeness(F.col("of_doc_id"), F.col("of_other_id"))
    return joined.select("doc_id", "other_id", similarity.alias("likeness"))


def format_fingerprint(fingerprint: Column) -> Column:
    """Format the signatures as space-separated hexadecimal values."""
    return F.array_join(
        F.transform(fingerprint["signatures"], lambda signature: F.hex(signature)), " "
    )
