import random
from itertools import combinations

import pytest
import regex

from studylake.errors import SettingError
from studylake.llm.fingerprints import SpotSigs, compare_pairs, fingerprint_documents
from tests.llm.support import column, documents, apply_random_edits, random_text
from tests.support.compare import assert_rows


def compute_expected_fingerprints(text: str | None, scheme: SpotSigs) -> set[tuple]:
    words = ["", *regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())]
    signatures = set()
    for index, anchor in enumerate(words):
        if index == 0 or anchor in scheme.anchors:
            content = [
                word for word in words[index + 1 :] if word not in scheme.anchors
            ]
            signatures.add(
                (
                    anchor,
                    *content[scheme.spot_distance - 1 :: scheme.spot_distance][
                        : scheme.chain_length
                    ],
                )
            )
    return signatures


@pytest.mark.parametrize(
    "scheme", [SpotSigs(), SpotSigs(("the", "a"), 3, 2, min_likeness=0.44)]
)
def test_pruning_preserves_similarities_at_or_above_threshold(spark, scheme):
    rng = random.Random(1)
    text = random_text(rng, 400)
    texts = [apply_random_edits(rng, text, n) for n in (0, 1, 10, 40, 200)] + [
        text[:n] for n in range(0, 2000, 130)
    ]
    texts += [None, "?!", "the", "the the", "Für Élan 𝒳", random_text(rng, 400)]
    pairs = list(combinations(range(len(texts)), 2))
    sets = [compute_expected_fingerprints(text, scheme) for text in texts]
    exact_scores = [
        len(sets[left] & sets[right]) / len(sets[left] | sets[right])
        for left, right in pairs
    ]

    fingerprints_df = fingerprint_documents(documents(spark, texts), scheme)
    pairs_df = spark.createDataFrame(
        [*pairs, (0, None), (0, 999)], "doc_id bigint, other_id bigint"
    )
    expected = [
        (*pair, score * (score >= scheme.min_likeness))
        for pair, score in zip(pairs, exact_scores)
    ]
    assert_rows(compare_pairs(fingerprints_df, pairs_df, scheme), expected)


def test_fingerprint_ignores_case_punctuation_and_navigation_menu(spark):
    text = "Rain fell on the old harbour town, and boats stayed home"
    texts = [
        text,
        text.upper().replace(",", " -"),
        f"{text}\nHome | News | Contact",
        text.replace("old", "new"),
    ]
    original, uppercased, with_menu, changed = column(
        fingerprint_documents(documents(spark, texts)), "fingerprint"
    )
    assert original == uppercased == with_menu != changed


def test_rejects_zero_similarity_threshold():
    with pytest.raises(SettingError):
        SpotSigs(min_likeness=0)
