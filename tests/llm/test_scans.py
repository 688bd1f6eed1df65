"""Tests for secret and PII scanning. All credentials, addresses and numbers are synthetic."""

import hashlib
import random
import re
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from studylake.llm import queries
from studylake.llm.pii import RECOGNIZERS, Recognizer, find_personal_data
from studylake.llm.randomness import ENCODINGS, randomness_p_value
from studylake.llm.secret_scan import compute_p_value_cutoffs, find_secrets
from studylake.llm.spans import redact
from tests.llm.support import SCHEMA, column, documents, random_word
from tests.support.compare import assert_rows, get_executed_plan


def extract_digits(match: re.Match) -> list[int]:
    return [int(character) for character in match[0] if character.isdigit()]


def passes_luhn(digits: list[int]) -> bool:
    return (
        sum(digits[-1::-2])
        + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10 == 0


SECRET_RULES = {
    "assign": (
        r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 24),
}
PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (
        "[0-9]([ -]?[0-9])+",
        lambda match: 13 <= len(extract_digits(match)) <= 19
        and passes_luhn(extract_digits(match)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def make_fuzz_texts(parts: list[str], n: int) -> list[str | None]:
    rng = random.Random(0)
    return [
        None,
        *(
            "".join(rng.choices([*parts, " ", "\n", "é", "𝒳"], k=rng.randrange(60)))
            for _ in range(n)
        ),
    ]


def expected_report(
    texts: list[str | None], rules: dict, sort_by_start: bool
) -> list[tuple]:
    rows = []
    for doc_id, text in enumerate(texts):
        spans = [
            (kind, *match.span())
            for kind, (pattern, is_valid) in rules.items()
            for match in filter(is_valid, re.finditer(pattern, text or ""))
        ]
        spans.sort(key=lambda span: span[1] * sort_by_start)
        digest = hashlib.sha256(
            ",".join(":".join(map(str, span)) for span in spans).encode()
        ).hexdigest()
        rows.append(
            (
                doc_id,
                *[sum(span[0] == kind for span in spans) for kind in rules],
                digest,
            )
        )
    assert all(
        sum(row[rule_index + 1] for row in rows) > 20
        for rule_index in range(len(rules))
    )
    return rows


def test_secret_spans_match_reference_regexes(spark, tmp_path):
    parts = [
        "token",
        "Api_Key",
        "PASSWD",
        "ſecret",
        "=",
        ":",
        '"',
        "'",
        "AKIA",
        "X7Q2M9ZK",
        "0123456789ab",
        "x",
        ".",
    ]
    texts = make_fuzz_texts(parts, 1500) + ["token=token: abcdefgh"]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    assert_rows(
        queries.secret_spans(spark, str(tmp_path)).drop("spans"),
        expected_report(texts, SECRET_RULES, True),
    )


def test_pii_spans_match_reference_regexes(spark, tmp_path):
    parts = [
        *"a@b @ .c _ . 1.2 255. 256 0000 + ( - 4111111111111111".split(),
        "+49 ",
        " test ",
    ]
    texts = make_fuzz_texts(parts, 2500) + [
        "a@b.c_d@e.f",
        "0" * 30 + "1.2.3.4",
        "9" * 30 + ".2.3.4",
        "1.2.3.4.5.6.7.8",
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    expected = expected_report(texts, PII_RULES, False)
    assert_rows(
        queries.personal_data_spans(spark, str(tmp_path)).drop("spans"), expected
    )


def test_detects_emails_adjacent_to_any_character_or_other_emails(spark):
    texts = [
        f"{char}a{char}b@c.d{char}e@f.g{char}@h.i"
        for char in [*map(chr, range(384)), "𝒳"]
    ]
    texts += make_fuzz_texts([*"a@b.c @ a Z 7 . _ % + -".split()], 300)
    actual = column(find_personal_data(documents(spark, texts)), "personal_data")
    expected = [
        [match.span() for match in re.finditer(PII_RULES["email"][0], text or "")]
        for text in texts
    ]
    assert [
        [(span.start, span.end) for span in spans if span.kind == "email"]
        for spans in actual
    ] == expected


def test_validators_filter_matches_and_context_adjusts_scores(spark):
    cases = {
        "4111 1111 1111 1111": [("card", 0.7)],
        "Visa: 4111-1111-1111-1111": [("card", 1.0)],
        "order 4111111111111111": [("card", 0.5)],
        "visa 4111111111111112": [],
        "GB82 WEST 1234 5698 7654 32": [("iban", 0.9)],
        "IBAN GB83WEST12345698765432": [],
        "NIR 1 85 05 78 006 084 91": [("nir", 0.7)],
        "NIR 1 85 05 78 006 084 93": [],
        "my SSN is 123-45-6789": [("ssn", 0.7)],
        "part 123-45-6789, SSN far away": [("ssn", 0.7)],
        "part 123-45-6789": [],
        "SSN 000-45-6789": [],
        "call (212) 555-0123": [("localphone", 0.6)],
        "call +1 (212) 555-0123": [("phone", 1.0)],
    }
    actual = column(find_personal_data(documents(spark, cases)), "personal_data")
    assert (
        dict(
            zip(
                cases, ([(span.kind, span.score) for span in spans] for spans in actual)
            )
        )
        == cases
    )


def test_scans_only_texts_that_pass_prefilter(spark):
    numeric_kinds = ["ip", "card", "iban", "nir", "ssn", "localphone"]
    cases = {
        "plain words": [],
        "On 2021-03-04, version 1.2.3 cost 1,299.50 (1999-2020: 870).": [],
        "a@b.io": ["email"],
        "+1 23": ["phone"],
        "10.0.0.1": numeric_kinds,
    }
    match_anything = [
        replace(recognizer, pattern="^.", is_valid=lambda value: F.lit(True))
        for recognizer in RECOGNIZERS
    ]
    actual = column(
        find_personal_data(documents(spark, cases), match_anything, min_score=0),
        "personal_data",
    )
    assert (
        dict(zip(cases, ([span.kind for span in spans] for spans in actual))) == cases
    )


def test_recognizer_prefilters_are_shared_and_optional(spark):
    badge = Recognizer("badge", "B-[a-z]+", lambda value: F.lit(True), 0.9, "badge")
    room = replace(
        badge,
        kind="room",
        pattern="R-[a-z]+",
        may_match=lambda text: text.contains("R-"),
    )
    desk = replace(room, kind="desk", pattern="R-[a-z]+/[a-z]+")
    scanned = find_personal_data(
        documents(spark, ["B-x", "B-x R-y/z"]), [room, badge, desk]
    )
    assert get_executed_plan(scanned).count("Contains(") == 1
    kinds = [
        [span.kind for span in spans] for spans in column(scanned, "personal_data")
    ]
    assert kinds == [["badge"], ["room", "badge", "desk"]]


def test_prefilters_have_no_false_negatives(spark):
    values = [
        *"a@b.c 1.2.3.4 001.02.3.255 4222222222222 4-1-1-1-1-1-1-1-1-1-1-1-1-1-1-1 +1-(2)--3..4((5))6789".split(),
        *"GB82WEST12345698765432 XX00ABCDEFGH 185057800608491 123-45-6789 (212)555-0123 212.555.0123".split(),
        *["XX00 ABCD EFGH", "1 85 05 78 006 084 91", "(212) 555 0123"],
    ]
    boundaries = ["", " ", "\n", "é", "𝒳", "٣", "7", "A", "-", ".", ")"]
    texts = [
        prefix + value + suffix
        for value in values
        for prefix in boundaries
        for suffix in boundaries
    ]
    texts += make_fuzz_texts([*"0 1 23 456 7890 . - ( ) + @ a DE WEST".split()], 500)
    rows = [
        *enumerate(texts),
        (None, None),
        (None, "1.2.3.4"),
        (0, texts[0]),
        (0, ""),
        (0, None),
    ]
    docs = spark.createDataFrame([(*row, "en", "web") for row in rows], SCHEMA)

    unvalidated = [
        replace(recognizer, is_valid=lambda value: F.lit(True))
        for recognizer in RECOGNIZERS
    ]
    exhaustive = [
        replace(recognizer, may_match=lambda text: F.lit(True))
        for recognizer in unvalidated
    ]
    expected = find_personal_data(docs, exhaustive, min_score=0).collect()
    assert find_personal_data(docs, unvalidated, min_score=0).collect() == expected
    assert [row[:2] for row in expected] == rows and all(
        row.personal_data == [] for row in expected if not row.text
    )
    n_spans = Counter(span.kind for row in expected for span in row.personal_data)
    assert all(n_spans[recognizer.kind] > 20 for recognizer in RECOGNIZERS)


def test_handles_long_runs_and_many_matches(spark):
    texts = [
        "7" * 300_000,
        "1 " * 200_000,
        "a" * 300_000,
        "x@" + "a." * 200_000,
        "é 1.2.3.4 token=abcdef " * 20_000,
    ]
    scanned = find_secrets(find_personal_data(documents(spark, texts)))
    span_counts = scanned.select("doc_id", F.size("personal_data"), F.size("secrets"))
    assert_rows(
        span_counts, [(0, 0, 1), (1, 0, 0), (2, 0, 1), (3, 1, 0), (4, 20_000, 20_000)]
    )


def test_handles_long_runs_in_texts_that_pass_prefilter(spark):
    texts = [
        unit * 300_000 + ", a@b.io, 10.0.0.1, +49 30 1234567"
        for unit in ("a", "7", "1 ", "a@")
    ]
    actual = column(find_personal_data(documents(spark, texts)), "personal_data")
    assert [[span.kind for span in spans] for spans in actual] == [
        ["email", "ip", "phone"]
    ] * len(texts)


def test_redaction_merges_overlaps_and_preserves_other_text(spark):
    texts = [
        "𝒳 a@b.io,\ufeff 10.0.0.1é",
        "u@10.0.0.1.example 10.0.0.2+49 30 1234567",
        "nothing",
        None,
    ]
    scanned = find_personal_data(documents(spark, texts))
    redacted = column(
        scanned.withColumn("text", redact(F.col("text"), F.col("personal_data"))),
        "text",
    )
    assert redacted == [
        "𝒳 <EMAIL>,\ufeff <IP>é",
        "<EMAIL> <IP><PHONE>",
        "nothing",
        None,
    ]


def random_keys(rng: random.Random, length: int, n: int) -> list[str]:
    return [
        "".join(rng.choices(alphabet, k=length))
        for _, alphabet in ENCODINGS.values()
        for _ in range(n)
    ]


def compute_p_values(spark, tokens: list[str]) -> list[float | None]:
    return column(
        documents(spark, tokens).withColumn("p", randomness_p_value(F.col("text"))), "p"
    )


@pytest.mark.parametrize("length", [32, 200])
def test_p_values_are_conservative_for_random_tokens(spark, length):
    p_values = np.array(
        compute_p_values(spark, random_keys(random.Random(1), length, 200))
    )
    assert (p_values < 0.01).mean() < 0.02 and 0.03 < (p_values < 0.2).mean() < 0.2


def test_detects_non_random_patterns(spark):
    skewed = "00000000000f00000000f0000000"
    alternating = "08192a3b4c5d6e7f" * 2
    ascending = "0123456789abcdef" * 3
    *p_values, unencoded_p = compute_p_values(
        spark, [skewed, alternating, ascending, "some/path-with_everything"]
    )
    assert max(p_values) < 1e-3 and unencoded_p is None


def test_detects_random_keys_and_ignores_long_words(spark):
    rng = random.Random(2)
    keys = random_keys(rng, 30, 20) + random_keys(rng, 64, 20)
    words = [
        "".join(random_word(rng) for _ in range(n))
        for n in (5, 6, 12)
        for _ in range(100)
    ]
    words += [
        words[0].upper(),
        "AbstractSingletonProxyFactoryBean",
        "usr/local/share/applications",
        "-" * 70,
    ]
    docs = documents(spark, [f"é {token}." for token in keys + words])
    is_detected = [
        any(span.kind == "random" for span in spans)
        for spans in column(find_secrets(docs), "secrets")
    ]
    assert np.mean(is_detected[: len(keys)]) > 0.97 and not any(
        is_detected[len(keys) :]
    )


def test_key_only_band_gets_lower_p_value_cutoff_than_word_band(spark):
    rng = random.Random(3)
    words = ["".join(random_word(rng) for _ in range(6)) for _ in range(100)]
    cutoffs = compute_p_value_cutoffs(
        documents(spark, words + random_keys(rng, 100, 20)), false_discovery_rate=0.05
    )
    assert cutoffs.get(2, 0) < 0.001 < 0.04 < cutoffs[0] <= 0.05
