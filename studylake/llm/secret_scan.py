"""Secret detection: regex rules for known formats, and randomness tests for keys in any other format.

Every long token is treated as a key unless `randomness_p_value` shows that it is not random. The p-value cutoff is
set by the Benjamini-Hochberg procedure over the whole corpus, so that only a small fraction of rejected tokens are
real keys. The tests gain power with length and short tokens are mostly words, so each length bucket gets its own
cutoff.
"""

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from studylake.llm.documents import text_or_empty
from studylake.llm.randomness import randomness_p_value
from studylake.llm.spans import sort_spans_by_start, find_matches, span

# Patterns reported as secrets regardless of randomness: credential assignments, access key ids and hex keys.
SECRET_PATTERNS = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?[A-Za-z0-9+/_.=-]+""",
    "access": "AKIA[A-Z0-9]{16,}",
    "hex": "[0-9a-f]{24,}",
}
MIN_ASSIGNED_LENGTH = 6
MIN_TOKEN_LENGTH = 20
_TOKEN_PATTERN = rf"[A-Za-z0-9+/_-]{{{MIN_TOKEN_LENGTH},}}"
# P-values are binned on a log scale when choosing cutoffs, which bounds the size of the counts table.
_STEPS_PER_DECADE = 16
_MIN_P_VALUE = 1e-20


def find_secrets(
    docs: DataFrame, cutoffs: Mapping[int, float] | None = None
) -> DataFrame:
    """Add a `secrets` column of spans: `SECRET_PATTERNS` matches with score 1, and `random` tokens scored by p-value.

    Spans are ordered by start and then kind, and spans of different kinds may overlap. If `cutoffs` is omitted,
    `compute_p_value_cutoffs` derives them in an extra pass over `docs`. Use `spans.redact` to mask the spans.

    All rows and other columns are preserved, and duplicate rows get the same spans. Null or empty texts have no
    spans, long texts are scanned in full, and empty input gives empty output.
    """
    cutoffs = compute_p_value_cutoffs(docs) if cutoffs is None else cutoffs
    spans = F.concat(
        *map(_find_rule_spans, SECRET_PATTERNS), _find_random_token_spans(cutoffs)
    )
    return docs.withColumn("secrets", sort_spans_by_start(spans))


def compute_p_value_cutoffs(
    docs: DataFrame, false_discovery_rate: float = 0.01
) -> dict[int, float]:
    """Compute the p-value at or below which a token is rejected as non-random, for each `length_bucket`.

    A bucket without a cutoff rejects nothing. Among the tokens of `docs` rejected in a bucket, the expected fraction
    of random tokens is at most `false_discovery_rate`.
    """
    tokens = docs.select(
        F.explode(
            F.regexp_extract_all(text_or_empty(), F.lit(_TOKEN_PATTERN), 0)
        ).alias("token")
    )
    p_value_bin = F.floor(
        -F.log10(randomness_p_value(F.col("token")) + _MIN_P_VALUE) * _STEPS_PER_DECADE
    )
    binned_tokens = tokens.select(
        length_bucket(F.length("token")).alias("band"), p_value_bin.alias("step")
    )
    counts = binned_tokens.groupBy("band", "step").agg(
        F.count("step").alias("n_tokens")
    )

    bucket_window = Window.partitionBy("band")
    cumulative_fraction = F.try_divide(
        F.sum("n_tokens").over(bucket_window.orderBy(F.desc("step"))),
        F.sum("n_tokens").over(bucket_window),
    )
    p_value = F.pow(10.0, -F.col("step") / _STEPS_PER_DECADE)
    cutoff = false_discovery_rate * cumulative_fraction
    candidate_cutoffs = counts.select(
        "band", F.when(p_value <= cutoff, cutoff).alias("cutoff")
    )
    return dict(
        candidate_cutoffs.dropna().groupBy("band").agg(F.max("cutoff")).collect()
    )


def length_bucket(length: Column) -> Column:
    """Return the bucket index: 0 at `MIN_TOKEN_LENGTH`, increasing by 1 each time the length doubles."""
    return F.length(F.bin(F.floor(length / MIN_TOKEN_LENGTH))) - 1


def _find_rule_spans(kind: str) -> Column:
    matches = find_matches(text_or_empty(), SECRET_PATTERNS[kind])
    if kind == "assign":
        # Check the length after matching, because the pattern must still consume values that are too short.
        min_length_pattern = rf"""\A[^:=]++. *+["']?+.{{{MIN_ASSIGNED_LENGTH}}}"""
        matches = F.filter(
            matches, lambda match: match["value"].rlike(min_length_pattern)
        )
    return F.transform(matches, lambda match: span(kind, match, F.lit(1.0)))


def _find_random_token_spans(cutoffs: Mapping[int, float]) -> Column:
    cutoff_by_bucket = F.create_map(
        *map(F.lit, chain.from_iterable(cutoffs.items()))
    ).cast("map<int, double>")

    def exceeds_cutoff(token_span: Column) -> Column:
        cutoff = F.try_element_at(
            cutoff_by_bucket, length_bucket(token_span["end"] - token_span["start"])
        )
        return token_span["score"] > F.coalesce(cutoff, F.lit(0.0))

    tokens = find_matches(text_or_empty(), _TOKEN_PATTERN)
    return F.filter(
        F.transform(
            tokens,
            lambda match: span("random", match, randomness_p_value(match["value"])),
        ),
        exceeds_cutoff,
    )
