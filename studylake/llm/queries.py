"""Predefined corpus reports. `data` is the directory containing the `documents` and `labels` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from studylake.llm.bpe import ByteTokenizer, encode_documents, read_ranks
from studylake.llm.documents import is_in_fold, read_documents
from studylake.llm.exact_dedup import mark_duplicates, normalized_text
from studylake.llm.jaccard_join import near_duplicate_groups
from studylake.llm.lm_scoring import score_likelihood
from studylake.llm.mixing import plan_mix
from studylake.llm.pii import find_personal_data
from studylake.llm.quality import score_quality
from studylake.llm.secret_scan import SECRET_PATTERNS, find_secrets
from studylake.llm.spans import format_spans, filter_spans_by_kind
from studylake.llm.toxicity import DEFAULT_THRESHOLD, score_toxicity

_NORMALIZED_SQL = """
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
"""


def quality_scores(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's quality score and `keep` flag, using a model fitted without labelled data."""
    return score_quality(read_documents(spark, data)).selectExpr(
        "doc_id", "quality AS score", "keep"
    )


def toxicity_scores(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's toxicity score, holding out 20% of the labels from training and calibration."""
    held_out = is_in_fold(0)
    labels = spark.read.parquet(f"{data}/labels.parquet").filter(~held_out)
    predicted = (F.col("score") >= DEFAULT_THRESHOLD).cast("int")
    return score_toxicity(read_documents(spark, data), labels).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "threshold",
        "flagged",
    )


def secret_spans(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the rule-based matches."""
    return _build_span_report(
        find_secrets(read_documents(spark, data)), F.col("secrets"), *SECRET_PATTERNS
    )


def personal_data_spans(spark: SparkSession, data: str) -> DataFrame:
    """The personal data in every document, with counts and a digest of the four commonest kinds."""
    annotated_docs = find_personal_data(read_documents(spark, data))
    return _build_span_report(
        annotated_docs, F.col("personal_data"), "email", "ip", "card", "phone"
    )


def _build_span_report(docs: DataFrame, spans: Column, *kinds: str) -> DataFrame:
    return docs.select(
        "doc_id",
        *[
            F.size(filter_spans_by_kind(spans, kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ],
        F.sha2(format_spans(filter_spans_by_kind(spans, *kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(spans).alias("spans"),
    )


def source_mix(spark: SparkSession, data: str) -> DataFrame:
    """Return the words sampled per document for a mix of 150% of the corpus with round-robin weights 5, 2, 1."""
    return plan_mix(
        read_documents(spark, data), weights=(5, 2, 1), budget_ratio=1.5, max_epochs=2
    ).report()


def token_round_trip(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    tokenizer = ByteTokenizer(read_ranks())
    token_ids = F.col("token_ids")
    return encode_documents(read_documents(spark, data), tokenizer).select(
        "doc_id",
        "n_tokens",
        F.sha2(F.array_join(token_ids.cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2(tokenizer.decode(token_ids), 256).alias("decoded_sha256"),
    )


def exact_duplicates(spark: SparkSession, data: str) -> DataFrame:
    """Map each document to the copy retained by exact deduplication."""
    docs = read_documents(spark, data).withColumn(
        "text_sha256", F.sha2(normalized_text(), 256)
    )
    return mark_duplicates(docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


EXACT_DUPLICATES_SQL = f"""
    SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
           doc_id IS NOT DISTINCT FROM max(doc_id) OVER copies AS kept, sha256(text) AS text_sha256
    FROM ({_NORMALIZED_SQL})
    WINDOW copies AS (PARTITION BY text)
"""


def likelihood_scores(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's log probability under models trained on 80% of the corpus."""
    return score_likelihood(read_documents(spark, data), held_out=is_in_fold(1))


def near_duplicates(spark: SparkSession, data: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs with Jaccard similarity of at least 0.85 on 4-word shingles."""
    return near_duplicate_groups(read_documents(spark, data), width=4, threshold=0.85)


NEAR_DUPLICATES_SQL = rf"""
    WITH RECURSIVE
    split AS (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM ({_NORMALIZED_SQL})),
    starts AS (
        SELECT doc_id, words, range(1, greatest(len(words) - 3, least(len(words), 1)) + 1) AS places FROM split
    ),
    shingle_sets AS (
        SELECT doc_id, list_distinct([array_to_string(words[i : i + 3], ' ') FOR i IN places]) AS shingles FROM starts
    ),
    postings AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM shingle_sets),
    links AS MATERIALIZED (
        SELECT a.doc_id AS one, b.doc_id AS other
        FROM postings a JOIN postings b USING (shingle)
        GROUP BY a.doc_id, b.doc_id, a.size, b.size
        HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
    ),
    reached (doc_id, member) AS (
        SELECT doc_id, doc_id FROM documents
        UNION
        SELECT doc_id, other FROM reached JOIN links ON member = one
    )
    SELECT doc_id, len(shingles) AS n_shingles, component_id
    FROM shingle_sets JOIN (SELECT doc_id, min(member) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
"""
