"""Condition searches: batch matching of saved searches and relevance of the registry's search results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studylake.functions import trials
from studylake.functions.text import normalize_text
from studylake.operators.joins import lookup_join, never_broadcast
from studylake.plans.pages import extract_study_members
from studylake.scratch import materialize

_NGRAM_LENGTH = 4


def count_saved_search_matches(
    silver: DataFrame, searches: DataFrame, max_inline_terms: int = 200
) -> DataFrame:
    """Count, per saved search, the total and recruiting studies with a condition or keyword containing its term.

    Up to `max_inline_terms` distinct terms are inlined and matched during the scan. Larger sets use a join.
    """
    searches = searches.select(
        "term_id", "term", normalize_text("term").alias("wanted")
    )
    search_terms = searches.select("wanted").dropna().distinct()
    studies = silver.select(
        "nct_id",
        trials.has_status("RECRUITING").alias("is_recruiting"),
        trials.subject_terms(),
    )
    inline_terms = [row.wanted for row in search_terms.take(max_inline_terms + 1)]
    matches = (
        _match_terms_by_scan(studies, inline_terms)
        if len(inline_terms) <= max_inline_terms
        else _match_terms_by_join(studies, search_terms)
    )
    counts = matches.groupBy("wanted").agg(
        F.count("*").alias("n_studies"),
        F.count_if("is_recruiting").alias("n_recruiting"),
    )
    return (
        lookup_join(searches, counts, ["wanted"], "left")
        .drop("wanted")
        .fillna(0, ["n_studies", "n_recruiting"])
    )


def compute_search_relevance(pages: DataFrame) -> DataFrame:
    """Count, per queried condition, the studies returned and those that mention it in a condition or keyword.

    The registry also matches synonyms and other fields, so a low share indicates a search that a local filter on
    the same text would not reproduce.
    """
    studies = extract_study_members(
        pages,
        "conditions",
        "keywords",
        carried=[normalize_text("query_cond").alias("condition")],
    )
    n_matching = F.count_if(trials.matches_subject_term(F.col("condition")))
    return studies.groupBy("condition").agg(
        F.count("*").alias("n_studies"),
        n_matching.alias("n_matching"),
        (n_matching / F.count("*")).alias("share"),
    )


def _match_terms_by_scan(studies: DataFrame, search_terms: list[str]) -> DataFrame:
    def contains_term(term: Column) -> Column:
        return F.exists("terms", lambda phrase: phrase.contains(term))

    matched_terms = F.filter(F.lit(search_terms).cast("array<string>"), contains_term)
    return studies.select("is_recruiting", F.explode(matched_terms).alias("wanted"))


def _match_terms_by_join(studies: DataFrame, search_terms: DataFrame) -> DataFrame:
    """Match terms with an n-gram equi-join: a phrase can only contain a term if it contains the term's prefix."""
    study_phrases = materialize(studies).select(
        "nct_id", "is_recruiting", F.explode("terms").alias("phrase")
    )

    def ngrams_at(start: Column) -> Column:
        return F.array(
            *[
                F.substring("phrase", start, length)
                for length in range(1, _NGRAM_LENGTH + 1)
            ]
        )

    ngrams = F.array_distinct(
        F.flatten(F.transform(F.sequence(F.lit(1), F.length("phrase")), ngrams_at))
    )
    phrase_ngrams = (
        study_phrases.select("phrase").distinct().withColumn("gram", F.explode(ngrams))
    )
    matches = never_broadcast(phrase_ngrams).join(
        search_terms.withColumn("gram", F.substring("wanted", 1, _NGRAM_LENGTH)), "gram"
    )
    matches = matches.filter(F.contains("phrase", "wanted")).drop("gram")
    return lookup_join(study_phrases, matches, ["phrase"]).drop("phrase").distinct()
