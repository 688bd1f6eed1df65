"""Sponsor and condition name standardization, computed once per distinct spelling rather than per study."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studylake.functions import trials
from studylake.functions.text import (
    ColumnOrName,
    clean,
    clean_code,
    lookup_value,
    sorted_distinct,
)
from studylake.operators.graph import connected_components
from studylake.operators.joins import lookup_join
from studylake.operators.spelling import (
    find_best_match,
    deletions,
    find_single_edit_links,
    with_edit_signatures,
)
from studylake.plans.questions import count_studies_per_sponsor
from studylake.scratch import materialize
from studylake.vocabulary import STOP_WORDS, QUALIFIERS, SYNONYMS, TRANSLATIONS

_QUALIFIER_PATTERN = rf"(?<!\S)({'|'.join(QUALIFIERS)})(?!\S)"
_STAGE_PATTERN = r"(?<!\S)stage ((?:0|iv|i{1,3}|[1-4])[abc]?)(?!\S)"
# Skip stage numerals, words with digits and words of one or two Latin letters: one edit changes their meaning.
_CORRECTABLE_WORD_PATTERN = r"\A(?!(?:(?:iv|i{1,3})[abc]?|\p{IsLatin}{1,2})\z)\p{L}+\z"
_MIN_LENGTH_FOR_TWO_TYPOS = 8
_FOREIGN_WORDS = " ".join(TRANSLATIONS.values()).split()
_STANDARD_WORDS = {
    word: standard
    for mapping in (SYNONYMS, TRANSLATIONS)
    for standard, words in mapping.items()
    for word in words.split()
}


def cluster_sponsor_names(silver: DataFrame) -> DataFrame:
    """Map each lead sponsor name to the most frequent name in its cluster.

    Clusters are the connected components of names linked by case differences and single edits.
    """
    sponsors = materialize(
        count_studies_per_sponsor(silver).withColumn("node", F.lower("sponsor"))
    )
    components = connected_components(
        find_single_edit_links(sponsors.select("node").distinct(), "node")
    )
    members = sponsors.join(components, "node", "left").withColumn(
        "cluster", F.coalesce("component", "node")
    )
    clusters = members.groupBy("cluster").agg(
        F.min_by("sponsor", F.struct(-F.col("n_studies"), "sponsor")).alias(
            "standard_name"
        ),
        F.sum("n_studies").alias("cluster_studies"),
    )
    standardized = lookup_join(members, clusters, ["cluster"])
    return standardized.select(
        "sponsor", "n_studies", "standard_name", "cluster_studies"
    )


def standardize_condition_names(
    silver: DataFrame, min_frequency_ratio: int = 10, max_word_length: int = 64
) -> DataFrame:
    """Return each normalized `condition` with its `standard_name`, `stage`, `qualifiers` and `n_studies`.

    Typos are corrected against the data's own vocabulary. The cost is cubic in word length, so words longer than
    `max_word_length` are left unchanged. Stage and qualifiers are extracted, synonyms and translations replaced
    and the words sorted. Conditions with the same resulting key take their most frequent English wording.
    """
    conditions = materialize(
        silver.select(F.explode(trials.distinct_conditions()).alias("condition"))
        .groupBy("condition")
        .agg(F.count("*").alias("n_studies"))
        .withColumn("words", _tokenize("condition"))
    )
    parsed = materialize(
        _with_corrected_text(
            conditions,
            _find_spelling_corrections(
                _build_spelling_index(conditions, max_word_length), min_frequency_ratio
            ),
        )
        .withColumn(
            "disease",
            _tokenize(
                F.regexp_replace("text", f"{_STAGE_PATTERN}|{_QUALIFIER_PATTERN}", " ")
            ),
        )
        .withColumn("meaning", F.coalesce(_build_canonical_key("disease"), "condition"))
    )
    return lookup_join(parsed, _choose_standard_names(parsed), ["meaning"]).select(
        "condition",
        "standard_name",
        clean_code(F.regexp_extract("text", _STAGE_PATTERN, 1)).alias("stage"),
        clean(
            F.array_join(
                sorted_distinct(
                    F.regexp_extract_all("text", F.lit(_QUALIFIER_PATTERN))
                ),
                ", ",
            )
        ).alias("qualifiers"),
        "n_studies",
    )


def with_disease_ids(condition_names: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Add the matching `disease_id` from `vocabulary` to the output of `standardize_condition_names`.

    The matched disease's name replaces `standard_name`. In order of precedence, a disease matches on the words of
    the condition, the words of its standard name, the canonical key, or the letters up to one typo. Names rank
    above synonyms. The id is null if no disease matches or if several tie for the best match.
    """
    condition_names = materialize(condition_names)
    name_and_synonyms = F.concat(F.array("name"), F.coalesce("synonyms", F.array()))
    disease_terms = vocabulary.select(
        "disease_id", F.posexplode(name_and_synonyms).alias("place", "text")
    )
    disease_terms = disease_terms.select(
        "disease_id",
        F.lower("text").alias("text"),
        F.least("place", F.lit(1)).alias("rank"),
    )
    exploded_names = condition_names.select(
        "condition",
        F.posexplode(F.array("condition", "standard_name")).alias("place", "text"),
    )
    query_terms = exploded_names.select(
        "condition", "text", (2 * F.col("place")).alias("rank")
    )
    matches = find_best_match(
        _generate_disease_name_variants(query_terms),
        _generate_disease_name_variants(disease_terms),
        ["condition"],
        "disease_id",
    )
    diseases = lookup_join(matches, vocabulary, ["disease_id"]).select(
        "condition", "disease_id", "name"
    )
    enriched = condition_names.join(diseases, "condition", "left")
    return enriched.withColumn(
        "standard_name", F.coalesce("name", "standard_name")
    ).drop("name")


def _generate_disease_name_variants(terms: DataFrame) -> DataFrame:
    """Expand each `text` into increasingly fuzzy match keys (`form`), each with a larger `rank` penalty."""
    terms = terms.withColumn("words", _tokenize("text")).filter(F.size("words") > 0)
    terms = terms.withColumn("letters", F.array_join("words", ""))
    variants = [
        terms.withColumn("form", F.array_join(F.sort_array("words"), " ")),
        terms.withColumn("form", _build_canonical_key("words")),
        with_edit_signatures(terms, "letters")
        .withColumn("form", F.col("signature").cast("string"))
        .drop("signature"),
    ]
    ranked = [
        df.withColumns(
            {
                "form": F.concat(F.lit(f"{level}:"), "form"),
                "rank": F.col("rank") + 2 * level,
            }
        )
        for level, df in enumerate(variants)
    ]
    return reduce(DataFrame.union, ranked)


def join_standard_conditions(
    silver: DataFrame, condition_names: DataFrame
) -> DataFrame:
    """Return one row per study and distinct condition, joined to the output of `standardize_condition_names`."""
    conditions = silver.select(
        "nct_id", F.explode(trials.distinct_conditions()).alias("condition")
    )
    standardized = lookup_join(conditions, condition_names, ["condition"], "left")
    return standardized.select("nct_id", *condition_names.drop("n_studies").columns)


def _choose_standard_names(parsed: DataFrame) -> DataFrame:
    """Choose a `standard_name` per `meaning`, preferring English, then unmodified, then more frequent names."""
    is_verbatim = (F.col("disease") == F.col("words")) | (F.array_size("disease") == 0)
    is_foreign = F.arrays_overlap("disease", F.lit(_FOREIGN_WORDS))
    candidate_name = (
        F.when(is_foreign, F.col("meaning"))
        .when(is_verbatim, F.col("condition"))
        .otherwise(F.array_join("disease", " "))
    )
    sort_key = F.struct(is_foreign, ~is_verbatim, -F.col("n_studies"), "condition")
    return parsed.groupBy("meaning").agg(
        F.min_by(candidate_name, sort_key).alias("standard_name")
    )


def _tokenize(text: ColumnOrName) -> Column:
    return F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}\p{N}+]+"), 0)


def _build_canonical_key(words_column: str) -> Column:
    """Standardize the words, drop stop words, then deduplicate, sort and join the rest. Null if none remain."""
    standard_words = F.transform(
        words_column, lambda word: F.coalesce(lookup_value(word, _STANDARD_WORDS), word)
    )
    return clean(
        F.array_join(
            sorted_distinct(F.array_except(standard_words, F.lit(list(STOP_WORDS)))),
            " ",
        )
    )


def _build_spelling_index(conditions: DataFrame, max_word_length: int) -> DataFrame:
    """Build a symmetric-delete spelling index of the unigrams and bigrams in the conditions.

    Each `phrase` has its frequency (`uses`), its text without spaces (`word`) and one row per deletion variant
    (`cut`). Variants delete up to one character, or up to two from a long unigram.
    """
    words = conditions.select(
        "n_studies", "words", F.posexplode("words").alias("index", "word")
    )
    phrases = F.array(
        "word", F.concat("word", F.lit(" "), F.get("words", F.col("index") + 1))
    )
    is_long_word = (F.col("word") == F.col("phrase")) & (
        F.length("word") >= _MIN_LENGTH_FOR_TWO_TYPOS
    )
    double_deletions = F.flatten(F.transform(deletions("word"), deletions))
    return materialize(
        words.select(F.explode(phrases).alias("phrase"), "n_studies")
        .groupBy("phrase")
        .agg(F.sum("n_studies").alias("uses"))
        .withColumn("word", F.replace("phrase", F.lit(" ")))
        .filter(
            F.col("word").rlike(_CORRECTABLE_WORD_PATTERN)
            & (F.length("word") <= max_word_length)
        )
        .withColumn(
            "cut",
            F.explode(
                F.array_distinct(
                    F.when(is_long_word, double_deletions).otherwise(deletions("word"))
                )
            ),
        )
    )


def _find_spelling_corrections(
    spelling_index: DataFrame, min_frequency_ratio: int
) -> DataFrame:
    """Map each misspelled `word` to a `correction` that is at least `min_frequency_ratio` times as frequent.

    A correction is a similar word, or the bigram that restores a missing space. Similar spellings share a deletion
    variant. Only the most frequent spelling per variant is a candidate, which avoids a pairwise comparison.
    """
    candidates = spelling_index.groupBy("cut").agg(
        F.max(F.struct("uses", "word", "phrase")).alias("offer")
    )
    max_edit_distance = (
        F.when(F.col("offer.word") != F.col("offer.phrase"), 0)
        .when(F.length("offer.word") < _MIN_LENGTH_FOR_TWO_TYPOS, 1)
        .otherwise(2)
    )
    unknown_words = spelling_index.filter(
        (F.col("word") == F.col("phrase")) & ~F.col("word").isin(*_STANDARD_WORDS)
    )
    return (
        lookup_join(unknown_words, candidates, ["cut"])
        .filter(F.col("offer.uses") >= min_frequency_ratio * F.col("uses"))
        .filter(F.levenshtein("word", "offer.word") <= max_edit_distance)
        .groupBy("word")
        .agg(F.max("offer")["phrase"].alias("correction"))
    )


def _with_corrected_text(conditions: DataFrame, corrections: DataFrame) -> DataFrame:
    """Add `text`: the condition's words, corrected and joined by single spaces."""
    words = conditions.select("*", F.posexplode_outer("words").alias("index", "word"))
    ordered_words = F.sort_array(
        F.collect_list(
            F.struct("index", F.coalesce("correction", "word").alias("word"))
        )
    )
    corrected = lookup_join(words, corrections, ["word"], "left").groupBy(
        *conditions.columns
    )
    return corrected.agg(F.array_join(ordered_words["word"], " ").alias("text"))
