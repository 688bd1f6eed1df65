"""Record linkage between trial sites and a healthcare facility directory that shares no join key with the registry.

The directory has one row per `facility_id` with its `name`, `country`, `beds` and `is_teaching`.
"""

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studylake.operators.joins import lookup_join
from studylake.operators.spelling import find_best_match, with_edit_signatures
from studylake.scratch import materialize

_FACILITY_JOIN_KEYS = ["name_key", "country_key"]
# Maps each canonical word in facility names to a regex of its abbreviations and alternative spellings.
_ABBREVIATION_PATTERNS = {
    "center": "centre|ctr",
    "hospital": "hosp",
    "medical": "med",
    "university": "univ",
}
_ACCENTED = "".join(
    letter
    for letter in map(chr, range(0xC0, 0x250))
    if unicodedata.normalize("NFD", letter) != letter
)
_UNACCENTED = "".join(unicodedata.normalize("NFD", letter)[0] for letter in _ACCENTED)
_COUNTRY_CODE_LENGTH = 3
_FUZZY_MATCH_RANK = 3


def _normalize_text(text: Column) -> Column:
    unaccented = F.translate(text, f"{_ACCENTED}øđł", f"{_UNACCENTED}odl")
    return F.nullif(F.regexp_replace(unaccented, r"[^\p{L}\p{N}]+", ""), F.lit(""))


def _build_facility_keys(name_column: str) -> dict[str, Column]:
    """Build name and country join keys, normalizing case, accents, abbreviations, whitespace and punctuation."""
    expanded_name = F.lower(name_column)
    for word, pattern in _ABBREVIATION_PATTERNS.items():
        expanded_name = F.regexp_replace(expanded_name, rf"(?U)\b(?:{pattern})\b", word)
    return dict(
        zip(
            _FACILITY_JOIN_KEYS,
            map(_normalize_text, (expanded_name, F.lower("country"))),
        )
    )


def _generate_name_variants(df: DataFrame, min_fuzzy_length: int) -> DataFrame:
    """Generate match keys scoped to `country`: the exact name and, at a worse rank, its single-edit signatures."""
    fuzzy_variants = with_edit_signatures(
        df.filter(F.length("name_key") >= min_fuzzy_length), "name_key"
    )
    fuzzy_variants = fuzzy_variants.withColumns(
        {
            "spelling": F.col("signature").cast("string"),
            "rank": F.col("rank") + _FUZZY_MATCH_RANK,
        }
    )
    variants = df.withColumn("spelling", F.col("name_key")).unionByName(
        fuzzy_variants.drop("signature")
    )
    return variants.withColumn("form", F.struct("country", "spelling"))


def _match_facilities(
    site_keys: DataFrame, directory: DataFrame, min_fuzzy_length: int
) -> DataFrame:
    """Match sites to directory entries, preferring a full country name, then a country prefix, then no country."""
    country_variants = F.array(
        "country_key", F.substring("country_key", 1, _COUNTRY_CODE_LENGTH), F.lit("")
    )
    queries = site_keys.select(
        "*", F.posexplode(country_variants).alias("rank", "country")
    )
    candidates = directory.withColumns(_build_facility_keys("name")).dropna(
        subset="name_key"
    )
    candidates = candidates.selectExpr(
        "facility_id", "name_key", "coalesce(country_key, '') AS country", "0 AS rank"
    )
    matches = find_best_match(
        _generate_name_variants(queries, min_fuzzy_length),
        _generate_name_variants(candidates, 0),
        _FACILITY_JOIN_KEYS,
        "facility_id",
    )
    return matches.select(
        *_FACILITY_JOIN_KEYS,
        "facility_id",
        (F.col("rank") >= _FUZZY_MATCH_RANK).alias("has_typo"),
    )


def enrich_with_facilities(
    silver: DataFrame, directory: DataFrame, min_fuzzy_length: int = 1
) -> DataFrame:
    """Count each study's sites, its matched sites, and the beds and teaching hospitals among the matched facilities.

    Sites are matched on normalized name and country. If there is no exact match, names with at least
    `min_fuzzy_length` characters may match with one typo. A site with several equally good matches stays unlinked.
    """
    study_columns = ["nct_id", "overall_status"]
    sites = silver.select(*study_columns, F.inline_outer("locations")).withColumns(
        _build_facility_keys("facility")
    )
    sites = materialize(sites.select(*study_columns, *_FACILITY_JOIN_KEYS))
    matches = _match_facilities(
        sites.select(*_FACILITY_JOIN_KEYS).dropna().distinct(),
        directory,
        min_fuzzy_length,
    )
    matches = matches.join(
        directory.select("facility_id", "beds", "is_teaching"), "facility_id"
    )
    per_facility = (
        lookup_join(sites, matches, _FACILITY_JOIN_KEYS, "left")
        .groupBy(*study_columns, "facility_id", "beds", "is_teaching")
        .agg(
            F.count("name_key").alias("n_sites"),
            F.count_if("has_typo").alias("n_by_typo"),
        )
    )
    return per_facility.groupBy(*study_columns).agg(
        F.sum("n_sites").alias("n_sites"),
        F.sum(
            F.when(F.col("facility_id").isNull(), 0).otherwise(F.col("n_sites"))
        ).alias("n_linked_sites"),
        F.sum("n_by_typo").alias("n_linked_by_typo"),
        F.count("facility_id").alias("n_facilities"),
        F.count_if("is_teaching").alias("n_teaching_facilities"),
        F.sum("beds").alias("total_beds"),
    )
