"""Derived trial attributes, as column expressions over the Silver study table."""

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from studylake.functions.text import (
    ColumnOrName,
    as_column,
    sorted_distinct_lower,
    sorted_distinct,
)

ACTIVE_STATUSES = (
    "RECRUITING",
    "NOT_YET_RECRUITING",
    "ENROLLING_BY_INVITATION",
    "ACTIVE_NOT_RECRUITING",
)
STOPPED_STATUSES = ("TERMINATED", "WITHDRAWN")
ENDED_STATUSES = ("COMPLETED", "TERMINATED")
UNSPECIFIED_PHASE = "UNSPECIFIED"

# Regex for each imaging modality, matched against lowercase text.
MODALITIES = {
    "PET_CT": r"\bpet\s*[-/ ]\s*ct\b",
    "PET": r"\bpet\b|positron emission",
    "MRI": r"\bmri\b|magnetic resonance",
    "CT": r"\bct\b|computed tomography",
    "SPECT": r"\bspect\b",
    "ULTRASOUND": r"ultraso(und|nograph)",
}
_HYBRID_MODALITY = "PET_CT"


def has_status(*statuses: str) -> Column:
    """Return whether the trial has one of `statuses`. A null status yields false rather than null."""
    return F.coalesce(F.col("overall_status").isin(*statuses), F.lit(False))


def is_active() -> Column:
    """Return whether the trial is recruiting, not yet recruiting or still running."""
    return has_status(*ACTIVE_STATUSES).alias("is_active")


def matches_subject_term(term: str | Column) -> Column:
    """Return whether any condition or keyword contains `term` as a literal, case-insensitive substring."""
    lower_term = F.lower(F.lit(term))
    matches = [
        F.exists(col, lambda text: F.lower(text).contains(lower_term))
        for col in ("conditions", "keywords")
    ]
    return F.coalesce(matches[0] | matches[1], F.lit(False))


def is_lymphoma() -> Column:
    """Return whether a condition or keyword mentions lymphoma. The title is not searched."""
    return matches_subject_term("lymphoma").alias("is_lymphoma")


def phase_label() -> Column:
    """Return the sorted distinct phases joined by '/', or UNSPECIFIED if there are none."""
    label = F.array_join(sorted_distinct("phases"), "/")
    return F.coalesce(F.nullif(label, F.lit("")), F.lit(UNSPECIFIED_PHASE)).alias(
        "phase_label"
    )


def span_days() -> Column:
    """Return the days from start to completion; negative if completion precedes start."""
    return F.datediff("completion_date", "start_date").alias("span_days")


def duration_days() -> Column:
    """Return the days from start to completion; null if either date is missing or completion precedes start."""
    days = span_days()
    return F.when(days >= 0, days).alias("duration_days")


def countries() -> Column:
    """Return the sorted distinct countries of the trial's sites."""
    return sorted_distinct("locations.country").alias("countries")


def distinct_conditions() -> Column:
    """Return the conditions, lowercased, deduplicated and sorted."""
    return sorted_distinct_lower("conditions").alias("conditions")


def distinct_interventions() -> Column:
    """Return the intervention names, lowercased, deduplicated and sorted."""
    return sorted_distinct_lower("interventions.name").alias("interventions")


def subject_terms() -> Column:
    """Return the sorted union of the lowercased conditions and keywords."""
    return sorted_distinct_lower(F.concat("conditions", "keywords")).alias("terms")


def imaging_search_text() -> Column:
    """Concatenate the lowercased title, keywords and intervention names with '|' so no pattern matches across them."""
    return F.lower(
        F.concat_ws("|", "brief_title", "keywords", "interventions.name")
    ).alias("imaging_text")


def _with_ascii_boundaries(pattern: str) -> str:
    """Rewrite word boundaries as ASCII lookarounds; before Java 19 they treat all Unicode letters as word characters.

    A leading boundary is checked after the word's first letter matches, which skips the check at most positions.
    """
    pattern = re.sub(r"\\b([a-z])(?=[a-z])", r"\1(?<!\\w\1)", pattern)
    return pattern.replace(r"\b", r"(?:(?<=\w)(?!\w)|(?<!\w)(?=\w))")


def extract_modalities(
    text: ColumnOrName, patterns: Mapping[str, str] = MODALITIES
) -> Column:
    """Return the sorted modalities mentioned in lowercase `text`. 'PET/CT' does not also count as PET or CT."""
    text = as_column(text)
    patterns = {
        name: _with_ascii_boundaries(pattern) for name, pattern in patterns.items()
    }
    hybrid_pattern = patterns.get(_HYBRID_MODALITY)
    masked_text = (
        F.regexp_replace(text, hybrid_pattern, " ") if hybrid_pattern else text
    )
    matches = [
        F.when((text if name == _HYBRID_MODALITY else masked_text).rlike(pattern), name)
        for name, pattern in patterns.items()
    ]
    return sorted_distinct(F.array(*matches)).alias("modalities")
