"""Study features, represented as tokens and hashed into a fixed-length vector.

Feature hashing needs no vocabulary, so model size is independent of the data and unseen values are handled safely.
"""

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column
from pyspark.sql import functions as F

from studylake.functions import trials
from studylake.functions.text import sorted_distinct

N_FEATURES = 2**14
# The study fields read by `design_tokens` and `setting_tokens`.
DESIGN_FIELDS = ("phases", "study_type")
SETTING_FIELDS = (
    "lead_sponsor_class",
    "collaborators",
    "conditions",
    "interventions",
    "locations",
)


def is_held_out() -> Column:
    """Flag the 20% holdout set excluded from all training: studies whose id ends in 0 or 5."""
    return F.substring("nct_id", -1, 1).isin("0", "5").alias("held_out")


def build_hashing_tf() -> HashingTF:
    """Build the pipeline stage that hashes `tokens` into the `features` vector."""
    return HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=N_FEATURES, binary=True
    )


def _scalar_token(name: str, value: Column) -> Column:
    return F.array(F.concat_ws("=", F.lit(name), value))


def _array_tokens(name: str, values: Column) -> Column:
    return F.transform(values, lambda value: F.concat(F.lit(f"{name}="), value))


def _length_tokens(name: str) -> Column:
    """Return a token for each threshold an array's length reaches, so similar lengths share most of their tokens."""
    thresholds_met = F.filter(
        F.lit([1, 2, 3, 5, 10, 30, 100]),
        lambda threshold: F.array_size(name) >= threshold,
    )
    return _array_tokens(f"{name}_from", thresholds_met.cast("array<string>"))


def setting_tokens() -> Column:
    """Return tokens for sponsor class, conditions, intervention types and collaborator/intervention/site counts."""
    return F.concat(
        _scalar_token("sponsor_class", F.col("lead_sponsor_class")),
        _array_tokens("condition", trials.distinct_conditions()),
        _array_tokens("intervention_type", sorted_distinct("interventions.type")),
        *map(_length_tokens, ("collaborators", "interventions", "locations")),
    )


def design_tokens() -> Column:
    """Return tokens for the study's phase label and type."""
    return F.concat(
        _scalar_token("phase", trials.phase_label()),
        _scalar_token("study_type", F.col("study_type")),
    )


def title_tokens() -> Column:
    """Return a lowercase token for every word in the title."""
    title = F.lower(F.coalesce("brief_title", F.lit("")))
    return _array_tokens(
        "title", F.regexp_extract_all(title, F.lit(r"[\p{L}\p{N}-]+"), 0)
    )
