"""Synthetic documents for testing the corpus operators."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id bigint, text string, lang string, source string"
_SYLLABLES = "ba de fi go ku la me ni po ru sa te vi wo zu".split()
_FUNCTION_WORDS = "the of and to a in is that".split()


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0 and a fixed language and source."""
    return spark.createDataFrame(
        [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)], SCHEMA
    )


def random_word(rng: random.Random) -> str:
    return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3)))


def random_text(rng: random.Random, n_words: int) -> str:
    """Generate sentences of synthetic words mixed with about 25% English function words."""
    words = [
        rng.choice(_FUNCTION_WORDS) if rng.random() < 0.25 else random_word(rng)
        for _ in range(n_words)
    ]
    return " ".join(
        f"{' '.join(words[start : start + 11]).capitalize()}."
        for start in range(0, n_words, 11)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Apply up to `n_edits` random word substitutions, deletions or insertions."""
    words = text.split()
    for _ in range(n_edits):
        index = rng.randrange(len(words) + 1)
        words[index : index + rng.randint(0, 1)] = [random_word(rng)] * rng.randint(
            0, 1
        )
    return " ".join(words)


def column(df: DataFrame, name: str) -> list:
    """Collect a column's values, ordered by `doc_id`."""
    return [
        row[1]
        for row in sorted(df.select("doc_id", name).collect(), key=lambda row: row[0])
    ]
