"""Build a tokenized training mix from raw documents.

    spark-submit corpus_pipeline.py --data tables/ --output tokens/

Each stage takes the Spark session, the previous stage's output and the input table directory. Stage results are
materialized in the shared checkpoint directory, so losing an executor never recomputes an earlier stage.

The first stage drops texts that are null, empty or have no words, and the second drops duplicate rows. Long texts
are not truncated, a null source is treated like any other source, extra columns pass through, and empty input
produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studylake import configure, create_session
from studylake.llm.bpe import ByteTokenizer, read_ranks
from studylake.llm.documents import read_documents, text_or_empty
from studylake.llm.exact_dedup import drop_duplicates
from studylake.llm.jaccard_join import drop_near_duplicates
from studylake.llm.mixing import plan_mix
from studylake.llm.quality import drop_low_quality
from studylake.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the weakly supervised quality classifier rejects."""
    configure(spark)
    return drop_low_quality(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the document with the highest ID."""
    return drop_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster (five-word shingles, Jaccard threshold 0.8)."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources with cyclic weights 5, 2, 1, capped at 150% of the word count and two epochs."""
    return plan_mix(docs, weights=(5, 2, 1), budget_ratio=1.5, max_epochs=2).stream(
        docs
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids`, recording in `is_lossless` whether they decode to the original text."""
    configure(spark)
    result = ByteTokenizer(read_ranks()).round_trip(text_or_empty())
    is_lossless = result["decoded"] == text_or_empty().cast("binary")
    encoded_df = docs.withColumns(
        {
            "token_ids": result["ids"],
            "n_tokens": F.size(result["ids"]),
            "is_lossless": is_lossless,
        }
    )
    return encoded_df.drop("text")


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("ngram_jaccard_join", remove_near_copies),
    ("source_mixing", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all `STAGES` to the `documents` table in `sf_dir`."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and tokenize a corpus."
    )
    parser.add_argument(
        "--data", required=True, help="the folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the tokenized documents"
    )
    options = parser.parse_args()
    run(create_session(), options.data).write.parquet(options.output)


if __name__ == "__main__":
    main()
