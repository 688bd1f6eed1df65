"""Model evaluation metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studylake.operators.ordered import with_offsets


def area_under_roc(
    predictions: DataFrame, label_col: str, probability_col: str
) -> DataFrame:
    """Return one row with `n_held_out` and `area_under_roc`, which is null unless both labels (0 and 1) occur.

    The AUC is exact, and tied pairs count as 0.5.
    """
    score_counts = predictions.groupBy(F.col(probability_col).alias("step")).agg(
        F.count_if(F.col(label_col) == 1).alias("positives"),
        F.count_if(F.col(label_col) == 0).alias("negatives"),
    )
    score_counts = with_offsets(score_counts, "step", "negatives", "negatives_below")
    outranked_negatives = F.col("negatives_below") + F.col("negatives") / 2
    n_pairs = F.sum("positives").cast("double") * F.sum("negatives")
    return score_counts.withColumn(
        "wins", F.col("positives") * outranked_negatives
    ).agg(
        F.coalesce(F.sum("positives") + F.sum("negatives"), F.lit(0)).alias(
            "n_held_out"
        ),
        F.try_divide(F.sum("wins"), n_pairs).alias("area_under_roc"),
    )
