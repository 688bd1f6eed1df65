"""Models for early-stop risk, study duration and phase imputation.

Each job trains on the studies that are not held out, saves the model under `<folder>/models`, scores every
study with the saved model, and publishes scores to `<folder>/scores` and holdout metrics to `<folder>/quality`.
Status, dates, results and ids are never used as features.
"""

import logging
import uuid
from datetime import UTC, datetime

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studylake.functions import trials
from studylake.models import features
from studylake.models.metrics import area_under_roc
from studylake.operators.quantiles import histogram, quantile
from studylake.scratch import materialize
from studylake.sources.published import publish

log = logging.getLogger(__name__)

# Features are not standardized, so regularization shrinks the weights of rare tokens more than common ones.
_LINEAR = {"standardization": False, "maxIter": 30, "tol": 1e-4}
_PRIOR_STRENGTH = 5.0


def _build_examples(silver: DataFrame, target: Column, *tokens: Column) -> DataFrame:
    return materialize(
        silver.select(
            "nct_id", target, features.is_held_out(), F.concat(*tokens).alias("tokens")
        )
    )


def _select_split(examples: DataFrame, target_col: str, held_out: bool) -> DataFrame:
    return examples.filter(
        F.col(target_col).isNotNull() & (F.col("held_out") == held_out)
    )


def _fit_and_save(
    training: DataFrame, folder: str, estimator: Estimator
) -> PipelineModel:
    path = f"{folder}/models/{datetime.now(UTC):%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex[:8]}"
    Pipeline(stages=[features.build_hashing_tf(), estimator]).fit(training).save(path)
    return PipelineModel.load(path)


def _publish_metrics(metrics: DataFrame, folder: str) -> None:
    log.info(
        "Held-out quality in %s: %s",
        folder,
        publish(metrics, f"{folder}/quality").first().asDict(),
    )


def early_stop_risk(silver: DataFrame, folder: str) -> DataFrame:
    """Predict each study's `risk` of being terminated or withdrawn rather than completed, using logistic regression.

    The risk defaults to 0.5 unless the training set contains both outcomes.
    """
    label = F.when(trials.has_status(*trials.STOPPED_STATUSES), 1).when(
        trials.has_status("COMPLETED"), 0
    )
    examples = _build_examples(
        silver,
        label.alias("label"),
        features.design_tokens(),
        features.setting_tokens(),
    )
    training = _select_split(examples, "label", held_out=False)
    n_training, n_stopped = training.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if 0 < n_stopped < n_training:
        model = _fit_and_save(
            training,
            folder,
            LogisticRegression(regParam=_PRIOR_STRENGTH / n_training, **_LINEAR),
        )
        scored = model.transform(examples).withColumn(
            "risk", vector_to_array(F.col("probability"))[1]
        )
    else:
        scored = examples.withColumn("risk", F.lit(0.5))

    scores = publish(
        scored.select("nct_id", "label", "held_out", "risk"), f"{folder}/scores"
    )
    _publish_metrics(
        area_under_roc(_select_split(scores, "label", held_out=True), "label", "risk"),
        folder,
    )
    return scores


def duration_prediction(silver: DataFrame, folder: str) -> DataFrame:
    """Return each study's `predicted_days`, using ridge regression on the log durations of completed studies.

    Durations are first clipped to their 2nd and 98th percentiles so that placeholder dates cannot skew the fit.
    """
    actual_days = F.when(trials.has_status("COMPLETED"), trials.duration_days()).alias(
        "actual_days"
    )
    examples = _build_examples(
        silver, actual_days, features.design_tokens(), features.setting_tokens()
    )
    training = _select_split(examples, "actual_days", held_out=False)
    aggregations = [
        F.sum("frequency"),
        *[quantile("actual_days", q) for q in (0.02, 0.5, 0.98)],
    ]
    n_training, lower_bound, median, upper_bound = (
        histogram(training, [], "actual_days").agg(*aggregations).first()
    )

    def clip(days: Column) -> Column:
        return F.greatest(F.lit(lower_bound), F.least(days, F.lit(upper_bound)))

    if n_training:
        regression = LinearRegression(regParam=_PRIOR_STRENGTH / n_training, **_LINEAR)
        model = _fit_and_save(
            training.withColumn("label", F.log1p(clip(F.col("actual_days")))),
            folder,
            regression,
        )
        scored = model.transform(examples).withColumn(
            "predicted_days", clip(F.expm1("prediction"))
        )
    else:
        scored = examples.withColumn("predicted_days", F.lit(None).cast("double"))

    scores = publish(
        scored.select("nct_id", "actual_days", "held_out", "predicted_days"),
        f"{folder}/scores",
    )
    metrics = _select_split(scores, "actual_days", held_out=True).agg(
        F.count("*").alias("n_held_out"),
        F.avg(F.abs(F.col("actual_days") - F.col("predicted_days"))).alias(
            "mean_absolute_error"
        ),
        F.avg(F.abs(F.col("actual_days") - F.lit(median))).alias("baseline_error"),
    )
    _publish_metrics(metrics, folder)
    return scores


def phase_imputation(silver: DataFrame, folder: str) -> DataFrame:
    """A `predicted_phase` for each interventional study, by multinomial regression on its title and setting."""
    known_phase = F.nullif(trials.phase_label(), F.lit(trials.UNSPECIFIED_PHASE)).alias(
        "known_phase"
    )
    interventional = silver.filter(F.col("study_type") == "INTERVENTIONAL")
    examples = _build_examples(
        interventional, known_phase, features.title_tokens(), features.setting_tokens()
    )
    training = _select_split(examples, "known_phase", held_out=False)
    phase_counts = dict(
        training.groupBy("known_phase")
        .count()
        .orderBy(F.desc("count"), "known_phase")
        .collect()
    )
    phases = F.lit(list(phase_counts)).cast("array<string>")
    most_common_phase = F.get(phases, 0)
    if len(phase_counts) > 1:
        labelled = training.withColumn(
            "label", F.array_position(phases, F.col("known_phase")) - 1
        )
        penalty = _PRIOR_STRENGTH / sum(phase_counts.values())
        model = _fit_and_save(
            labelled,
            folder,
            LogisticRegression(family="multinomial", regParam=penalty, **_LINEAR),
        )
        scored = model.transform(examples).withColumn(
            "predicted_phase", phases[F.col("prediction").cast("int")]
        )
    else:
        scored = examples.withColumn("predicted_phase", most_common_phase)

    scores = publish(
        scored.select("nct_id", "known_phase", "held_out", "predicted_phase"),
        f"{folder}/scores",
    )
    metrics = _select_split(scores, "known_phase", held_out=True).agg(
        F.count("*").alias("n_held_out"),
        F.avg((F.col("known_phase") == F.col("predicted_phase")).cast("int")).alias(
            "accuracy"
        ),
        F.avg((F.col("known_phase") == most_common_phase).cast("int")).alias(
            "baseline_accuracy"
        ),
    )
    _publish_metrics(metrics, folder)
    return scores
