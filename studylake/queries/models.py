"""Queries that train a model on the current studies and return its predictions."""

from pyspark.sql import DataFrame, SparkSession

from studylake.models import predictors, topics
from studylake.models.features import DESIGN_FIELDS, SETTING_FIELDS
from studylake.queries import inputs
from studylake.scratch import create_scratch_folder


def early_stop_risk(spark: SparkSession, data: str) -> DataFrame:
    """Predict each study's risk of stopping early, using a model trained on studies that have ended."""
    silver = inputs.silver(
        spark, data, "overall_status", *DESIGN_FIELDS, *SETTING_FIELDS
    )
    return predictors.early_stop_risk(
        silver, create_scratch_folder(spark, "early_stop")
    )


def duration_prediction(spark: SparkSession, data: str) -> DataFrame:
    """Predict each study's duration, using a model trained on completed studies."""
    silver = inputs.silver(
        spark,
        data,
        "overall_status",
        "start_date",
        "completion_date",
        *DESIGN_FIELDS,
        *SETTING_FIELDS
    )
    return predictors.duration_prediction(
        silver, create_scratch_folder(spark, "duration")
    )


def phase_imputation(spark: SparkSession, data: str) -> DataFrame:
    """A suggested phase for each interventional study, learned from those that state one."""
    silver = inputs.silver(spark, data, "brief_title", *DESIGN_FIELDS, *SETTING_FIELDS)
    return predictors.phase_imputation(silver, create_scratch_folder(spark, "phase"))


def trial_topics(spark: SparkSession, data: str) -> DataFrame:
    """Cluster studies into twelve research topics by their conditions and keywords."""
    silver = inputs.silver(spark, data, "conditions", "keywords")
    return topics.trial_topics(silver, create_scratch_folder(spark, "topics"), 12)
