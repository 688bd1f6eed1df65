"""SparkSession creation and the configuration the library relies on."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Required for correct results.
REQUIRED_SETTINGS = {
    # Run IDs, load dates and time windows are all defined in UTC.
    "spark.sql.session.timeZone": "UTC",
    # Keep the last value when a JSON object has duplicate keys.
    "spark.sql.variant.allowDuplicateKeys": "true",
}
# These only affect performance, so values already set on the session take precedence.
TUNING_SETTINGS = {
    # `lookup_join` relies on adaptive query execution (AQE) to split partitions skewed by hot keys.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Shuffled JSON is small but expensive to parse, so even small partitions justify their own task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # This rule adds a filter before every `explode`, which extracts and cleans the array two extra times.
    "spark.sql.optimizer.excludedRules": "org.apache.spark.sql.catalyst.optimizer.InferFiltersFromGenerate",
    # Rows can contain large strings, so limit Arrow batches by byte size as well as row count.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's settings to an existing session."""
    for key, value in (
        get_unset_settings(spark, TUNING_SETTINGS) | REQUIRED_SETTINGS
    ).items():
        spark.conf.set(key, value)
    return spark


def get_unset_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    """Return the entries in `settings` that are not explicitly set on the session."""
    return {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }


def create_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Return a configured session. If `master` is omitted, the master URL comes from spark-submit."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName("studylake").config(
        map=defaults | (settings or {})
    )
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply `settings`, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
