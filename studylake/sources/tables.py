"""Read a data folder's Parquet input tables with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from studylake import schema
from studylake.session import configure
from studylake.sources.folders import Folder

TABLE_SCHEMAS = {
    "raw_studies": schema.BRONZE_SCHEMA,
    "api_pages": schema.PAGE_SCHEMA,
    "study_feed": schema.FEED_SCHEMA,
    "study_watches": schema.WATCH_SCHEMA,
    "search_terms": schema.SEARCH_SCHEMA,
    "facility_directory": schema.FACILITY_SCHEMA,
    "disease_vocabulary": schema.DISEASE_SCHEMA,
}
# Spark's minimum input split size.
_MIN_SPLIT_BYTES = 4 * 2**20


def read_parquet(spark: SparkSession, path: str, declared_schema: str) -> DataFrame:
    """Read a Parquet file or folder, raising a clear error if it is missing."""
    return spark.read.schema(declared_schema).parquet(
        Folder(spark, path).require().path
    )


def read_table(
    spark: SparkSession, folder: str, name: str, spread: bool = False
) -> DataFrame:
    """Read `<folder>/<name>.parquet`, after applying the library's settings to the session.

    Callers that parse every row should set `spread` to repartition small inputs; see `repartition_if_small`.
    """
    path = f"{folder}/{name}.parquet"
    df = read_parquet(configure(spark), path, TABLE_SCHEMAS[name])
    return repartition_if_small(df, path) if spread else df


def repartition_if_small(df: DataFrame, path: str) -> DataFrame:
    """Repartition `df` if its input at `path` is too small for one split per core. Larger inputs are not shuffled."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    if Folder(df.sparkSession, path).size() < n_cores * _MIN_SPLIT_BYTES:
        return df.repartition(n_cores)
    return df
