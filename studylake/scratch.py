"""Intermediate tables materialized in the cluster's shared checkpoint directory.

These tables truncate lineage, survive executor loss and give the optimizer accurate size statistics for join planning.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from studylake.errors import MissingSettingError
from studylake.sources.folders import Folder

_scope: ContextVar[Folder | None] = ContextVar("scratch_scope", default=None)


def is_local(spark: SparkSession) -> bool:
    """Return True if Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> Folder:
    """Return the checkpoint directory (`spark.checkpoint.dir`), which may only be unset in local mode."""
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not is_local(spark):
            raise MissingSettingError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="studylake-"))
        path = sc.getCheckpointDir()
    return Folder(spark, path)


def create_scratch_folder(spark: SparkSession, name: str) -> str:
    """Create an empty shared directory that is deleted on application exit, and return its path."""
    return get_shared_folder(spark).session_child(f"studylake-{name}").path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the tables materialized inside this context when it exits.

    Yields a function that materializes a result in the parent scope, so it remains available after cleanup.
    """
    parent_scope = _scope.get()
    with get_shared_folder(spark).temporary_child("studylake-scope") as folder:
        token = _scope.set(folder)
        try:
            yield lambda result: _materialize_to_parquet(result, parent_scope, spark)
        finally:
            _scope.reset(token)


def materialize(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write `rows` to a scratch table and read it back, using the `reader` session if provided."""
    return _materialize_to_parquet(rows, _scope.get(), reader or rows.sparkSession)


def _materialize_to_parquet(
    rows: DataFrame, scope: Folder | None, spark: SparkSession
) -> DataFrame:
    base_path = scope.path if scope else create_scratch_folder(spark, "table")
    path = f"{base_path}/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
