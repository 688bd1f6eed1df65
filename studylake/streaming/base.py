"""Shared utilities for the streaming jobs.

No job sets a watermark, because late rows must never be dropped. State therefore grows with the number of distinct
keys and is stored off-heap in RocksDB, unless the session configures its own state store provider.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from studylake.scratch import is_local, scratch_scope
from studylake.session import session_settings, get_unset_settings
from studylake.sources.published import PublishedTable

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class StreamJob:
    """A streaming DataFrame with a `foreachBatch` handler and a `read` callback that returns its output.

    Spark may replay the last micro-batch after a restart, so the handler must be idempotent. It must also evaluate
    the batch exactly once, even if it writes nothing, because evaluation is what commits the streaming state.
    """

    def __init__(
        self,
        stream: DataFrame,
        folder: str,
        handler: Callable[[DataFrame, int], None],
        read: Callable[[], DataFrame],
        output_mode: str = "update",
    ):
        self.stream = stream
        self.checkpoint = f"{folder}/checkpoint"
        self.handler = handler
        self.read = read
        self.output_mode = output_mode

    def start(self, interval: str = "1 minute") -> StreamingQuery:
        """Start a long-running query that triggers a micro-batch every `interval`."""
        return self._start(processingTime=interval)

    def catch_up(self) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self._start(availableNow=True).awaitTermination()

    def _start(self, **trigger: str | bool) -> StreamingQuery:
        spark = self.stream.sparkSession
        writer = (
            self.stream.writeStream.outputMode(self.output_mode)
            .foreachBatch(self._handle)
            .trigger(**trigger)
        )
        with session_settings(
            spark, get_unset_settings(spark, _get_state_store_settings(spark))
        ):
            return writer.start(checkpointLocation=self.checkpoint)

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.stream.sparkSession):
            self.handler(batch, batch_id)


def build_upsert_job(aggregate: DataFrame, folder: str, keys: list[str]) -> StreamJob:
    """Build a job that upserts the changed rows of a streaming aggregate into `<folder>/table`."""
    table = PublishedTable(aggregate.sparkSession, f"{folder}/table", keys)
    return StreamJob(
        aggregate, folder, lambda batch, _: table.upsert(batch), table.read
    )


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first micro-batch that contains it. Requires update output mode.

    `dropDuplicates` would shuffle all duplicates of a row to one task, whereas partial aggregation combines them
    before the shuffle. A row is new if its minimum and maximum batch timestamps are equal.
    """
    grouped = stream.withColumn("_batch_time", F.current_timestamp()).groupBy(
        *stream.columns
    )
    return (
        grouped.agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


def _get_state_store_settings(spark: SparkSession) -> dict[str, str]:
    settings = {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    # The number of state partitions cannot change later. Only a local session knows its core count at startup.
    if is_local(spark):
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return settings
