"""Incrementally load new and changed studies into Bronze."""

import hashlib
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studylake.operators.ordered import composite_sort_key, with_row_number
from studylake.plans import loading
from studylake.plans.changes import detect_successive_changes
from studylake.schema import BRONZE_KEY
from studylake.scratch import materialize, scratch_scope
from studylake.sources.bronze import BronzeTable
from studylake.sources.folders import Folder
from studylake.sources.published import PublishedTable

log = logging.getLogger(__name__)

_JOURNAL_SCHEMA = "nct_id STRING, ingestion_run_id STRING, delivery_id BIGINT, change STRING, source_updated_at STRING"


class IncrementalLoad:
    """Appends a feed's new and updated studies to Bronze, checkpointing progress in `folder`.

    Pending appends are recorded in a write-ahead journal. Each run is then committed and marked as finished.
    After a failure at any point, unfinished runs are re-evaluated against the current Bronze table. Committed
    rows are skipped and keep their journal entries, so the result matches that of an uninterrupted job.
    """

    def __init__(self, bronze: BronzeTable, folder: str):
        self.bronze = bronze
        self._journal = PublishedTable(
            bronze.spark, f"{folder}/journal", keys=BRONZE_KEY
        )
        self._finished = Folder(bronze.spark, f"{folder}/finished")

    def apply(self, feed: DataFrame) -> dict[str, tuple[int, int]]:
        """Load the feed's unfinished runs in order and return (appended, skipped) delivery counts per run."""
        run_counts = (
            feed.groupBy("ingestion_run_id")
            .agg(F.count_distinct("delivery_id"))
            .collect()
        )
        markers = set(self._finished.names())
        pending = {
            run_id: count
            for run_id, count in sorted(run_counts)
            if _get_marker_filename(run_id) not in markers
        }
        if not pending:
            return {}

        report = {}
        is_pending = F.col("ingestion_run_id").isin(*pending)
        with scratch_scope(self.bronze.spark):
            candidates = self._candidates(
                feed.filter(is_pending), min(pending), max(pending)
            )
            changes = detect_successive_changes(candidates, self.bronze.read())
            changes = materialize(
                changes.filter(F.col("change").isin("new", "updated"))
            )
            rows = candidates.join(materialize(self._numbered(changes)), "delivery_id")
            self._journal.upsert(
                rows.select(*BRONZE_KEY, "delivery_id", "change", "source_updated_at")
            )
            appended = dict(
                self.journal()
                .filter(is_pending)
                .groupBy("ingestion_run_id")
                .count()
                .collect()
            )

            def finish_run(run_id: str) -> None:
                (self._finished / _get_marker_filename(run_id)).touch()
                report[run_id] = appended.get(run_id, 0), pending[
                    run_id
                ] - appended.get(run_id, 0)
                log.info("Run %s: %d appended, %d skipped", run_id, *report[run_id])

            self.bronze.append_runs(
                rows.withColumn("extracted_at", F.current_timestamp()),
                list(pending),
                finish_run,
            )
        return report

    def journal(self) -> DataFrame:
        """Return the journal of appended rows, with each row's source delivery and change type."""
        if self._journal.exists():
            return self._journal.read()
        return self.bronze.spark.createDataFrame([], _JOURNAL_SCHEMA)

    def _candidates(self, feed: DataFrame, first_run: str, last_run: str) -> DataFrame:
        """Return the first keyed delivery per (study, run), excluding pairs already in Bronze."""
        deduplicated = loading.deduplicate_keep_first(
            loading.get_keyed_deliveries(feed), ["delivery_id"]
        )
        return materialize(
            loading.drop_already_loaded(
                deduplicated, self.bronze.read_runs(first_run, last_run)
            )
        )

    def _numbered(self, changes: DataFrame) -> DataFrame:
        """Assign record ids in run order so that ties on the update date resolve to the later run."""
        sort_key = composite_sort_key("ingestion_run_id", "delivery_id")
        numbered = with_row_number(
            changes.withColumn("place", sort_key),
            "place",
            "record_id",
            self.bronze.last_record_id(),
        )
        return numbered.select("delivery_id", "change", "record_id")


def _get_marker_filename(run_id: str) -> str:
    """Return a run's marker file name: the run id if it is short ASCII alphanumeric, otherwise its SHA-256 digest."""
    return (
        run_id
        if run_id.isascii() and run_id.isalnum() and len(run_id) < 64
        else hashlib.sha256(run_id.encode()).hexdigest()
    )
