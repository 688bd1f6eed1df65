"""Output tables with atomic commits, so readers never see a partial write.

Each write goes to a new numbered subfolder and is committed once Spark writes its `_SUCCESS` marker. A
failed job therefore leaves the table unchanged, a table can be computed from its own previous snapshot, and no
rename is needed, so object stores work too. Nothing is deleted; see `PublishedTable.superseded`.

    silver/studies/00000001-full/      superseded
    silver/studies/00000002-full/      the latest full snapshot
    silver/studies/00000003-upsert/    rows that replace those with the same keys above

When a table has many commits, the latest are compacted into one, such as `00000019-upsert-from3`. An older commit is
included only if it is not much larger than the newer ones combined, so small changes never rewrite a large table.
"""

import re
from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from studylake.sources.folders import Folder

_COMMIT_NAME_PATTERN = re.compile(
    r"(?P<number>\d{8})-(?P<kind>full|append|upsert)(-from(?P<first>\d+))?(-batch(?P<batch>\d+))?"
)
_WRITES_BEFORE_MERGE = 16
_COMPACTION_SIZE_RATIO = 2


class _Commit(NamedTuple):
    path: str
    number: int
    kind: str
    batch_id: int | None
    # Number of the oldest commit this one supersedes, or its own number if it supersedes none.
    first: int


class PublishedTable:
    """A single-writer table stored at `path`. Set `keys` to use `upsert`; omit them to use `append`.

    Writes with a streaming `batch_id` are idempotent: they are skipped if that batch is already committed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.keys = list(keys)
        self.partition_by = list(partition_by)
        self.file_format = file_format
        self._schema = None

    def exists(self) -> bool:
        """Return whether the table has at least one completed commit."""
        return any(self._finished_writes())

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        live_commits = self._live_writes()
        if not live_commits:
            raise FileNotFoundError(
                f"No table has been published in {self.folder.path}"
            )
        return self._combine(live_commits)

    def replace(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Overwrite the table with `df`."""
        self._write(df, "full", batch_id)

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append `df` to the table."""
        self._write(df, "append", batch_id)

    def upsert(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Upsert `df`, replacing all existing rows with matching keys. Only the delta is written."""
        self._require_keys()
        self._write(df, "upsert", batch_id)

    def superseded(self) -> list[str]:
        """List the commit folders that new readers no longer need, for the owner's retention policy to remove."""
        live = self._live_writes()
        return [
            commit.path
            for commit in self._writes()
            if live and commit.number < live[-1].number and commit not in live
        ]

    def _require_keys(self) -> None:
        if not self.keys:
            raise ValueError(
                f"The table in {self.folder.path} takes upserts, so its keys must be given."
            )

    def _combine(self, commits: list[_Commit]) -> DataFrame:
        if any(commit.kind == "upsert" for commit in commits[1:]):
            return self._apply_upserts(self._load(commits[:1]), commits[1:])
        return self._load(commits)

    def _merge_newest(self, kind: str) -> None:
        live_commits = self._live_writes()
        if len(live_commits) <= _WRITES_BEFORE_MERGE:
            return
        sizes = [Folder(self.spark, commit.path).size() for commit in live_commits]
        start = len(live_commits) - 2
        while start and sizes[start - 1] <= _COMPACTION_SIZE_RATIO * sum(sizes[start:]):
            start -= 1
        compacted_kind = f"{kind}-from{live_commits[start].first}" if start else "full"
        self._save(
            self._combine(live_commits[start:]),
            compacted_kind,
            live_commits[-1].batch_id,
        )

    def _apply_upserts(self, base: DataFrame, upserts: list[_Commit]) -> DataFrame:
        """Apply `upserts` to `base`. Only the upserts are ranked; the large base is just anti-joined on their keys."""
        self._require_keys()
        deltas = [
            self._load([commit]).withColumn("_number", F.lit(commit.number))
            for commit in upserts
        ]
        recency_window = Window.partitionBy(*self.keys).orderBy(F.desc("_number"))
        ranked = reduce(DataFrame.unionByName, deltas).withColumn(
            "_number", F.rank().over(recency_window)
        )
        join_condition = [
            F.col(f"old.{key}").eqNullSafe(F.col(f"new.{key}")) for key in self.keys
        ]
        unchanged = base.alias("old").join(
            self._load(upserts).alias("new"), join_condition, "left_anti"
        )
        return unchanged.unionByName(
            ranked.filter(F.col("_number") == 1).drop("_number")
        )

    def _has_batch(self, batch_id: int) -> bool:
        committed_batch_ids = (
            commit.batch_id
            for commit in self._finished_writes()
            if commit.batch_id is not None
        )
        return next(committed_batch_ids, -1) >= batch_id

    def _write(self, df: DataFrame, kind: str, batch_id: int | None) -> None:
        if batch_id is None or not self._has_batch(batch_id):
            if kind != "full":
                self._merge_newest(kind)
            self._save(df, kind, batch_id)

    def _save(self, df: DataFrame, kind: str, batch_id: int | None) -> None:
        commit_number = max((commit.number for commit in self._writes()), default=0) + 1
        commit_name = f"{commit_number:08d}-{kind}" + (
            "" if batch_id is None else f"-batch{batch_id}"
        )
        writer = df.write.format(self.file_format).option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.save(
            f"{self.folder.path}/{commit_name}", partitionBy=self.partition_by or None
        )
        self._schema = df.schema

    def _load(self, commits: list[_Commit]) -> DataFrame:
        df = self.spark.read.load(
            [commit.path for commit in commits],
            format=self.file_format,
            schema=self._schema,
        )
        self._schema = df.schema
        return df

    def _writes(self) -> list[_Commit]:
        """List all commits, including incomplete ones, oldest first."""
        commits = []
        for name in self.folder.names():
            if match := _COMMIT_NAME_PATTERN.fullmatch(name):
                number = int(match["number"])
                batch_id = int(match["batch"]) if match["batch"] else None
                first_number = (
                    0 if match["kind"] == "full" else int(match["first"] or number)
                )
                commits.append(
                    _Commit(
                        f"{self.folder.path}/{name}",
                        number,
                        match["kind"],
                        batch_id,
                        first_number,
                    )
                )
        return commits

    def _finished_writes(self) -> Iterator[_Commit]:
        """Iterate over completed commits, newest first, checking their `_SUCCESS` markers lazily."""
        return (
            commit for commit in reversed(self._writes()) if self._is_finished(commit)
        )

    def _is_finished(self, commit: _Commit) -> bool:
        return Folder(self.spark, f"{commit.path}/_SUCCESS").exists()

    def _live_writes(self) -> list[_Commit]:
        """List completed commits that are not superseded, oldest first. Superseded ones skip the marker check."""
        live_commits = []
        for commit in reversed(self._writes()):
            if (
                not live_commits or commit.number < live_commits[-1].first
            ) and self._is_finished(commit):
                live_commits.append(commit)
        return live_commits[::-1]


def publish(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite the table at `path` with `df` and return the published snapshot."""
    table = PublishedTable(df.sparkSession, path, partition_by=partition_by)
    table.replace(df)
    return table.read()


def read_published(
    spark: SparkSession, path: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Read the table at `path`. `keys` is required if the table uses upserts."""
    return PublishedTable(spark, path, keys).read()
