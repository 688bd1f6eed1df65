"""The persisted Silver layer: a study table and one child table per array column."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studylake.functions.study import version_sort_key
from studylake.jobs.parallel import run_in_parallel
from studylake.operators.ranking import last_per_key
from studylake.plans import silver
from studylake.plans.loading import get_keyed_deliveries
from studylake.scratch import materialize, scratch_scope
from studylake.sources.published import PublishedTable


class SilverLayer:
    """Manages the tables `<folder>/studies` and `<folder>/study_<kind>s`, all keyed by `nct_id`.

    `build` does a full refresh from Bronze. `update` and `merge` upsert only the changed studies.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._studies = PublishedTable(spark, f"{folder}/studies", keys=["nct_id"])
        self._children = {
            kind: PublishedTable(spark, f"{folder}/study_{kind}s", keys=["nct_id"])
            for kind in silver.CHILD_COLUMNS
        }
        self._progress = PublishedTable(spark, f"{folder}/progress")

    def studies(self) -> DataFrame:
        """Read the study table: one row per study, including its array columns."""
        return self._studies.read()

    def child(self, kind: str) -> DataFrame:
        """Read the child table of phases, conditions, keywords, collaborators, interventions or locations."""
        return self._children[kind].read().dropna(subset="ordinal")

    def all_children(self) -> DataFrame:
        """Return the union of the six child tables in a common schema with `kind`, `name` and `detail`."""
        return reduce(
            DataFrame.union,
            [
                silver.to_common_child_schema(self.child(kind), kind)
                for kind in self._children
            ],
        )

    def build(
        self, bronze: DataFrame, kinds: Iterable[str] = tuple(silver.CHILD_COLUMNS)
    ) -> None:
        """Rebuild the study table from Bronze, along with the child tables in `kinds` and any that already exist."""
        self._studies.replace(silver.get_current_studies(bronze))
        studies = self.studies()
        run_in_parallel(
            self.spark,
            lambda kind: self._children[kind].replace(
                silver.explode_child_table(studies, kind)
            ),
            {*kinds, *self._stored_kinds()},
        )

    def update(self, bronze: DataFrame, rebuild: bool = False) -> None:
        """Incrementally apply the Bronze rows loaded since the last update. The first update runs a full `build`.

        Loads assign increasing record ids, so the result matches a full build. History backfilled below the
        record id watermark requires `rebuild`.
        """
        watermark = (
            self._progress.read().first().last_record_id
            if self._progress.exists()
            else None
        )
        if rebuild or watermark is None:
            self.build(bronze)
        else:
            with scratch_scope(self.spark):
                self._upsert(
                    silver.get_current_studies(
                        bronze.filter(F.col("record_id") > watermark)
                    )
                )
        self._progress.replace(bronze.agg(F.max("record_id").alias("last_record_id")))

    def merge(self, feed: DataFrame) -> DataFrame:
        """Upsert each study's latest delivery unless a later version is stored; return each changed id's `action`."""
        latest = last_per_key(
            get_keyed_deliveries(feed), ["nct_id"], version_sort_key("delivery_id")
        )
        incoming = silver.to_silver_studies(latest).withColumns(
            {
                "extracted_at": F.col("fetched_at"),
                "record_id": F.lit(None).cast("bigint"),
            }
        )
        return self._upsert(incoming)

    def _upsert(self, incoming: DataFrame) -> DataFrame:
        """Upsert the incoming studies that are new or at least as recent as the existing version.

        The study table is written last, so a retry after a partial failure computes the same changes. If a
        study's array is now empty, a tombstone row with a null ordinal hides its old child rows.
        """
        existing = self.studies()
        # Inside a struct, a null date sorts first and compares equal to another null.
        update_date = F.struct("last_update_date")
        is_new = F.col("stored_update").isNull()
        changes = materialize(
            incoming.join(
                existing.select("nct_id", update_date.alias("stored_update")),
                "nct_id",
                "left",
            )
            .filter(is_new | (update_date >= F.col("stored_update")))
            .select(
                *existing.columns,
                F.when(is_new, "inserted").otherwise("replaced").alias("action"),
            )
        )
        run_in_parallel(
            self.spark,
            lambda kind: self._children[kind].upsert(
                silver.explode_child_table(changes, kind, keep_empty=True)
            ),
            self._stored_kinds(),
        )
        self._studies.upsert(changes.drop("action"))
        return changes.select("nct_id", "action")

    def _stored_kinds(self) -> list[str]:
        return [kind for kind, table in self._children.items() if table.exists()]
