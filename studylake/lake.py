"""Access to a deployment's tables under a single root folder."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from studylake.errors import require_setting
from studylake.jobs.silver import SilverLayer
from studylake.session import configure
from studylake.sources.bronze import DEFAULT_TABLE, BronzeTable, bronze_create
from studylake.sources.published import read_published


class Lake:
    """Entry point to the Bronze table, the Silver layer and every published table in `folder`."""

    def __init__(
        self, spark: SparkSession, folder: str, bronze_table: str = DEFAULT_TABLE
    ):
        self.spark = configure(spark)
        self.folder = require_setting("lake folder", folder).rstrip("/")
        self.bronze_table = bronze_table

    @cached_property
    def bronze(self) -> BronzeTable:
        """The Bronze table, which is created on first use."""
        return bronze_create(self.spark, self.bronze_table, self.path("bronze"))

    @cached_property
    def silver(self) -> SilverLayer:
        """The Silver tables, which exist once a refresh has built them."""
        return SilverLayer(self.spark, self.path("silver"))

    def path(self, name: str) -> str:
        """Return the path of a table or group of tables, such as `gold` or `gold/top_sponsors`."""
        return f"{self.folder}/{name}"

    def read(self, name: str, keys: Sequence[str] = ()) -> DataFrame:
        """Read a published table, such as `gold/top_sponsors`. `keys` is required for tables written with upserts."""
        return read_published(self.spark, self.path(name), keys)
