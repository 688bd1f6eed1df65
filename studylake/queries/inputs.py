"""Shared inputs for the built-in queries. `data` is the folder containing the input tables."""

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from studylake.plans.pages import explode_studies
from studylake.plans.silver import MEMBERS, get_current_studies
from studylake.scratch import create_scratch_folder
from studylake.session import configure
from studylake.sources.bronze import BronzeTable, bronze_create
from studylake.sources.landing import read_pages, save_pages
from studylake.sources.tables import read_table

# Queries use this fixed timestamp as the current time so that results are reproducible.
RUN_TIME = datetime(2026, 1, 15, tzinfo=UTC)
AS_OF = RUN_TIME.date()


def bronze(spark: SparkSession, data: str, spread: bool = False) -> DataFrame:
    """Read the Bronze history. Set `spread` for queries that parse every row; see `read_table`."""
    return read_table(spark, data, "raw_studies", spread)


def silver(spark: SparkSession, data: str, *members: str) -> DataFrame:
    """Return the current version of each study with the requested fields (all fields by default)."""
    return get_current_studies(bronze(spark, data, spread=True), members or MEMBERS)


def pages(spark: SparkSession, data: str) -> DataFrame:
    """Read all API responses, including invalid ones."""
    return read_table(spark, data, "api_pages", spread=True)


def read_fetched_studies(spark: SparkSession, data: str) -> DataFrame:
    """Read the studies from valid responses, each with its full JSON payload."""
    return explode_studies(pages(spark, data))


def feed(spark: SparkSession, data: str) -> DataFrame:
    """Read the study feed, including redeliveries."""
    return read_table(spark, data, "study_feed", spread=True)


def watches(spark: SparkSession, data: str) -> DataFrame:
    """Read the study watches (subscriptions to individual studies)."""
    return read_table(spark, data, "study_watches")


def read_searches(spark: SparkSession, data: str) -> DataFrame:
    """Read the saved condition searches."""
    return read_table(spark, data, "search_terms")


def facilities(spark: SparkSession, data: str) -> DataFrame:
    """Read the healthcare facility directory, which shares no join key with the studies."""
    return read_table(spark, data, "facility_directory")


def read_diseases(spark: SparkSession, data: str) -> DataFrame:
    """Read the disease vocabulary, including synonyms and parent diseases."""
    return read_table(spark, data, "disease_vocabulary")


def create_landing_folder(spark: SparkSession, data: str) -> str:
    """Write all API responses to a new landing folder and return its path."""
    folder = create_scratch_folder(spark, "landing")
    save_pages(pages(spark, data), folder)
    return folder


def read_saved_pages(spark: SparkSession, data: str) -> DataFrame:
    """Write the API responses to landing files and read them back."""
    return read_pages(spark, create_landing_folder(spark, data))


def generate_table_name() -> str:
    """Generate a Bronze table name in a unique namespace."""
    return f"bronze_{uuid.uuid4().hex[:12]}.raw_studies"


def create_empty_bronze(spark: SparkSession) -> BronzeTable:
    """Create an empty Bronze table in a scratch folder."""
    return bronze_create(
        configure(spark), generate_table_name(), create_scratch_folder(spark, "bronze")
    )


def create_bronze_copy(spark: SparkSession, data: str) -> BronzeTable:
    """Copy the Bronze history into a new table so that the input table is never modified."""
    table = create_empty_bronze(spark)
    table.append(bronze(spark, data, spread=True), check=False)
    return table
