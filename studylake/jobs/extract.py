"""Fetch registry responses into the landing folder and archive them."""

import logging

from pyspark.sql import DataFrame

from studylake.operators.ordered import composite_sort_key, with_row_number
from studylake.plans.pages import classify_pages, page_counts
from studylake.scratch import materialize, scratch_scope
from studylake.sources.archive import write_archive, read_archive
from studylake.sources.landing import get_max_page_id, save_pages
from studylake.sources.published import publish
from studylake.sources.registry import RegistryConfig, fetch_pages

log = logging.getLogger(__name__)


def fetch_to_landing(
    searches: DataFrame, registry: RegistryConfig, folder: str
) -> dict[str, int]:
    """Fetch each `query_cond` in `searches`, append all responses to `folder`, and return page counts by outcome.

    Page ids continue from the highest id in the landing folder, ordered by search and page number.
    """
    spark = searches.sparkSession
    with scratch_scope(spark):
        sort_key = composite_sort_key("query_cond", "page_number")
        fetched = materialize(fetch_pages(searches, registry)).withColumn(
            "place", sort_key
        )
        pages = with_row_number(
            fetched, "place", "page_id", after=get_max_page_id(spark, folder)
        )
        save_pages(pages, folder)
        if n_truncated := fetched.filter("is_cut_short").count():
            log.warning(
                "%d searches have more than the %d pages that were fetched",
                n_truncated,
                registry.max_pages,
            )
        return _count_outcomes(page_counts(pages))


def archive_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Overwrite `<folder>/archive` with valid pages and `<folder>/rejected` with the rest; return the archive."""
    with scratch_scope(pages.sparkSession):
        classified = materialize(classify_pages(pages))
        rejected = publish(
            classified.filter("NOT is_good").select(*pages.columns, "outcome"),
            f"{folder}/rejected",
        )
        log.info("Rejected pages: %s", _count_outcomes(rejected))
        write_archive(classified.filter("is_good"), f"{folder}/archive")
    return read_archive(pages.sparkSession, f"{folder}/archive")


def _count_outcomes(pages: DataFrame) -> dict[str, int]:
    return dict(sorted(pages.groupBy("outcome").count().collect()))
