"""Archive of valid API responses, stored as UTF-8 JSON Lines: `{"page_id": 7, "http_status": 200, "page": {...}}`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studylake.sources.published import PublishedTable

_PAGE_FIELD_PREFIX = ',"page":'
_METADATA_SCHEMA = "page_id BIGINT, http_status INT"


def write_archive(pages: DataFrame, path: str) -> None:
    """Overwrite the archive at `path` with `pages`, whose bodies must be valid JSON.

    Line breaks in valid JSON only occur between tokens, so removing them does not change any key or value.
    """
    single_line_body = F.regexp_replace("body", r"[\r\n][ \t]*", "")
    metadata_prefix = F.format_string(
        '{"page_id":%d,"http_status":%d', "page_id", "http_status"
    )
    line = F.concat(
        metadata_prefix, F.lit(_PAGE_FIELD_PREFIX), single_line_body, F.lit("}")
    )
    PublishedTable(pages.sparkSession, path, file_format="text").replace(
        pages.select(line.alias("value"))
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the archived responses into `page_id`, `http_status` and `body` columns."""
    metadata_prefix = F.substring_index("value", _PAGE_FIELD_PREFIX, 1)
    body_offset = F.length(metadata_prefix) + len(_PAGE_FIELD_PREFIX)
    body = F.substring("value", body_offset + 1, F.length("value") - body_offset - 1)
    metadata = F.from_json(F.concat(metadata_prefix, F.lit("}")), _METADATA_SCHEMA)
    lines = PublishedTable(spark, path, file_format="text").read()
    return lines.select(metadata.alias("facts"), body.alias("body")).select(
        "facts.*", "body"
    )
