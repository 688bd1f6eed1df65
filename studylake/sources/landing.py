"""Readers and writers for the landing folder (raw API responses) and the feed folder (study deliveries).

A landing folder may contain two kinds of file:

* bundles, in the `bundles` subfolder: JSON Lines with one response per line, holding the raw body and request
  metadata. They are splittable and avoid creating a small file for every response;
* single-response files, under any other name, each holding one raw response body, pretty-printed or not.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from studylake.errors import require_setting
from studylake.operators.joins import never_broadcast
from studylake.operators.ordered import with_row_number
from studylake.schema import FEED_SCHEMA, PAGE_COLUMNS, PAGE_SCHEMA
from studylake.sources.folders import Folder
from studylake.sources.tables import read_parquet

log = logging.getLogger(__name__)

_BUNDLES_FOLDER = "bundles"
_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"
# Bundles store each body as one string, and by default the JSON reader rejects strings over 20 million characters.
_BUNDLE_OPTIONS = {"timestampFormat": _TIME_FORMAT, "maxStringLen": 2**31 - 1}
_SOURCE_FILE = "_metadata.file_path AS source_file"
_NUMBER_WIDTH = 20


def save_pages(pages: DataFrame, folder: str) -> None:
    """Append fetched responses, including failed ones, to a landing folder as bundles."""
    pages.select(*PAGE_COLUMNS).write.json(
        f"{folder}/{_BUNDLES_FOLDER}", mode="append", timestampFormat=_TIME_FORMAT
    )


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read a landing folder or a single file into one row per response, with its `source_file`.

    Single-response files get page IDs after the bundled responses, in natural sort order of their paths.
    Bodies are not parsed here, so a malformed one can be reported without failing the read. Every file
    produces a row; the body is null if the file is empty, is not UTF-8 or has a name Spark treats as hidden.
    """
    root = Folder(spark, require_setting("input path", path)).require()
    bundled_pages = _read_bundles(spark, root.path)
    file_paths = [
        name
        for name in root.files(skip=_BUNDLES_FOLDER)
        if not name.endswith((".crc", "/_SUCCESS"))
    ]
    if not file_paths:
        return bundled_pages
    if hidden := [
        name for name in file_paths if name.rpartition("/")[2].startswith(("_", "."))
    ]:
        log.warning(
            "%d files cannot be read until they lose their leading _ or ., such as %s",
            len(hidden),
            hidden[0],
        )

    listing = spark.createDataFrame(zip(file_paths), "path STRING").withColumn(
        "place", _natural_sort_key("path")
    )
    page_ids = with_row_number(
        listing, "place", "page_id", after=get_max_page_id(spark, root.path)
    )
    files = spark.read.load(root.path, "binaryFile", recursiveFileLookup=True)
    files = files.filter(
        ~F.col("_metadata.file_path").startswith(f"{(root / _BUNDLES_FOLDER).url()}/")
    )
    single_pages = page_ids.join(never_broadcast(files), "path", "left").select(
        "page_id",
        F.col("modificationTime").alias("fetched_at"),
        F.lit(200).alias("http_status"),
        F.try_validate_utf8(F.col("content").cast("string")).alias("body"),
        F.col("path").alias("source_file"),
    )
    return bundled_pages.unionByName(single_pages, allowMissingColumns=True)


def get_max_page_id(spark: SparkSession, folder: str) -> int:
    """Return the maximum page ID in a landing folder's bundles, or 0 if there is none."""
    return _read_bundles(spark, folder).agg(F.max("page_id")).first()[0] or 0


def stream_pages(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a landing folder's bundles as a stream, oldest file first."""
    reader = spark.readStream.schema(PAGE_SCHEMA).options(
        **_BUNDLE_OPTIONS, **_batch_limit_options(files_per_batch)
    )
    return reader.json(
        (Folder(spark, folder).require() / _BUNDLES_FOLDER).create().path
    ).selectExpr("*", _SOURCE_FILE)


def save_deliveries(feed: DataFrame, folder: str) -> None:
    """Append study deliveries to a feed folder."""
    feed.write.mode("append").parquet(folder)


def read_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Read a feed folder's Parquet files."""
    return read_parquet(spark, folder, FEED_SCHEMA)


def stream_deliveries(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a feed folder's Parquet files as a stream, oldest file first."""
    reader = spark.readStream.schema(FEED_SCHEMA).options(
        **_batch_limit_options(files_per_batch)
    )
    return reader.parquet(Folder(spark, folder).require().path)


def _read_bundles(spark: SparkSession, folder: str) -> DataFrame:
    bundles = Folder(spark, folder) / _BUNDLES_FOLDER
    if not bundles.exists():
        return spark.createDataFrame([], f"{PAGE_SCHEMA}, source_file STRING")
    reader = spark.read.schema(PAGE_SCHEMA).options(**_BUNDLE_OPTIONS)
    return reader.json(bundles.path, recursiveFileLookup=True).selectExpr(
        "*", _SOURCE_FILE
    )


def _natural_sort_key(column: str) -> Column:
    """Build a unique sort key that orders `p9` before `p10` by zero-padding numbers to a fixed width."""
    zero_prefixed = F.regexp_replace(column, r"(\d+)", "0" * _NUMBER_WIDTH + "$1")
    return F.concat(
        F.regexp_replace(zero_prefixed, rf"0*(\d{{{_NUMBER_WIDTH},}})", "$1"), column
    )


def _batch_limit_options(files_per_batch: int | None) -> dict[str, int]:
    return {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
