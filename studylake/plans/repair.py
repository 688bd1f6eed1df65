"""Backfill modules dropped by a faulty load, using other stored copies of the same source update.

A module found only in an older or undated copy is not restored, because the source may have removed it on purpose.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studylake.functions.json_text import extract_raw_values, set_json_fields
from studylake.functions.parsing import with_parsed_document
from studylake.functions.study import has_module, version_sort_key
from studylake.operators.joins import never_broadcast
from studylake.schema import BRONZE_COLUMNS, MODULES

_PROTOCOL_SECTION = "protocolSection"


def find_module_source_versions(bronze: DataFrame) -> DataFrame:
    """Return each study's `current` version and, in one column per module, the latest version containing that module."""
    latest_module_versions = [
        F.max(F.when(has_module(module), F.col("version"))).alias(module)
        for module in MODULES
    ]
    versions = with_parsed_document(
        bronze.withColumn("version", version_sort_key()), "source_payload"
    )
    return versions.groupBy("nct_id").agg(
        F.max("version").alias("current"), *latest_module_versions
    )


def find_missing_modules(source_versions: DataFrame) -> DataFrame:
    """Return one row per module missing from a study's current row, with the best source record and repair `outcome`."""
    modules = F.array(
        *[
            F.struct(F.lit(name).alias("module"), F.col(name).alias("donor"))
            for name in MODULES
        ]
    )
    outcome = (
        F.when(F.col("donor").isNull(), "never_seen")
        .when(F.col("donor.update_date") == F.col("current.update_date"), "restored")
        .otherwise("unconfirmed")
    )
    missing_modules = source_versions.select(
        "nct_id", "current", F.inline(modules)
    ).filter("NOT donor <=> current")
    source_record_id = F.col("donor.record_id").alias("donor_record_id")
    return missing_modules.select(
        "nct_id",
        "module",
        "current.record_id",
        source_record_id,
        outcome.alias("outcome"),
    )


def repaired_studies(bronze: DataFrame, source_versions: DataFrame) -> DataFrame:
    """Return the current Bronze row of each study, with recoverable modules merged into its payload."""
    payloads = never_broadcast(
        bronze.selectExpr("record_id AS donor_record_id", "source_payload")
    )
    patches = (
        find_missing_modules(source_versions)
        .filter("outcome = 'restored'")
        .join(payloads, "donor_record_id")
    )
    patches = patches.select(
        "record_id", F.struct("module", extract_module_json()).alias("gift")
    )
    patches = patches.groupBy("record_id").agg(
        F.map_from_entries(F.sort_array(F.collect_list("gift"))).alias("modules")
    )
    repaired = never_broadcast(bronze).join(patches, "record_id")
    repaired = repaired.withColumn(
        "source_payload",
        set_json_fields("source_payload", _PROTOCOL_SECTION, "modules"),
    )

    unchanged_ids = source_versions.select("current.record_id").join(
        find_missing_modules(source_versions).filter("outcome = 'restored'"),
        "record_id",
        "left_anti",
    )
    return (
        bronze.join(unchanged_ids, "record_id", "left_semi")
        .select(*BRONZE_COLUMNS)
        .union(repaired.select(*BRONZE_COLUMNS))
    )


def extract_module_json() -> Column:
    """Extract the raw JSON of the row's `module` from its `source_payload`."""
    raw_modules = extract_raw_values(
        "source_payload", {module: (_PROTOCOL_SECTION, module) for module in MODULES}
    )
    return F.coalesce(
        *[F.when(F.col("module") == module, raw_modules[module]) for module in MODULES]
    )
