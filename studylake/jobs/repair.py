"""Publish the current studies with their missing modules restored. Bronze is never modified."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studylake.operators.joins import never_broadcast
from studylake.plans import repair
from studylake.scratch import materialize, scratch_scope
from studylake.sources.published import publish


def restore_missing_modules(bronze: DataFrame, folder: str) -> DataFrame:
    """Overwrite `<folder>/studies` with the repaired studies and `<folder>/log` with the repair log; return the log.

    The log has one row per missing module. For restored modules, `content` is the value in the published study.
    """
    with scratch_scope(bronze.sparkSession):
        source_versions = materialize(repair.find_module_source_versions(bronze))
        studies = publish(
            repair.repaired_studies(bronze, source_versions), f"{folder}/studies"
        )
        missing = repair.find_missing_modules(source_versions)
        is_restored = F.col("outcome") == "restored"
        restored = missing.filter(is_restored).join(
            never_broadcast(studies[["nct_id", "source_payload"]]), "nct_id"
        )
        restored = restored.select(
            *missing.columns, repair.extract_module_json().alias("content")
        )
        return publish(
            restored.unionByName(
                missing.filter(~is_restored), allowMissingColumns=True
            ),
            f"{folder}/log",
        )
