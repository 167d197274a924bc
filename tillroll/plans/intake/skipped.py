"""Reports on skipped files and missing stores in a folder of raw uploads."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sinks.tables import StoredTable
from tillroll.sources.landing import list_raw_files, raw_file_route
from tillroll.sources.uploads import CSV, JSON, is_receipt_file
from tillroll.storage.scratch import scratch_path

log = logging.getLogger(__name__)

_MISSING_STORE_NOTICES = {JSON: "no_store_a", CSV: "no_store_b"}


def build_notices(files: DataFrame) -> DataFrame:
    """Return a ``notice`` for each skipped file and for each store missing from a household's uploads.

    ``files`` has ``household_id``, ``file_name`` and ``size_bytes``. The last two are null in missing-store notices.
    """
    routed = files.withColumn("route", raw_file_route(F.col("file_name")))
    file_notices = routed.filter(~is_receipt_file()).selectExpr(
        "household_id", "route AS notice", "file_name", "size_bytes"
    )
    missing = F.array(
        *(
            F.when(~F.bool_or(F.col("route") == route), notice)
            for route, notice in _MISSING_STORE_NOTICES.items()
        )
    )
    store_notices_df = routed.groupBy("household_id").agg(
        F.explode(F.array_compact(missing)).alias("notice")
    )
    return file_notices.unionByName(store_notices_df, allowMissingColumns=True)


def store_notices(files: DataFrame, output: str | None = None) -> DataFrame:
    """Overwrite the report with the result of ``build_notices``. Empty input logs a warning but does not fail."""
    if files.isEmpty():
        log.warning("there are no uploads to check")
    report = StoredTable(
        files.sparkSession, output or scratch_path(files.sparkSession, "skipped-files")
    )
    report.replace(build_notices(files).hint("rebalance"))
    return report.read()


def report_skipped_files(
    spark: SparkSession, input_dir: str, output: str | None = None
) -> DataFrame:
    """Report hidden files, unsupported files and missing stores in a folder of raw uploads. No files are moved."""
    return store_notices(list_raw_files(spark, input_dir), output)
