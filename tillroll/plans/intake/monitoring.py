"""Monitoring reports on the processing outcome of each household's uploads."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.keywords import KeywordDictionary
from tillroll.operators.ordering import with_running_min
from tillroll.plans.intake.files import read_validated_uploads
from tillroll.plans.spending.normalize import normalize_all_stores
from tillroll.plans.spending.purchases import read_shared_dictionary
from tillroll.plans.spending.receipts import printed_dates
from tillroll.schemas import STORE_A, STORE_B
from tillroll.sources.landing import read_uploads
from tillroll.sources.uploads import (
    CSV,
    JSON,
    validate_and_materialize,
    is_accepted,
    is_receipt_file,
    extract_likely_names,
    extract_store_a_receipts,
    extract_store_b_lines,
)
from tillroll.storage.scratch import materialize

RUN_INTERVAL = "8 hours"


def run_window() -> Column:
    """Return the scheduled run window containing each upload. Windows start at 00:00, 08:00 and 16:00 UTC."""
    return F.window("uploaded_at", RUN_INTERVAL)


def check_strict_validation(validated: DataFrame) -> DataFrame:
    """Return the stores that would pass all-or-nothing validation for each household and run.

    Each store needs at least one accepted file. For store A, a single malformed file also blocks all its other files.
    """
    is_json = F.col("route") == JSON
    is_csv = F.col("route") == CSV
    accepted_json_count = F.count_if(is_json & is_accepted())
    malformed_count = F.count_if(F.col("reason") == "malformed")
    a_passes = (accepted_json_count > 0) & (malformed_count == 0)
    b_passes = F.count_if(is_csv & is_accepted()) > 0
    return validated.groupBy(
        "household_id", run_window()["start"].alias("window_start")
    ).agg(
        F.count_if(is_json).alias("json_files"),
        F.count_if(is_csv).alias("csv_files"),
        malformed_count.alias("malformed_files"),
        F.when(a_passes & b_passes, "both")
        .when(a_passes, STORE_A)
        .when(b_passes, STORE_B)
        .otherwise("none")
        .alias("stores"),
        F.when(a_passes, 0).otherwise(accepted_json_count).alias("held_files"),
    )


def find_failed_uploads(validated: DataFrame) -> DataFrame:
    """Return each rejected file with the next accepted upload for the same household and file name, if any."""
    columns = ["file_id", "household_id", "file_name", "reason"]
    receipt_files = validated.filter(is_receipt_file())
    validation_results = materialize(
        receipt_files.select(*columns, F.unix_micros("uploaded_at").alias("at"))
    )
    is_valid = F.col("reason").isNull()
    # Sort newest first, with failures first on timestamp ties, so only strictly later uploads can count as a fix.
    newest_first = [F.desc("at"), is_valid, "file_id"]
    accepted_upload = F.when(is_valid, F.struct("at", "file_id"))
    wait_seconds = F.expr("(fix.at - at) div 1000000")
    return (
        with_running_min(
            validation_results,
            ["household_id", "file_name"],
            newest_first,
            "fix",
            accepted_upload,
        )
        .filter(~is_valid)
        .select(
            *columns,
            F.col("fix.file_id").alias("fixed_by"),
            wait_seconds.alias("wait_seconds")
        )
    )


def summarize_file_outcomes(
    files: DataFrame, dictionary: KeywordDictionary
) -> DataFrame:
    """Return each upload's ``outcome`` and the ``spending_rows`` and ``amount_pln`` it adds to the spending table.

    The outcome is 'loaded', or the reason no rows were added: the route, quarantine reason, 'undated' or 'no_sales'.
    """
    validated = validate_and_materialize(files)
    dictionary = dictionary.expecting(extract_likely_names(validated))
    file_totals = (
        normalize_all_stores(
            extract_store_a_receipts(validated),
            extract_store_b_lines(validated),
            dictionary,
        )
        .groupBy("file_id")
        .agg(
            F.count("*").alias("spending_rows"), F.sum("amount_pln").alias("amount_pln")
        )
    )
    skip_reason = (
        F.when(~is_receipt_file(), F.col("route"))
        .when(~is_accepted(), F.col("reason"))
        .when(F.size(printed_dates()) == 0, "undated")
        .otherwise("no_sales")
    )
    return (
        validated.select(
            "file_id", "household_id", "file_name", skip_reason.alias("outcome")
        )
        .join(file_totals, "file_id", "left")
        .withColumn(
            "outcome",
            F.when(F.col("spending_rows").isNull(), F.col("outcome")).otherwise(
                "loaded"
            ),
        )
        .fillna(0)
    )


def gate_scheduled_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which stores pass strict input validation in each household's eight-hour batch."""
    return check_strict_validation(read_validated_uploads(spark, data_dir))


def upload_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which failed uploads were fixed by a later upload and which remain unresolved."""
    return find_failed_uploads(read_validated_uploads(spark, data_dir))


def file_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each uploaded file's contribution to the spending table, or why it produced no rows."""
    dictionary = read_shared_dictionary(spark, data_dir, places=())
    return summarize_file_outcomes(read_uploads(spark, data_dir), dictionary)
