"""Date repair for store B lines with OCR errors, which date-based reports would otherwise exclude."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.money import paid_and_saved_cents, to_cents
from tillroll.functions.times import iso_day, to_utc_date
from tillroll.operators.joins import lookup_join
from tillroll.sinks.tables import StoredTable
from tillroll.sources.tables import read_deduplicated, table_path
from tillroll.storage.files import published
from tillroll.storage.scratch import materialize, scratch_path

UNKNOWN = "unknown"


def parse_date_candidates(text: Column) -> dict[str, Column]:
    """Parse ``text`` in each supported date format, most likely first. A candidate is null if parsing fails."""

    def parse_format(
        pattern: str, year_pos: int, month_pos: int, day_pos: int
    ) -> Column:
        parts = (
            text.substr(year_pos, 4),
            text.substr(month_pos, 2),
            text.substr(day_pos, 2),
        )
        return F.when(text.rlike(rf"\A{pattern}\z"), iso_day(F.concat_ws("-", *parts)))

    return {
        "as_read": iso_day(text),
        "day_first": parse_format(
            r"\d\d([./])\d\d\1\d{4}", year_pos=7, month_pos=4, day_pos=1
        ),
        "swapped": parse_format(r"\d{4}-\d\d-\d\d", year_pos=1, month_pos=9, day_pos=6),
    }


def with_repaired_day(lines: DataFrame) -> DataFrame:
    """Add ``day`` and ``day_source`` from the first ``parse_date_candidates`` result on or before the upload date.

    Lines without a valid candidate fall back to the most frequent date on their receipt (the earliest on ties). If the
    receipt has no valid date, ``day`` is null and ``day_source`` is 'unknown'.
    """
    upload_day = to_utc_date(F.col("uploaded_at"))
    valid_candidates = (
        F.when(
            day <= upload_day, F.struct(day.alias("day"), F.lit(source).alias("source"))
        )
        for source, day in parse_date_candidates(F.col("date")).items()
    )
    parsed = materialize(lines.withColumn("_own", F.coalesce(*valid_candidates)))
    day_counts = parsed.groupBy("file_id", "_own.day").count()
    most_common_day = F.min(
        F.when(F.col("day").isNotNull(), F.struct(-F.col("count"), "day"))
    )["day"]
    receipts = day_counts.groupBy("file_id").agg(
        most_common_day.alias("_usual"),
        F.sum("count").alias("_lines"),
        F.bool_or(F.col("day").isNull()).alias("_needed"),
    )
    joined = lookup_join(
        parsed,
        receipts.filter("_needed").drop("_needed").dropna(),
        ["file_id"],
        "_lines",
        "left",
    )
    source = F.coalesce(
        "_own.source", F.when(F.col("_usual").isNotNull(), "receipt").otherwise(UNKNOWN)
    )
    return joined.select(
        *lines.columns,
        F.coalesce("_own.day", "_usual").alias("day"),
        source.alias("day_source"),
    )


def find_undated_receipts(repaired: DataFrame) -> DataFrame:
    """Return receipts with no valid date on any line, for manual review of the scanned image."""
    by_receipt = repaired.filter(F.col("day_source") == UNKNOWN).groupBy(
        "file_id", "household_id", "file_name"
    )
    return by_receipt.agg(
        F.count("*").alias("lines"), F.min("date_as_read").alias("date_as_read")
    )


def repair_scan_dates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Repair store B purchase dates by reparsing them or imputing them from other lines on the same receipt.

    Writes two tables under ``output``: ``receipt_lines_b`` for downstream jobs, with the raw date in ``date_as_read``,
    and a ``StoredTable`` named ``undated`` with the receipts that need manual review.
    """
    output = output or scratch_path(spark, "repaired-dates")
    lines = with_repaired_day(read_deduplicated(spark, data_dir, "receipt_lines_b"))
    with published(spark, table_path(output, "receipt_lines_b")) as staging:
        lines.withColumns(
            {"date_as_read": F.col("date"), "date": F.col("day").cast("string")}
        ).write.parquet(staging)
    repaired = spark.read.parquet(table_path(output, "receipt_lines_b"))
    StoredTable(spark, f"{output}/undated").replace(find_undated_receipts(repaired))

    old_day = iso_day(F.col("date_as_read")).alias("old_day")
    cents = paid_and_saved_cents(
        to_cents(F.col("price")), to_cents(F.abs("discount_value"))
    )["cents"]
    return repaired.select(
        "file_id",
        "line_no",
        "household_id",
        old_day,
        "day",
        "day_source",
        cents.alias("cents"),
    )
