"""Data quality checks for store A receipts: discount auditing, total reconciliation and duplicate detection."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.numbers import array_total
from tillroll.functions.text import fingerprint
from tillroll.operators.joins import lookup_join
from tillroll.plans.spending.receipts import receipt_parts
from tillroll.sources.tables import read_repartitioned, read_table
from tillroll.storage.scratch import materialize


def audit_discounts(receipts: DataFrame) -> DataFrame:
    """Return each discount line with its nearest preceding sale and a status: 'applied' or why it was ignored."""
    line_no = F.col("line_no")
    sale_line_no = F.col("sale_line_no")
    lines = (
        receipt_parts(receipts)
        .dropDuplicates(["file_id"])
        .select(
            "file_id",
            F.posexplode(F.arrays_zip("sales", "discounts")).alias("line_no", "line"),
        )
        .selectExpr(
            "file_id",
            "line_no",
            "line.sales IS NOT NULL AS is_sale",
            "line.discounts AS discount",
        )
    )
    # Each window partition is small (one source row), and rows are already partitioned by file, so there is no shuffle.
    window = Window.partitionBy("file_id").orderBy(line_no)
    last_sale = F.max(F.when(F.col("is_sale"), line_no)).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    follows_sale = sale_line_no == line_no - 1
    status = (
        F.when(sale_line_no.isNull(), "leading")
        .when(follows_sale & F.col("discount.isDiscount").isNotNull(), "applied")
        .when(follows_sale, "no_flag")
        .when(F.col("previous").isNotNull(), "stacked")
        .otherwise("detached")
    )
    return (
        lines.withColumns(
            {"sale_line_no": last_sale, "previous": F.lag("discount").over(window)}
        )
        .filter(F.col("discount").isNotNull())
        .select(
            "file_id", line_no, "discount.value", sale_line_no, status.alias("status")
        )
    )


def reconcile_totals(receipts: DataFrame) -> DataFrame:
    """Reconcile each receipt's gross sales, applied discounts and ignored discounts against its printed total."""

    def get_applied_discount(line: Column, index: Column) -> Column:
        follows_sale = F.get("body", index - 1)["sellLine"].isNotNull()
        return F.when(
            follows_sale & line["discountLine"]["isDiscount"].isNotNull(),
            line["discountLine"]["value"],
        )

    gross, applied, ignored, printed = (
        F.col(f"{name}_cents") for name in ("gross", "applied", "ignored", "printed")
    )
    status = (
        F.when(printed.isNull(), "no_total")
        .when(printed == gross - applied, "equal")
        .when(printed == gross - applied - ignored, "ignored_discounts")
        .otherwise("differs")
    )
    return (
        receipts.select(
            "file_id",
            array_total(F.col("body.sellLine.total")).alias("gross_cents"),
            array_total(F.transform("body", get_applied_discount)).alias(
                "applied_cents"
            ),
            array_total(F.col("body.discountLine.value")).alias("discount_cents"),
            F.try_element_at(F.array_compact("body.sumLine.total"), F.lit(-1)).alias(
                "printed_cents"
            ),
        )
        .distinct()
        .select(
            "file_id",
            gross,
            applied,
            (F.col("discount_cents") - applied).alias("ignored_cents"),
            printed,
        )
        .withColumn("status", status)
    )


def find_duplicate_receipts(receipts: DataFrame) -> DataFrame:
    """Find files with sales whose header and body duplicate an earlier upload.

    Content hashes are shuffled instead of the full header and body.
    """
    files = materialize(
        receipts.filter(F.exists("body.sellLine", lambda sale: sale.isNotNull()))
        .select(
            "file_id",
            "household_id",
            "uploaded_at",
            fingerprint("header", "body").alias("content"),
        )
        .distinct()
    )
    duplicate_groups = (
        files.groupBy("content")
        .agg(
            F.min(F.struct("uploaded_at", "file_id", "household_id")).alias("original"),
            F.count("*").alias("group_size"),
        )
        .filter(F.col("group_size") > 1)
    )
    return (
        lookup_join(files, duplicate_groups, ["content"], "group_size")
        .filter(F.col("file_id") != F.col("original.file_id"))
        .select(
            "file_id",
            F.col("original.file_id").alias("original_id"),
            (F.col("household_id") == F.col("original.household_id")).alias(
                "same_household"
            ),
            "group_size",
        )
    )


def audit_discount_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each store A discount line was applied to a product and, if not, why."""
    return audit_discounts(read_table(spark, data_dir, "receipts_a"))


def reconcile_receipt_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile store A receipt lines against printed totals, flagging discrepancies due to ignored discounts."""
    return reconcile_totals(read_table(spark, data_dir, "receipts_a"))


def duplicate_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find store A receipts that were re-uploaded as different files and would be double-counted."""
    return find_duplicate_receipts(read_repartitioned(spark, data_dir, "receipts_a"))
