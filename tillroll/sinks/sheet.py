"""The spending sheet sink, which appends results in batches as numbered rows of string cells."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.ordering import ROW_ID, number_stored_rows
from tillroll.schemas import SPENDING_COLUMNS, SPENDING_FIELDS
from tillroll.sinks.tables import StoredTable
from tillroll.storage.scratch import materialize

BATCH_ROWS = 500
# Lineage columns stored with each appended row. They are all null for the sheet's initial rows.
LINEAGE_FIELDS = {
    "delivery": "string",
    "batch_no": "bigint",
    "file_id": "bigint",
    "line_no": "int",
}


class Sheet:
    """A persisted sheet with exactly-once appends for each named delivery.

    A delivery's rows are first snapshotted to an outbox, then numbered and sent from there. A restart therefore
    resumes with the same rows, even if the source has changed.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = StoredTable(spark, path)
        self._outbox = StoredTable(spark, f"{path}/outbox")

    def start_from(self, sheet_rows: DataFrame) -> None:
        """Initialize the sheet with its existing rows. Subsequent calls are no-ops."""
        self._table.append(_with_lineage(sheet_rows), "existing")

    def read(self) -> DataFrame:
        return self._table.read()

    def append(
        self,
        df: DataFrame,
        order_by: Sequence[str],
        delivery: str,
        batch_rows: int = BATCH_ROWS,
        max_batches: int | None = None,
    ) -> None:
        """Append the pending batches of ``delivery`` after the sheet's last row.

        ``df`` is used only if the delivery is new, and its blank rows are dropped. ``max_batches`` limits the number
        of batches sent by this call.
        """
        self._outbox.append(
            df.filter(_is_filled(df)).withColumn(
                ROW_ID, F.monotonically_increasing_id()
            ),
            delivery,
        )
        snapshot = self._outbox.read([delivery])
        sent_parts = self._parts_of([delivery])
        sent_count = self._table.read(sent_parts).count() if sent_parts else 0
        if sent_parts and sent_count == snapshot.count():
            return
        pending_rows = number_stored_rows(snapshot, [*order_by, ROW_ID]).filter(
            F.col("seq_no") > sent_count
        )
        if max_batches is not None:
            pending_rows = pending_rows.filter(
                F.col("seq_no") <= sent_count + max_batches * batch_rows
            )
        metadata_columns = {
            "row_no": F.col("seq_no") + (self._last_row_no() - sent_count),
            "batch_no": F.expr(f"(seq_no - 1) div {batch_rows}"),
            "delivery": F.lit(delivery),
        }
        self._table.append(
            _with_lineage(pending_rows.withColumns(metadata_columns)),
            f"{delivery}#{len(sent_parts)}",
        )

    def catch_up(
        self,
        df: DataFrame,
        key_columns: Sequence[str],
        order_by: Sequence[str],
        source: str,
    ) -> list[str]:
        """Append the new rows of ``df``, a full snapshot of a growing ``source``, and return that source's deliveries.

        A row is new if its key has not been sent, or if it is an additional duplicate of a sent row. A line whose
        values have since changed, for example after a dictionary update, is therefore not appended again.
        """
        deliveries = [
            name for name in self._outbox.parts() if name.rpartition("/")[0] == source
        ]
        if deliveries:
            self.append(df, order_by, deliveries[-1])
            df = materialize(
                _get_unsent_rows(
                    df, self._outbox.read(deliveries).select(df.columns), key_columns
                )
            )
            if df.isEmpty():
                return deliveries
        deliveries.append(f"{source}/{len(deliveries) + 1}")
        self.append(df, order_by, deliveries[-1])
        return deliveries

    def delivered(self, *deliveries: str) -> DataFrame:
        """Return the rows appended by ``deliveries``, cast to the spending table's column types."""
        typed_columns = {
            name: F.col(name).cast(dtype) for name, dtype in SPENDING_FIELDS.items()
        }
        return self._table.read(self._parts_of(deliveries)).withColumns(typed_columns)

    def _parts_of(self, deliveries: Sequence[str]) -> list[str]:
        return [
            label
            for label in self._table.parts()
            if "#" in label and label.rpartition("#")[0] in deliveries
        ]

    def _last_row_no(self) -> int:
        """Return the highest ``row_no`` of the latest non-empty part, or 0, avoiding a full scan on each append."""
        max_row_nos = (
            self._table.read([label]).agg(F.max("row_no")).first()[0]
            for label in reversed(self._table.parts())
        )
        return next((row_no for row_no in max_row_nos if row_no is not None), 0)


def _is_filled(df: DataFrame) -> Column:
    has_value = F.lit(False)
    for name, dtype in df.select(SPENDING_COLUMNS).dtypes:
        has_value |= F.col(name) != "" if dtype == "string" else F.col(name).isNotNull()
    return has_value


def _with_lineage(df: DataFrame) -> DataFrame:
    string_columns = (F.col(name).cast("string") for name in SPENDING_COLUMNS)
    lineage_columns = (
        (df[name] if name in df.columns else F.lit(None))
        .cast(LINEAGE_FIELDS[name])
        .alias(name)
        for name in LINEAGE_FIELDS
    )
    return df.select("row_no", "household_id", *string_columns, *lineage_columns)


def _get_unsent_rows(
    df: DataFrame, sent_rows: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    combined_rows = df.withColumn("_sent", F.lit(0)).union(
        sent_rows.withColumn("_sent", F.lit(1))
    )
    counts = combined_rows.groupBy(df.columns).agg(
        F.sum("_sent").alias("_sent"), F.sum(1 - 2 * F.col("_sent")).alias("_more")
    )
    unsent_counts = materialize(counts.filter(F.col("_more") > 0))
    new_key_rows = unsent_counts.filter(F.col("_sent") == 0).join(
        sent_rows.select(*key_columns).distinct(), list(key_columns), "left_anti"
    )
    pending_rows = unsent_counts.filter(F.col("_sent") > 0).unionByName(new_key_rows)
    return pending_rows.withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), "_more"))
    ).select(df.columns)
