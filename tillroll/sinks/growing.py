"""An append-only table with small-file compaction."""

from collections.abc import Collection
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.joins import lookup_join
from tillroll.sinks.tables import StoredTable
from tillroll.storage.scratch import materialize

ROWS_PER_FILE = 1_000_000
UNMERGED_APPENDS = 64


class GrowingTable(StoredTable):
    """A stored table that retains its append labels after their files are compacted.

    With ``partition_by``, each append creates one part per partition, named after its directory.
    """

    def labels(self) -> list[str]:
        """Return the labels of all committed appends, oldest first."""
        manifest = self._latest()
        return manifest.get("labels", list(manifest["parts"]))

    def append(self, rows: DataFrame, label: str, bulk: bool = False) -> None:
        """Append ``rows`` unless ``label`` has already been committed. See ``replace`` for ``bulk``."""
        manifest, labels = self._latest(), self.labels()
        if label not in labels:
            written = self._write(self._balanced(rows, bulk), label)
            self._commit(
                manifest | {"labels": [*labels, label]},
                rows,
                manifest["parts"],
                written,
            )

    def file_sizes(self, parts: Collection[str] | None = None) -> DataFrame:
        """Return the ``partition`` and row count (``rows``) of each non-empty ``file``."""
        return (
            self.read(parts)
            .groupBy(self._partition(), _file_path())
            .agg(F.count("*").alias("rows"))
        )

    def compact(
        self, max_rows: int = ROWS_PER_FILE, parts: Collection[str] | None = None
    ) -> None:
        """Compact each partition of the table, or of ``parts``, into the fewest files of at most ``max_rows`` rows.

        Partitions that are already compact are skipped. The new files are committed atomically once all are
        written; the old ones are then listed in ``unused_folders``.
        """
        file_sizes = materialize(self.file_sizes(parts))
        is_compact = (F.count("*") == F.ceil(F.sum("rows") / max_rows)) & (
            F.max("rows") <= max_rows
        )
        partitions_to_compact = {
            name
            for name, compact in file_sizes.groupBy("partition")
            .agg(is_compact)
            .collect()
            if not compact
        }
        manifest = self._latest()
        candidate_parts = {
            name: folder
            for name, folder in manifest["parts"].items()
            if parts is None or name in parts
        }
        if not (
            parts_to_rewrite := {
                name
                for name, folder in candidate_parts.items()
                if _parse_partition_value(folder) in partitions_to_compact
            }
        ):
            return

        # A row's position in its partition is its file offset plus its row index, so this needs one shuffle and no sort.
        file_offset = F.sum("rows").over(
            Window.partitionBy("partition").orderBy("file")
        ) - F.col("rows")
        indexed_rows = self.read(parts_to_rewrite).select(
            F.struct("*").alias("row"), _file_path(), "_metadata.row_index"
        )
        rows_with_offset = lookup_join(
            indexed_rows, file_sizes.withColumn("before", file_offset), ["file"], "rows"
        )
        target_file_key = F.hash(
            "partition", F.expr(f"(before + row_index) div {max_rows}")
        ).alias("_new_file")
        rows = (
            rows_with_offset.select("row.*", target_file_key)
            .repartition("_new_file")
            .drop("_new_file")
        )
        unchanged_parts = {
            name: folder
            for name, folder in manifest["parts"].items()
            if name not in parts_to_rewrite
        }
        self._commit(
            manifest,
            rows,
            unchanged_parts,
            self._write(
                rows, f"merged-{manifest['version']}", maxRecordsPerFile=max_rows
            ),
        )

    def tidy(self) -> None:
        """Compact the uncompacted appends once their count exceeds ``UNMERGED_APPENDS``. No row is rewritten twice."""
        if (
            len(uncompacted_parts := self.parts().keys() & self.labels())
            > UNMERGED_APPENDS
        ):
            self.compact(parts=uncompacted_parts)

    def _partition(self) -> Column:
        return (F.col(self._partition_by) if self._partition_by else F.lit("")).alias(
            "partition"
        )

    def _parts_in(self, folder: str, label: str) -> dict[str, str]:
        parts = super()._parts_in(folder, label)
        return {path: path for path in parts.values()} if self._partition_by else parts


def _file_path() -> Column:
    return F.col("_metadata.file_path").alias("file")


def _parse_partition_value(folder: str) -> str:
    return unquote(folder.partition("/")[2].partition("=")[2])
