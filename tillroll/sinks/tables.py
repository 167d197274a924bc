"""Parquet tables with atomic commits, so an interrupted job cannot leave a partial update.

Spark writes each change to a new directory. A versioned JSON commit file, created last, lists the directories that
make up the table, so readers see the snapshot either before or after the change. Assumes a single writer per table.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.storage.files import HadoopFileSystem

# Above this input size, a shuffle costs too much to justify just for reducing the number of output files.
BULK_BYTES = 16 * 1024**2
# Maximum number of partitions a task writes concurrently. Beyond this, it falls back to sorting the remaining rows.
_MAX_CONCURRENT_WRITERS = 48
_CONCURRENT_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


class StoredTable:
    """A versioned table whose parts are named by the string column ``partition_by`` or by append labels."""

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        self.path = path
        self._spark = spark
        self._partition_by = partition_by
        self._files = HadoopFileSystem(spark, path)
        self._version = 0

    def exists(self) -> bool:
        return self._latest()["version"] > 0

    def parts(self) -> dict[str, str]:
        """Return a mapping from part name to directory, relative to the table path."""
        return self._latest()["parts"]

    def read(self, parts: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to ``parts``. Later commits do not affect the result."""
        latest = self._latest()
        if not latest["version"]:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        schema = StructType.fromJson(latest["schema"])
        folders = [
            f"{self.path}/{path}"
            for name, path in latest["parts"].items()
            if parts is None or name in parts
        ]
        return (
            self._spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*folders)
            .select(schema.names)
        )

    def replace(
        self, rows: DataFrame, parts: Collection[str] | None = None, bulk: bool = False
    ) -> None:
        """Overwrite the given parts, or the whole table, with ``rows``. Other parts are not rewritten.

        Use ``bulk`` for rows read directly from files: it skips rebalancing if the input exceeds ``BULK_BYTES``.
        """
        self._replace(self._balanced(rows, bulk), parts)

    def update(
        self, transform: Callable[[DataFrame], DataFrame], parts: Collection[str]
    ) -> None:
        """Rewrite the given parts without a shuffle. ``transform`` must not move rows between parts."""
        self._replace(transform(self.read(parts)), parts)

    def append(self, rows: DataFrame, label: str | None = None) -> None:
        """Append ``rows`` as a new part. Idempotent for a given ``label``."""
        latest = self._latest()
        if label not in latest["parts"]:
            self._commit(
                latest,
                rows,
                latest["parts"],
                self._write(rows, label or f"append-{latest['version']}"),
            )

    def put(self, rows: DataFrame, label: str) -> None:
        """Write ``rows`` as the part ``label``, overwriting any existing part with that label."""
        latest = self._latest()
        retained = {
            name: path for name, path in latest["parts"].items() if name != label
        }
        self._commit(latest, rows, retained, self._write(rows, label))

    def unused_folders(self) -> list[str]:
        """List directories orphaned by overwrites and failed writes. Delete them only while no writer is active."""
        write_dirs = [
            name for name in self._files.names(self.path) if name.startswith("write=")
        ]
        part_dirs = {
            path for name in write_dirs for path in self._parts_in(name, name).values()
        }
        return [
            f"{self.path}/{path}"
            for path in sorted(part_dirs - set(self.parts().values()))
        ]

    def _latest(self) -> dict:
        """Load the latest commit. Versions are contiguous, so an exponential search avoids listing them all."""

        def is_uncommitted(version: int) -> bool:
            return not self._files.exists(self._commit_file(version))

        step = 1
        while not is_uncommitted(self._version + step):
            step *= 2
        self._version += bisect_left(
            range(self._version + 1, self._version + step), True, key=is_uncommitted
        )
        if not self._version:
            return {"version": 0, "parts": {}}
        return json.loads(self._files.read_text(self._commit_file(self._version)))

    def _commit_file(self, version: int) -> str:
        return f"{self.path}/_commits/{version:010d}.json"

    def _replace(self, rows: DataFrame, parts: Collection[str] | None) -> None:
        latest = self._latest()
        retained = {
            name: path
            for name, path in latest["parts"].items()
            if parts is not None and name not in parts
        }
        self._commit(latest, rows, retained, self._write(rows, "all"))

    def _balanced(self, rows: DataFrame, bulk: bool = False) -> DataFrame:
        """Rebalance so that small partitions produce one file each and large ones are split across tasks."""
        if not self._partition_by or (bulk and _exceeds_bulk_threshold(rows)):
            return rows
        return rows.hint("rebalance", self._partition_by)

    def _write(self, rows: DataFrame, label: str, **options: int) -> dict[str, str]:
        folder = f"write=w{uuid.uuid4().hex}"
        writer = rows.write.options(compression="zstd", **options)
        with (
            _use_concurrent_writers(rows.sparkSession)
            if self._partition_by
            else nullcontext()
        ):
            writer.parquet(f"{self.path}/{folder}", partitionBy=self._partition_by)
        return self._parts_in(folder, label)

    def _parts_in(self, folder: str, label: str) -> dict[str, str]:
        if not self._partition_by:
            return {label: folder}
        prefix = f"{self._partition_by}="
        names = [
            name
            for name in self._files.names(f"{self.path}/{folder}")
            if name.startswith(prefix)
        ]
        return {
            unquote(name.removeprefix(prefix)): f"{folder}/{name}" for name in names
        }

    def _commit(
        self,
        previous: dict,
        rows: DataFrame,
        retained: dict[str, str],
        written: dict[str, str],
    ) -> None:
        if conflicts := retained.keys() & written.keys():
            raise ValueError(
                f"rows fall into parts that are not being replaced: {sorted(conflicts)}"
            )
        version = previous["version"] + 1
        commit = previous | {
            "version": version,
            "schema": rows.schema.jsonValue(),
            "parts": retained | written,
        }
        self._files.create_text(self._commit_file(version), json.dumps(commit))


class KeyedTable:
    """A merge-on-read table with one row per key. Upsert cost scales with the change size, not the table size.

    An upsert appends the changed rows, and reads return the latest row per key. After ``MAX_PARTS`` upserts the
    parts are compacted into one.
    """

    MAX_PARTS = 32

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self._changes = StoredTable(spark, path)
        self._keys = list(keys)

    def exists(self) -> bool:
        return self._changes.exists()

    def upsert(self, rows: DataFrame, sequence: int) -> None:
        """Upsert ``rows``, which must be unique by key. The highest ``sequence`` wins, so retries are idempotent."""
        self._changes.append(
            rows.withColumn("_sequence", F.lit(sequence).cast("bigint"))
        )
        if len(self._changes.parts()) > self.MAX_PARTS:
            self._changes.replace(self._newest(self._changes.read()))

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Return the latest row per key, optionally semi-joined with ``matching``, which must have only key columns."""
        changes = self._changes.read()
        if matching is not None:
            changes = changes.join(matching, matching.columns, "left_semi")
        return self._newest(changes).drop("_sequence")

    def _newest(self, changes: DataFrame) -> DataFrame:
        latest_values = [
            F.max_by(name, "_sequence").alias(name)
            for name in changes.columns
            if name not in self._keys
        ]
        return changes.groupBy(self._keys).agg(*latest_values).select(changes.columns)


def _exceeds_bulk_threshold(rows: DataFrame) -> bool:
    paths = map(unquote, rows.inputFiles())
    return any(
        size > BULK_BYTES
        for size in accumulate(
            HadoopFileSystem(rows.sparkSession, path).size(path) for path in paths
        )
    )


@contextmanager
def _use_concurrent_writers(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent output writers to avoid the default sort by partition, which can spill to disk."""
    original_value = spark.conf.get(_CONCURRENT_WRITERS_SETTING)
    spark.conf.set(
        _CONCURRENT_WRITERS_SETTING, int(original_value) or _MAX_CONCURRENT_WRITERS
    )
    try:
        yield
    finally:
        spark.conf.set(_CONCURRENT_WRITERS_SETTING, original_value)
