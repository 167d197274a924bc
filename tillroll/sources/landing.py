"""The landing directory for unprocessed uploads.

It may contain two kinds of file, at any depth:

* Raw receipts: ``*.json`` and ``*.csv``, case-insensitive. An ancestor directory ``household_id=<number>`` sets the
  file's household, which defaults to 0.
* Bundles: ``*.parquet`` with the ``landing_files`` schema. File systems do not scale to billions of two-kilobyte
  files, so large volumes should use this format.

Other files, names starting with a dot and directories starting with an underscore are ignored. Stage an upload under
such a name and rename it once it is complete.

Jobs claim and archive whole deliveries: immutable subdirectories, named by ``new_delivery``, that appear atomically.
This takes one rename regardless of the file count. Files that arrive outside a delivery are first listed and moved
into one by the executors.
"""

import logging
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.schemas import TABLE_SCHEMAS
from tillroll.sources.tables import (
    read_repartitioned,
    repartition_if_needed,
    table_path,
)
from tillroll.sources.uploads import CSV, JSON, MIME_TYPES, is_receipt_file
from tillroll.storage.files import HadoopFileSystem, published
from tillroll.storage.trees import list_files_recursive, move_files

log = logging.getLogger(__name__)

_RAW_FILE_GLOB = "{*.[jJ][sS][oO][nN],*.[cC][sS][vV]}"
_BUNDLE_GLOB = "*.parquet"
# Matches any delivery name. Valid as both a glob and a regular expression.
_DELIVERY_GLOB = "delivery-" + "[0-9a-f]" * 32
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
# Spark skips files whose names start with an underscore, so leading underscores are percent-encoded in deliveries.
_ENCODED_UNDERSCORE = "%5F"


class LandingFolder:
    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._files = HadoopFileSystem(spark, path)
        self._path = self._files.qualified(path)

    def new_delivery(self) -> str:
        """Return a unique subdirectory path for a new batch of files."""
        return f"{self._path}/delivery-{uuid.uuid4().hex}"

    def gather(self) -> list[str]:
        """Move uploads that are outside any delivery into a new one, and return the names of all deliveries.

        This also gives each file a unique path, so a stream does not skip a re-upload with the same name.
        """
        if self._files.entry_count(self._path) > len(
            self._files.names(self._path, _DELIVERY_GLOB)
        ):
            self._gather(
                self._visible_files(~F.col("path").rlike(rf"\A/{_DELIVERY_GLOB}\z"))
            )
        return self._files.names(self._path, _DELIVERY_GLOB)

    def read(self, deliveries: Sequence[str]) -> DataFrame:
        """Read the uploads in the given deliveries, skipping deliveries that no longer exist."""
        return self._read(
            [
                folder
                for name in deliveries
                if self._files.exists(folder := f"{self._path}/{name}")
            ]
        )

    def read_all(self) -> DataFrame:
        """Read all uploads, including those outside a delivery, without moving any files."""
        return self._read([self._path]).unionByName(
            self._empty_uploads(self._visible_files(F.lit(True)))
        )

    def bundled_ids(self) -> DataFrame | None:
        """Return the ``file_id`` of every bundled upload, or None if the landing directory does not exist."""
        if not self._files.exists(self._path):
            return None
        reader = self._spark.read.schema("file_id bigint")
        return reader.parquet(
            self._path, recursiveFileLookup=True, pathGlobFilter=_BUNDLE_GLOB
        )

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Read the uploads in all deliveries as a streaming DataFrame."""

        def read_stream(file_format: str, schema: str, glob: str) -> DataFrame:
            options = {
                "recursiveFileLookup": True,
                "pathGlobFilter": glob,
                **stream_options(files_per_batch),
            }
            return self._spark.readStream.load(
                f"{self._path}/{_DELIVERY_GLOB}", file_format, schema, **options
            )

        bundles = read_stream("parquet", TABLE_SCHEMAS["landing_files"], _BUNDLE_GLOB)
        return bundles.unionByName(
            _as_uploads(read_stream("binaryFile", _BINARY_FILE_SCHEMA, _RAW_FILE_GLOB))
        )

    def archive(self, deliveries: Sequence[str], archive_dir: str) -> None:
        """Move the given deliveries to ``archive_dir``, skipping those that no longer exist."""
        for name in deliveries:
            if self._files.exists(f"{self._path}/{name}"):
                self._files.move(f"{self._path}/{name}", f"{archive_dir}/{name}")

    def _visible_files(self, dir_filter: Column) -> DataFrame:
        files = list_raw_files(
            self._spark, self._path, dir_filter & ~F.col("path").rlike("/[._]")
        )
        return files.withColumn("route", raw_file_route(F.col("file_name"))).filter(
            F.col("route") != "hidden"
        )

    def _gather(self, unbatched: DataFrame) -> None:
        # A zero-byte bundle is still being written.
        is_bundle = F.col("file_name").rlike(r"\A[^_].*\.parquet\z") & (
            F.col("size_bytes") > 0
        )
        if skipped_count := unbatched.filter(~is_receipt_file() & ~is_bundle).count():
            log.warning(
                "%d files in %s are no receipts, and stay there",
                skipped_count,
                self._path,
            )
        if not (empty_uploads := self._empty_uploads(unbatched)).isEmpty():
            with published(self._spark, self.new_delivery()) as staging_path:
                empty_uploads.hint("rebalance").write.parquet(staging_path)
        delivery = F.lit(self.new_delivery().removeprefix(self._path))
        target = F.concat(
            delivery, F.replace("path", F.lit("/_"), F.lit(f"/{_ENCODED_UNDERSCORE}"))
        )
        move_files(
            unbatched.filter(is_receipt_file() | is_bundle).select(
                "path", target.alias("target")
            ),
            self._path,
        )

    def _read(self, folders: list[str]) -> DataFrame:
        def scan(file_format: str, schema: str, glob: str) -> DataFrame:
            return self._spark.read.load(
                folders,
                file_format,
                schema,
                recursiveFileLookup=True,
                pathGlobFilter=glob,
            )

        bundles = scan("parquet", TABLE_SCHEMAS["landing_files"], _BUNDLE_GLOB)
        return repartition_if_needed(
            bundles.unionByName(
                _as_uploads(scan("binaryFile", _BINARY_FILE_SCHEMA, _RAW_FILE_GLOB))
            ),
            self._path,
        )

    def _empty_uploads(self, files: DataFrame) -> DataFrame:
        """Build upload rows for zero-byte raw files, which Spark's readers skip, so that they are quarantined."""
        file_cols = {
            "path": F.concat(F.lit(self._path), "path"),
            "modificationTime": F.timestamp_millis("modified_millis"),
            "content": F.lit(""),
        }
        return _as_uploads(
            files.filter(is_receipt_file() & (F.col("size_bytes") == 0)).withColumns(
                file_cols
            )
        )


def list_raw_files(
    spark: SparkSession, folder: str, dir_filter: Column | None = None
) -> DataFrame:
    """List files with ``list_files_recursive``, adding ``household_id`` and ``file_name``."""
    return list_files_recursive(spark, folder, dir_filter).select(
        "*", *_parse_upload_path(F.col("path"))
    )


def raw_file_route(name: Column) -> Column:
    """Map a raw file name to its reader ('json' or 'csv') or skip reason ('hidden' or 'unsupported')."""
    extension = F.regexp_substr(name, F.lit(rf"(?i)(?<=\.)(?:{JSON}|{CSV})\z"))
    return F.when(name.startswith("."), "hidden").otherwise(
        F.coalesce(F.lower(extension), F.lit("unsupported"))
    )


def read_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``landing_files`` table in ``folder`` if present, otherwise read ``folder`` as a landing directory."""
    filesystem = HadoopFileSystem(spark, folder)
    if filesystem.exists(folder) and not filesystem.exists(
        table_path(folder, "landing_files")
    ):
        return LandingFolder(spark, folder).read_all()
    return read_repartitioned(spark, folder, "landing_files")


def stream_options(files_per_batch: int | None) -> dict[str, object]:
    """Return file stream options, overriding Spark's default of skipping files a week older than the newest."""
    return {"maxFileAge": "36500d"} | (
        {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    )


def _parse_upload_path(path: Column) -> list[Column]:
    household_id = F.regexp_substr(
        path, F.lit(r"(?<=/household_id=)-?\d+(?=/)")
    ).try_cast("bigint")
    file_name = F.regexp_replace(
        F.substring_index(path, "/", -1), rf"\A{_ENCODED_UNDERSCORE}", "_"
    )
    return [
        F.coalesce(household_id, F.lit(0)).alias("household_id"),
        file_name.alias("file_name"),
    ]


def _as_uploads(files: DataFrame) -> DataFrame:
    """Convert raw files to the ``landing_files`` schema. A re-upload with the same name gets a new ``file_id``."""
    path = F.col("path")
    text = F.make_valid_utf8(F.col("content").cast("string"))
    return files.select(
        F.xxhash64(path, "modificationTime").alias("file_id"),
        *_parse_upload_path(path),
        F.col("modificationTime").alias("uploaded_at"),
        F.when(F.lower(path).endswith(".csv"), MIME_TYPES[CSV])
        .otherwise(MIME_TYPES[JSON])
        .alias("mime_type"),
        F.lit(False).alias("trashed"),
        F.ltrim(text, F.lit("\N{BYTE ORDER MARK}")).alias("content"),
    )
