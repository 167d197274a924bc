"""CSV exports.

The live export is always ``<export>/current``. A new export is written to a staging directory next to it and
swapped in only when complete, so a failed write leaves the previous export intact. Replaced exports are archived
in ``<export>/previous``.
"""

import os
import uuid
from collections.abc import Callable, Iterator, Sequence
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillroll.operators.partitioning import split_into_runs
from tillroll.storage.files import NO_CHECKSUM_OPTIONS, HadoopFileSystem, published
from tillroll.storage.scratch import materialize

# RFC 4180 quoting, with whitespace preserved. Empty strings and nulls are both written as empty fields.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# The staging directory is hidden until it is complete, so each task can safely commit its own files. The default
# algorithm would rename all of them sequentially on one thread at job commit.
_COMMITTER_OPTIONS = {"mapreduce.fileoutputcommitter.algorithm.version": 2}
# Spark's directory name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def current_export_path(export_dir: str) -> str:
    return f"{export_dir}/current"


def write_export(df: DataFrame, export_dir: str, single_file: bool = False) -> None:
    """Export ``df`` as CSV with a header in every file. Reading the files in name order preserves row order.

    ``single_file`` coalesces to one partition, which suits exports small enough to open in a spreadsheet.
    """
    _publish(df.sparkSession, (df.coalesce(1) if single_file else df).write, export_dir)


def write_partitioned_export(
    df: DataFrame, export_dir: str, partition_by: str, rows_per_file: int
) -> None:
    """Export ``df`` as CSV partitioned by ``partition_by``, with at most ``rows_per_file`` rows per file."""
    _publish(
        df.sparkSession,
        df.write.partitionBy(partition_by).option("maxRecordsPerFile", rows_per_file),
        export_dir,
    )


def is_local_filesystem(spark: SparkSession, export_dir: str) -> bool:
    return HadoopFileSystem(spark, export_dir).qualified(export_dir).startswith("file:")


def write_partitioned_export_local(
    df: DataFrame,
    export_dir: str,
    partition_by: str,
    rows_per_file: int,
    summarize_file: Callable[[int, pa.Table], dict],
    summary_input_columns: Sequence[str],
    summary_schema: pa.Schema,
) -> DataFrame:
    """Write a partitioned export directly to a mounted file system, where Hadoop would spawn processes for each file.

    Use this instead of ``write_partitioned_export`` for very large numbers of files. Rows with the same values in the
    integer columns ``partition_by`` and ``first_file`` must be contiguous and ordered within one Spark partition. They
    are split into files numbered consecutively from ``first_file``.

    Returns one row per file, built by ``summarize_file`` from the file's number and its ``summary_input_columns``.
    """
    data_columns = [
        name for name in df.columns if name not in (partition_by, "first_file")
    ]
    header = ",".join(data_columns).encode()
    options = {name: str(value) for name, value in CSV_OPTIONS.items()}
    partition_expr = F.coalesce(
        F.col(partition_by).cast("bigint").cast("string"), F.lit(_NULL_PARTITION)
    )
    csv_lines = df.select(
        *summary_input_columns,
        F.concat_ws("/", partition_expr, "first_file").alias("_run"),
        F.to_csv(F.struct(*data_columns), options).cast("binary").alias("_line"),
    )
    with published(df.sparkSession, current_export_path(export_dir)) as staging_path:
        root = staging_path.removeprefix("file:")

        def write_file(partition_value: str, file_no: int, rows: pa.Table) -> dict:
            partition_dir = f"{root}/{partition_by}={partition_value}"
            os.makedirs(partition_dir, exist_ok=True)
            # Use a unique temporary name, as another attempt of the same task may be writing the same file.
            with open(f"{partition_dir}/.draft-{uuid.uuid4().hex}", "wb") as temp_file:
                temp_file.write(b"\n".join([header, *rows["_line"].to_numpy(), b""]))
            os.replace(temp_file.name, f"{partition_dir}/part-{file_no:010d}.csv")
            return summarize_file(file_no, rows)

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for summaries in batched(
                (write_file(*chunk) for chunk in _files(batches, rows_per_file)), 10_000
            ):
                yield pa.RecordBatch.from_pylist(summaries, summary_schema)

        os.makedirs(root)
        summary_df = materialize(
            csv_lines.mapInArrow(write_partition, from_arrow_schema(summary_schema))
        )
        open(f"{root}/_SUCCESS", "x").close()
    return summary_df


def read_export(spark: SparkSession, export_dir: str, schema: str) -> DataFrame:
    reader = spark.read.schema(schema).options(
        **CSV_OPTIONS, multiLine=True, lineSep="\n", mode="FAILFAST"
    )
    return reader.csv(current_export_path(export_dir))


def _publish(spark: SparkSession, writer: DataFrameWriter, export_dir: str) -> None:
    with published(spark, current_export_path(export_dir)) as staging_path:
        writer.options(**CSV_OPTIONS, **NO_CHECKSUM_OPTIONS, **_COMMITTER_OPTIONS).csv(
            staging_path
        )


def _files(
    batches: Iterator[pa.RecordBatch], rows_per_file: int
) -> Iterator[tuple[str, int, pa.Table]]:
    """Yield the partition value, file number and rows of each output file."""
    chunks = (chunk for batch in batches for chunk in split_into_runs(batch, "_run"))
    for run_key, run_chunks in groupby(
        chunks, key=lambda chunk: chunk["_run"][0].as_py()
    ):
        partition_value, first_file = run_key.split("/")
        file_no, buffered_batches = int(first_file), []
        for chunk in run_chunks:
            remaining_rows = pa.Table.from_batches([*buffered_batches, chunk])
            while len(remaining_rows) > rows_per_file:
                yield partition_value, file_no, remaining_rows[:rows_per_file]
                file_no = file_no + 1
                remaining_rows = remaining_rows[rows_per_file:]
            buffered_batches = remaining_rows.to_batches()
        yield partition_value, file_no, remaining_rows
