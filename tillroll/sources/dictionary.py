"""I/O for the keyword dictionary, stored as a hand-edited JSON array, a ``StoredTable`` or plain Parquet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.schemas import TABLE_SCHEMAS
from tillroll.sinks.tables import StoredTable
from tillroll.storage.files import NO_CHECKSUM_OPTIONS, published

ENTRY_COLUMNS = ["entry_no", "category", "type", "keywords"]
ENTRIES_PER_JSON_FILE = 100_000


def read_dictionary(spark: SparkSession, path: str) -> DataFrame:
    """Read the entries at ``path``. In JSON, a missing ``entry_no`` defaults to the 1-based array position.

    JSON that does not match the schema fails the job, since continuing would label every purchase 'Other'.
    """
    schema = TABLE_SCHEMAS["category_map"]
    if path.lower().endswith(".json"):
        entries = F.from_json("value", f"array<struct<{schema}>>", {"mode": "FAILFAST"})
        exploded = (
            spark.read.text(path, wholetext=True)
            .select(F.posexplode(entries))
            .select("pos", "col.*")
        )
        return exploded.withColumn(
            "entry_no", F.coalesce("entry_no", F.col("pos") + 1)
        ).select(ENTRY_COLUMNS)
    table = StoredTable(spark, path)
    if table.exists():
        return table.read().filter(~F.col("deleted")).select(ENTRY_COLUMNS)
    return spark.read.schema(schema).parquet(path)


def write_json_dictionary(entries: DataFrame, path: str) -> None:
    """Write a directory containing a hand-editable JSON array with one entry per line.

    A dictionary larger than ``ENTRIES_PER_JSON_FILE`` is split across multiple files.
    """
    bucket = F.pmod(
        F.xxhash64("entry_no"), F.lit(entries.count() // ENTRIES_PER_JSON_FILE + 1)
    )
    line = F.struct("entry_no", F.to_json(F.struct(*ENTRY_COLUMNS)).alias("text"))
    lines = F.array_join(F.sort_array(F.collect_list(line))["text"], ",\n  ")
    json_arrays = entries.groupBy(bucket).agg(
        F.concat(F.lit("[\n  "), lines, F.lit("\n]")).alias("value")
    )
    with published(entries.sparkSession, path) as staging_path:
        json_arrays.select("value").write.options(
            maxRecordsPerFile=1, **NO_CHECKSUM_OPTIONS
        ).text(staging_path)
