"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.definitions import build_definition_sql

SYLLABLES = {
    "xa": "ka ti mo ru se na pu".split(),
    "xb": "sch ber ung ein ach lö".split(),
    "xc": "да ко ри ну".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "12 345 !!!",
    "É é a\x00b \N{GRAPES} 東京 <|endoftext|>",
    "ż" * 3_000,
    "kati moru sena " * 7_000,
    "twice the same",
    "twice the same",
]
# Covers negative, very large, null and duplicate ids.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS, start=-len(EDGE_CASE_TEXTS)),
    (2**62, "far"),
    (None, "no id"),
    *[(9_999, "row twice")] * 2,
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "score key size rows row label group word count pool task shard rank component copies node _on _key".split()


def split_lowercase_words(text: str | None) -> list[bytes]:
    """Split text on ASCII whitespace into UTF-8 encoded words, lowercasing only A-Z."""
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def generate_text(rng: random.Random, num_words: int, language: str = "xa") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("clash") for name in CONFLICTING_COLUMNS})


def make_documents_df(
    spark: SparkSession, rows: list[tuple], *extra_columns: str
) -> DataFrame:
    """Build a DataFrame with ``doc_id``, ``text``, string-typed ``extra_columns`` and ``CONFLICTING_COLUMNS``."""
    schema = pa.schema(
        {"doc_id": pa.int64()} | dict.fromkeys(["text", *extra_columns], pa.string())
    )
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=False)) for row in rows], schema
    )
    return with_conflicting_columns(spark.createDataFrame(table))


def make_embeddings_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    return with_conflicting_columns(spark.createDataFrame(table))


def query_definition(data_dir: str, name: str) -> list[tuple]:
    """Run the SQL definition ``name`` in DuckDB and return its rows."""
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.sql(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        return connection.sql(build_definition_sql(name)).fetchall()
