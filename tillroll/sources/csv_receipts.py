"""Parsing of store B's CSV files: one receipt per file, one line item per CSV row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numbers import point_number
from tillroll.functions.text import empty_as_null, is_blank
from tillroll.schemas import CSV_FIELDS

HEADER = ",".join(CSV_FIELDS)
_CODE_FENCE = "```"
_NUMERIC_COLUMNS = [name for name, dtype in CSV_FIELDS.items() if dtype == "double"]
# Matches a field's quoted prefix, with quotes escaped by doubling. An unclosed quote consumes the rest of the line.
_QUOTED_FIELD_PATTERN = '"((?:[^"]++|"")*+)"?+'


def rejection_reason(content: Column) -> Column:
    """Return 'bad_header', 'no_data', or null for a valid file."""
    has_header = content.rlike(rf"(?i)\A{HEADER}(?:\r?\n|\z)")
    has_data = content.rlike(r"\A[^\n]*+\s*+\S")
    return F.when(~has_header, "bad_header").when(~has_data, "no_data")


def read_lines(files: DataFrame) -> DataFrame:
    """Parse the ``content`` of valid files into rows with ``line_no``, the seven CSV fields and ``damaged``."""
    lines = _split_lines(F.col("content"))
    exploded = _explode_lines(
        files.drop("content").columns,
        files,
        F.filter(lines, lambda _, index: index > 0),
    )
    positions = {name: F.lit(index) for index, name in enumerate(CSV_FIELDS)}
    return _cast_fields(
        exploded.withColumn("_fields", _split_fields(",")).drop("_line"), positions
    )


def with_header_position(files: DataFrame) -> DataFrame:
    """Add ``heading_no``: the first line (1-based) with exactly the seven column names in any order, or 0 if none."""
    expected_names = F.lit(sorted(CSV_FIELDS))

    def is_header(line: Column) -> Column:
        text = F.lower(line)
        return (F.sort_array(F.split(text, ",")) == expected_names) | (
            F.sort_array(F.split(text, ";")) == expected_names
        )

    position = F.array_position(
        F.transform(_split_lines(F.col("content")), is_header), True
    )
    return files.withColumn("heading_no", F.coalesce(position.cast("int"), F.lit(0)))


def recover_lines(files: DataFrame) -> DataFrame:
    """Parse like ``read_lines``, tolerating reordered columns, semicolons, and surrounding text or code fences."""
    file_cols = files.drop("content").columns
    lines, body = F.col("_lines"), F.col("_rest")
    fence_no = F.array_position(
        F.transform(body, lambda line: line.startswith(_CODE_FENCE)), True
    )
    with_header = (
        with_header_position(files)
        .filter(F.col("heading_no") > 0)
        .withColumn("_lines", _split_lines(F.col("content")))
        .withColumn("_heading", F.lower(F.get(lines, F.col("heading_no") - 1)))
        .withColumn("_names", F.split("_heading", "[,;]"))
        .withColumn(
            "_rest",
            F.array_append(
                F.slice(lines, F.col("heading_no") + 1, F.size(lines)), _CODE_FENCE
            ),
        )
    )
    exploded = _explode_lines(
        [*file_cols, "_heading", "_names"],
        with_header,
        F.slice(body, 1, (fence_no - 1).cast("int")),
    )

    fields = F.when(F.col("_heading").contains(";"), _split_fields(";")).otherwise(
        _split_fields(",")
    )
    positions = {
        name: (F.array_position("_names", name) - 1).cast("int") for name in CSV_FIELDS
    }
    return _cast_fields(
        exploded.select(*file_cols, "line_no", "_names", fields.alias("_fields")),
        positions,
    ).drop("_names")


def _split_lines(content: Column) -> Column:
    return F.split(content, r"\r?\n")


def _explode_lines(file_cols: list[str], files: DataFrame, lines: Column) -> DataFrame:
    return files.select(
        *file_cols,
        F.posexplode(F.filter(lines, lambda line: ~is_blank(line))).alias(
            "line_no", "_line"
        ),
    )


def _split_fields(separator: str) -> Column:
    """Split ``_line`` into fields, keeping quotes. Spark's CSV parser fails the job if a line has too many fields."""
    pattern = f"{separator}((?:{_QUOTED_FIELD_PATTERN})?+[^{separator}]*+)"
    return F.regexp_extract_all(F.concat(F.lit(separator), "_line"), F.lit(pattern), 1)


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        F.regexp_extract(field, _QUOTED_FIELD_PATTERN, 1), F.lit('""'), F.lit('"')
    )
    suffix = F.regexp_replace(field, rf"\A{_QUOTED_FIELD_PATTERN}", "")
    return F.when(field.startswith('"'), F.concat(unescaped, suffix)).otherwise(field)


def _cast_fields(lines: DataFrame, positions: dict[str, Column]) -> DataFrame:
    """Replace ``_fields`` with seven typed columns, extracted at ``positions``, and the ``damaged`` flag."""
    df = lines.withColumns(
        {name: F.get("_fields", position) for name, position in positions.items()}
    )
    for transform in (_unquote, empty_as_null):
        df = df.withColumns({name: transform(F.col(name)) for name in CSV_FIELDS})
    non_null_count = sum(
        F.col(name).isNotNull().cast("int") for name in _NUMERIC_COLUMNS
    )
    return (
        df.withColumns(
            {"_filled": non_null_count}
            | {name: point_number(F.col(name)) for name in _NUMERIC_COLUMNS}
        )
        .withColumn(
            "damaged",
            (F.size("_fields") != len(CSV_FIELDS))
            | (non_null_count < F.col("_filled")),
        )
        .drop("_fields", "_filled")
    )
