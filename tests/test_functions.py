"""Tests for the column functions, using hand-computed examples."""

import random
import re
from datetime import date
from math import inf, nan

import pytest
from pyspark.sql import functions as F

from tillroll.functions import measures, money, numbers, text, times


def shown_in_utc(printed):
    utc_timestamp = times.to_utc_timestamp_ntz(times.iso_instant(printed))
    return F.concat(
        times.format_sheet_date(utc_timestamp.cast("date")),
        F.lit(" "),
        times.format_hour_minute(utc_timestamp),
    )


# Maps each column function to its argument types and test cases, given as (*arguments, expected).
EXAMPLES = {
    numbers.comma_number: (
        ["string"],
        [
            ("2", 2.0),
            ("0,786", 0.786),
            (" -1.5 ", -1.5),
            ("1,2,3", None),
            ("2d", None),
            ("NaN", None),
            ("1e999", None),
        ],
    ),
    numbers.point_number: (
        ["string"],
        [("3.49", 3.49), ("3,49", None), ("two", None), ("", None), (None, None)],
    ),
    numbers.cell_number: (
        ["string"],
        [("-1,5", -1.5), ("7", 7.0), ("+2", None), ("1.", None), ("1e3", None)],
    ),
    numbers.finite: (
        ["double"],
        [(1.5, 1.5), (nan, None), (inf, None), (-inf, None), (None, None)],
    ),
    numbers.array_median: (
        ["array<int>"],
        [([3], 3.0), ([9, 1, 2], 2.0), ([4, 1, 2, 9], 3.0)],
    ),
    numbers.array_total: (["array<bigint>"], [([1, None, -3], -2), ([], 0), (None, 0)]),
    measures.pack_kg: (
        ["string"],
        [
            ("Butter 200g", 0.2),
            ("Water 1,5l", 1.5),
            ("Juice 330ml 2kg", 0.33),
            ("Flour 1kg", 1.0),
            ("Rice 4x100g", 0.1),
            ("3grel", 0.003),
            ("COLA 1.5L", None),
            ("Salt 30 g", None),
            (None, None),
        ],
    ),
    measures.lenient_pack_kg: (
        ["string"],
        [
            ("1,5l", 1.5),
            ("450G", 0.45),
            ("30 g", 0.03),
            ("4x100g", 0.4),
            ("3grel", None),
            ("2lód 5ml", 0.005),
        ],
    ),
    measures.without_pack_size: (
        ["string"],
        [("Tea 20g box 40g", "Tea  box 40g"), ("Tea 20G", "Tea 20G")],
    ),
    measures.pieces_a: (
        ["double"],
        [(2.0, 2.0), (0.786, 1.0), (-1.0, -1.0), (None, 1.0)],
    ),
    measures.pieces_b: (
        ["double"],
        [(2.0, 2.0), (0.786, 0.0), (-0.5, -1.0), (1e300, 1e300), (None, 0.0)],
    ),
    measures.weighed_kg: (["double"], [(2.0, 0.0), (0.786, 0.786), (None, 0.0)]),
    measures.mass_a: (
        ["string", "double"],
        [
            ("Milk 500ml", 3.0, 1.5),
            ("Ham 100g", 0.25, 0.1),
            ("Apples", 0.786, 0.786),
            ("Roll", 2.0, 0.0),
        ],
    ),
    money.to_cents: (
        ["double"],
        [
            (3.99, 399),
            (0.125, 13),
            (-0.125, -13),
            (1.005, 100),
            (nan, None),
            (1e300, None),
        ],
    ),
    money.shown_cents_a: (
        ["bigint", "boolean", "bigint"],
        [
            (1398, True, 300, 1098),
            (1398, False, None, 1398),
            (1398, True, None, 0),
            (None, False, None, 0),
        ],
    ),
    money.shown_cost_b: (
        ["double", "double"],
        [(7.5, 1.5, 6.0), (7.5, -1.5, 6.0), (7.5, None, 0.0), (inf, 0.0, 0.0)],
    ),
    times.iso_day: (
        ["string"],
        [
            ("2024-02-29", date(2024, 2, 29)),
            ("2025-02-29", None),
            ("2025-1-5", None),
            ("02/01/2025", None),
        ],
    ),
    times.sheet_day: (
        ["string"],
        [("12/31/2024", date(2024, 12, 31)), ("31/12/2024", None), ("1/2/2025", None)],
    ),
    times.hour_minute: (
        ["string"],
        [("16:01", "16:01"), ("16:01:59", "16:01"), ("9:05", None), ("24:00", None)],
    ),
    times.month_text: (["date"], [(date(2025, 3, 31), "2025-03"), (None, None)]),
    times.iana_zone: (
        ["string"],
        [
            ("Europe/Warsaw",) * 2,
            ("europe/warsaw", None),
            ("+02:00", None),
            ("PST", None),
        ],
    ),
    shown_in_utc: (
        ["string"],
        [
            ("2025-01-02T10:15:30.000Z", "01/02/2025 10:15"),
            ("2025-01-01T00:30:59+01:00", "12/31/2024 23:30"),
            ("2025-03-09T02:30:00Z", "03/09/2025 02:30"),
            ("2025-01-02T10:15:30", None),
            ("2025-02-30T10:15:30Z", None),
        ],
    ),
    text.plain_name: (
        ["string"],
        [("  ŻÓŁTY Ser ", "żółty ser"), ("  ", None), (None, None)],
    ),
    text.is_blank: (["string"], [(" \r\n\t", True), (None, True), (" x", False)]),
}


@pytest.mark.parametrize("rule", EXAMPLES, ids=lambda rule: rule.__name__)
def test_column_function_returns_expected_values(spark, rule):
    arg_types, examples = EXAMPLES[rule]
    schema = ", ".join(
        f"argument{index} {data_type}" for index, data_type in enumerate(arg_types)
    )
    input_df = spark.createDataFrame([example[:-1] for example in examples], schema)
    results = input_df.select(rule(*map(F.col, input_df.columns))).collect()
    assert [result for (result,) in results] == [example[-1] for example in examples]


def test_pack_size_parsing_agrees_with_leftmost_regex_match(spark):
    def to_kilograms(number: str, unit: str) -> float:
        return float(number.replace(",", ".")) / (1000 if unit in ("g", "ml") else 1)

    rng, name_col = random.Random(1), F.col("name")
    names_df = spark.createDataFrame(
        [("".join(rng.choices("0125.,x gkmlLż", k=12)),) for _ in range(3000)], ["name"]
    )
    sizes_df = names_df.select(
        name_col,
        measures.pack_kg(name_col),
        measures.lenient_pack_kg(name_col),
        measures.without_pack_size(name_col),
    )
    for item_name, *actual in sizes_df.collect():
        strict_match = re.search(measures.PACK_SIZE_PATTERN, item_name)
        lenient_match = re.search(
            measures.LENIENT_PACK_SIZE_PATTERN.replace(r"\p{L}", "[a-zż]"),
            item_name.lower(),
        )
        assert actual == [
            strict_match and to_kilograms(*strict_match.groups()),
            lenient_match
            and int(lenient_match[1] or 1)
            * to_kilograms(lenient_match[2], lenient_match[3]),
            re.sub(measures.PACK_SIZE_PATTERN, "", item_name, count=1),
        ]


def test_pack_size_is_found_after_a_million_digits(spark):
    name_col = F.concat(F.repeat(F.col("id").cast("string"), 1_000_000), F.lit(" 250g"))
    size_cols = [
        measures.pack_kg(name_col),
        measures.lenient_pack_kg(name_col),
        F.length(measures.without_pack_size(name_col)),
    ]
    assert spark.range(1).select(size_cols).first() == (0.25, 0.25, 1_000_001)


def test_character_ngrams_split_on_code_points(spark):
    ngrams = text.character_ngrams(F.lit("a\N{GRAPES}\nż"), 2)
    assert spark.range(1).select(ngrams).first()[0] == [
        "a\N{GRAPES}",
        "\N{GRAPES}\n",
        "\nż",
    ]


def test_fingerprint_distinguishes_null_from_empty(spark):
    values = [
        (None, None),
        ("", None),
        (None, []),
        (None, [None]),
        (None, [""]),
        ("a", ["b"]),
        ("ab", []),
    ]
    df = spark.createDataFrame(values * 2, "word string, words array<string>")
    assert df.select(text.fingerprint("word", "words")).distinct().count() == len(
        values
    )
