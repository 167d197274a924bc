"""Tests for normalizing receipts to the 12-column spending schema, with hand-computed examples for each rule."""

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, query_definition
from tests.tables import (
    PRINTED_AT,
    make_discount,
    make_category_entry,
    make_input_df,
    make_header,
    make_receipt_line,
    make_note,
    make_receipt,
    make_sale,
)
from tillroll.operators.keywords import KeywordDictionary
from tillroll.plans.spending.exports import corrected_spending
from tillroll.plans.spending.normalize import Rules, normalize_all_stores
from tillroll.schemas import SPENDING_COLUMNS, SPENDING_FIELDS


@pytest.fixture(scope="module")
def normalize(spark):
    entries = [
        make_category_entry(1, "Sauces", "Ketchup"),
        make_category_entry(2, "Kitchen", "Ket", type="Kettle"),
    ]
    dictionary = KeywordDictionary(make_input_df(spark, "category_map", entries))

    def run_normalization(receipts=(), lines=(), **rules):
        store_dfs = make_input_df(spark, "receipts_a", list(receipts)), make_input_df(
            spark, "receipt_lines_b", list(lines)
        )
        return normalize_all_stores(*store_dfs, dictionary, Rules(**rules))

    return run_normalization


def test_normalizes_both_stores_to_spending_schema(normalize):
    result_df = normalize(
        [make_receipt(1, make_sale("Butter 200g", "2", 1398), make_discount(300))],
        [
            make_receipt_line(
                2,
                item_name="Ham 100g",
                price=7.5,
                quantity=1.25,
                discount_value=-1.5,
                discount="YES",
                time="9:05",
            )
        ],
    )
    assert_same_rows(
        result_df.select(SPENDING_COLUMNS),
        [
            (
                10.98,
                2.0,
                0.4,
                "yes",
                "PLN",
                1,
                10.98,
                "Other",
                "Other",
                "03/02/2025",
                "10:15",
                "A",
            ),
            (
                6.0,
                1.0,
                1.25,
                "YES",
                "PLN",
                1,
                6.0,
                "Other",
                "Other",
                "03/02/2025",
                "9:05",
                "B",
            ),
        ],
    )


@pytest.mark.parametrize("places", ["", "A", "B"])
def test_missing_store_adds_no_rows_and_preserves_schema(normalize, places):
    result_df = normalize(
        [make_receipt(1, make_sale())] * ("A" in places),
        [make_receipt_line(2)] * ("B" in places),
    ).select(SPENDING_COLUMNS)
    assert dict(result_df.dtypes) == SPENDING_FIELDS
    assert result_df.select("place", "cost", "discount").collect() == [
        (place, 3.99, "no") for place in places
    ]


def test_discount_applies_only_to_immediately_preceding_sale_in_same_receipt(normalize):
    first_receipt = make_receipt(
        1,
        make_sale(),
        make_discount(flag=False),
        make_discount(),
        make_sale(),
        make_note(),
        make_discount(),
        make_sale(),
    )
    second_receipt = make_receipt(
        2, make_discount(), make_sale(), make_discount(flag=None)
    )
    assert_same_rows(
        normalize([first_receipt, second_receipt]).select(
            "file_id", "line_no", "cost", "discount"
        ),
        [
            (1, 0, 2.99, "yes"),
            (1, 3, 3.99, "no"),
            (1, 6, 3.99, "no"),
            (2, 1, 3.99, "no"),
        ],
    )


def test_emits_one_row_per_keyword_match_unless_longest_only(normalize):
    lines = [make_receipt_line(1, item_name="KETCHUP 450G")]
    assert_same_rows(normalize(lines=lines).select("type"), [("Ketchup",), ("Kettle",)])
    assert_same_rows(
        normalize(lines=lines, every_match=False).select("type"), [("Ketchup",)]
    )


def test_explodes_receipts_by_date_and_drops_undated_by_default(normalize):
    receipts = [
        make_receipt(1, make_sale(), header=make_header(PRINTED_AT, "smudged")),
        make_receipt(2, make_sale(), header=make_header(None)),
    ]
    dated_rows = [(1, "03/02/2025"), (1, None)]
    assert_same_rows(normalize(receipts).select("file_id", "date"), dated_rows)
    assert_same_rows(
        normalize(receipts, keep_undated=True).select("file_id", "date"),
        [*dated_rows, (2, None)],
    )


def test_uses_first_valid_date_when_every_date_is_disabled(normalize):
    headers = [
        make_header("smudged", PRINTED_AT, "2024-01-01T00:00:00Z"),
        make_header("smudged", "torn"),
        make_header(),
    ]
    receipts = [
        make_receipt(file_id, make_sale(), header=header)
        for file_id, header in enumerate(headers)
    ]
    assert_same_rows(
        normalize(receipts, every_date=False).select("file_id", "date"),
        [(0, "03/02/2025"), (1, None)],
    )


def test_null_discount_zeroes_cost_unless_treated_as_zero(normalize):
    store_inputs = [make_receipt(1, make_sale(total=750), make_discount(None))], [
        make_receipt_line(1, price=7.5, discount_value=None)
    ]
    assert [row.cost for row in normalize(*store_inputs).collect()] == [0, 0]
    assert [
        row.cost
        for row in normalize(*store_inputs, missing_discount_is_zero=True).collect()
    ] == [7.5, 7.5]


def test_corrected_export_reconciles_with_purchase_totals(spark, larger_data_dir):
    export_totals_df = (
        corrected_spending(spark, larger_data_dir)
        .groupBy("place")
        .agg(F.count("*"), F.sum("cost"))
    )
    expected_totals = query_definition(
        larger_data_dir,
        "purchases",
        "SELECT place, count(*), sum(cents) / 100 FROM {} GROUP BY place",
    )
    assert_same_rows(export_totals_df, expected_totals)


def test_place_currency_exchange_rate_and_time_zone_are_configurable(normalize):
    rules = {
        "place_a": "Corner",
        "currency": "EUR",
        "ex_rate": 4,
        "time_zone": "Pacific/Kiritimati",
    }
    row = normalize([make_receipt(1, make_sale(total=250))], **rules).first()
    assert (row.place, row.currency, row.cost, row.amount_pln) == (
        "Corner",
        "EUR",
        2.5,
        10.0,
    )
    assert (row.date, row.time) == ("03/03/2025", "00:15")


@pytest.mark.parametrize(
    "rows",
    [
        {"receipts": [make_receipt(1, make_sale(), header=make_header("smudged"))]},
        {"lines": [make_receipt_line(1, date="smudged")]},
    ],
)
def test_fail_fast_error_includes_unparseable_date(normalize, rows):
    with pytest.raises(Exception, match="unreadable date: smudged"):
        normalize(**rows, fail_fast=True).collect()
