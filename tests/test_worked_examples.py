"""One small test case per report, with expected rows calculated by hand from the job's intended behavior."""

from datetime import date, datetime

import pytest

from tests.comparison import assert_same_rows
from tests.tables import (
    UPLOADED_AT,
    make_discount,
    make_edit,
    make_category_entry,
    make_header,
    make_receipt_line,
    make_note,
    make_sum_line,
    make_receipt,
    make_sale,
    make_sheet_row,
    make_upload,
    write_tables,
)
from tillroll.catalog import JOBS

DICTIONARY = [
    make_category_entry(1, "Dairy", "milk"),
    make_category_entry(2, "Bakery", "bread"),
]
EXAMPLES = {}


def register_example(job: str, expected: list[tuple], **tables: list[dict]) -> None:
    EXAMPLES[job] = {"category_map": DICTIONARY} | tables, expected


def day(month: int, day_of_month: int) -> date:
    return date(2025, month, day_of_month)


def make_scanned_line(
    name: str | None,
    price: float | None,
    purchase_date: date | str | None = day(3, 2),
    **overrides,
) -> dict:
    return {
        "item_name": name,
        "price": price,
        "date": purchase_date and str(purchase_date),
    } | overrides


def make_store_b_lines(*lines: dict) -> list[dict]:
    """Build store B lines, each on a separate receipt unless it specifies a ``file_id``."""
    return [make_receipt_line(i, i) | overrides for i, overrides in enumerate(lines)]


def make_dated_receipt(file_id: int, purchase_date: date, *body: dict) -> dict:
    return make_receipt(
        file_id, *body, header=make_header(f"{purchase_date}T10:00:00Z")
    )


register_example(
    "monthly_category_spend",
    receipt_lines_b=make_store_b_lines(
        *(
            make_scanned_line("milk", price, day(month, 1))
            for month, price in ((1, 2), (2, 3), (4, 1))
        ),
        *(
            make_scanned_line("bread", price, purchase_date)
            for price, purchase_date in ((1, day(2, 2)), (-1, day(4, 2)), (9, None))
        ),
    ),
    expected=[
        (1, "2025-01", "Dairy", 1, 200, 1.0, 200),
        (1, "2025-02", "Dairy", 1, 300, 0.75, 100),
        (1, "2025-02", "Bakery", 1, 100, 0.25, 100),
        (1, "2025-04", "Dairy", 1, 100, None, 100),
        (1, "2025-04", "Bakery", 1, -100, None, -100),
    ],
)
register_example(
    "spend_rollup",
    receipt_lines_b=make_store_b_lines(
        make_scanned_line("milk", 2, None, discount_value=-0.5),
        make_scanned_line("bread", 1, None, file_id=0),
    ),
    expected=[
        (4, "unknown", "B", "Dairy", "milk", 1, 1, 1, 150, 50),
        (4, "unknown", "B", "Bakery", "bread", 1, 1, 1, 100, 0),
        (3, "unknown", "B", "Dairy", "*", 1, 1, 1, 150, 50),
        (3, "unknown", "B", "Bakery", "*", 1, 1, 1, 100, 0),
        (2, "unknown", "B", "*", "*", 2, 1, 1, 250, 50),
        (1, "unknown", "*", "*", "*", 2, 1, 1, 250, 50),
        (0, "*", "*", "*", "*", 2, 1, 1, 250, 50),
    ],
)
register_example(
    "basket_summary",
    receipts_a=[
        make_receipt(
            7,
            make_sale(total=200),
            make_discount(50),
            make_sale(total=150),
            make_sale("Bread", "1", 300),
            make_sale(None, "1", 5),
        )
    ],
    expected=[("A", 7, 1, day(3, 2), 4, 2, 605, 50, "Bakery", 300)],
)
register_example(
    "rolling_spend",
    receipt_lines_b=make_store_b_lines(
        make_scanned_line("milk", 5, day(3, 2)),
        make_scanned_line("milk", 2, day(3, 31)),
        make_scanned_line("milk", -1, day(4, 1)),
    ),
    expected=[
        (1, day(3, 2), 500, 500, 500),
        *((1, day(3, n), 0, 500, 500) for n in range(3, 31)),
        (1, day(3, 31), 200, 700, 700),
        (1, day(4, 1), -100, 100, -100),
    ],
)
register_example(
    "top_items_per_household",
    receipt_lines_b=make_store_b_lines(
        make_scanned_line(" Tea", 1),
        make_scanned_line("TEA ", 1, None),
        make_scanned_line(" ", 9),
        *(make_scanned_line(name, 1, None) for name in "abcdefghij"),
    ),
    expected=[
        (1, 1, "tea", 2, 2, 200, day(3, 2)),
        *((1, rank, name, 1, 1, 100, None) for rank, name in enumerate("abcdefghi", 2)),
    ],
)
register_example(
    "discount_savings",
    receipt_lines_b=make_store_b_lines(
        *(
            make_scanned_line("milk", price, discount_value=discount)
            for price, discount in ((2, 1), (4, 1), (4, 0), (-3, 0))
        )
    ),
    expected=[("B", "2025-03", "Dairy", 3, 2, 1000, 200, 0.2, 0.375)],
)
register_example(
    "shopping_hours",
    receipt_lines_b=make_store_b_lines(
        make_scanned_line("milk", 1),
        make_scanned_line("milk", 2, time="10:59"),
        make_scanned_line("milk", 4, time="9:05"),
    ),
    expected=[
        (
            (*group_key, 2, 1, 300, 150.0)
            if group_key == ("B", 7, 10)
            else (*group_key, 0, 0, 0, None)
        )
        for group_key in [
            (place, weekday, hour)
            for place in "AB"
            for weekday in range(1, 8)
            for hour in range(24)
        ]
    ],
)
register_example(
    "shopping_trips",
    receipts_a=[
        make_receipt(
            1, make_sale(total=100), header=make_header("2025-03-01T23:00:59Z")
        )
    ],
    receipt_lines_b=make_store_b_lines(
        make_scanned_line("milk", 2, time="00:30"),
        make_scanned_line("milk", 4, time="02:01"),
    ),
    expected=[
        (1, datetime(2025, 3, 1, 23), datetime(2025, 3, 2, 0, 30), 2, 2, 300),
        (1, datetime(2025, 3, 2, 2, 1), datetime(2025, 3, 2, 2, 1), 1, 1, 400),
    ],
)
register_example(
    "repurchase_intervals",
    receipt_lines_b=make_store_b_lines(
        *(make_scanned_line("milk", 1, day(3, n)) for n in (1, 1, 3, 8)),
        make_scanned_line("milk", -1, day(3, 9)),
    ),
    expected=[(1, "milk", 3, 3.5, 5, day(3, 8), day(3, 12))],
)
register_example(
    "yearly_statement",
    receipt_lines_b=make_store_b_lines(
        make_scanned_line("milk", 2, day(4, 1)), make_scanned_line("milk", 9, None)
    ),
    sheet_rows=[
        make_sheet_row(1, cost="2", currency="EUR", ex_rate="4,5"),
        make_sheet_row(2, cost="lots"),
    ],
    expected=[(1, 2025, "Dairy", 9.0, 2.0, 0.0, 0.0, 11.0, 3, 1)],
)
register_example(
    "daily_prices",
    receipt_lines_b=make_store_b_lines(
        make_scanned_line("tea", 10, quantity=3),
        make_scanned_line("tea", 5, discount_value=1),
        make_scanned_line("tea", 1, quantity=0.5),
    ),
    expected=[("B", "tea", day(3, 2), 333, 2, 4, 1)],
)
register_example(
    "price_periods",
    receipt_lines_b=make_store_b_lines(
        *(
            make_scanned_line("tea", price, day(3, n))
            for n, price in ((1, 2), (5, 2), (6, 3), (9, 2))
        )
    ),
    expected=[
        ("B", "tea", day(3, 1), day(3, 6), 200, None, 2),
        ("B", "tea", day(3, 6), day(3, 9), 300, 200, 1),
        ("B", "tea", day(3, 9), None, 200, 300, 1),
    ],
)
register_example(
    "price_index",
    receipt_lines_b=make_store_b_lines(
        *(make_scanned_line(f"milk {variant}", 4, day(1, 1)) for variant in "abc"),
        *(
            make_scanned_line(f"milk {variant}", price, day(2, 1))
            for variant, price in (("a", 9), ("b", 4), ("c", 13))
        ),
        make_scanned_line("milk a", 10, day(4, 1)),
    ),
    expected=[
        ("Dairy", "2025-01", 0, 1.0, 100.0),
        ("Dairy", "2025-02", 2, 1.5, 150.0),
        ("Dairy", "2025-04", 0, 1.0, 150.0),
    ],
)
register_example(
    "price_per_kg",
    receipts_a=[
        make_receipt(
            1,
            make_sale("Milk 500ml", "2", 400),
            make_sale("Milk 3l", "1", 2500),
            make_discount(100),
            make_sale("Milk"),
        )
    ],
    expected=[("A", "Dairy", "milk", 2, 4.0, 7.0, 5.0, 6.0, 7.0)],
)
register_example(
    "match_names_across_stores",
    receipts_a=[
        make_receipt(1, make_sale("abcdy"), make_sale("abcdx"), make_sale("ab"))
    ],
    receipt_lines_b=make_store_b_lines(
        make_scanned_line("A-B-C-D-E", 1),
        make_scanned_line("abcqq", 1),
        make_scanned_line("ab", 1),
    ),
    expected=[("A-B-C-D-E", "abcdx", 0.5)],
)
register_example(
    "store_price_gap",
    receipts_a=[
        make_dated_receipt(1, day(3, 1), make_sale(total=300)),
        make_dated_receipt(2, day(3, 5), make_sale(total=500)),
    ],
    receipt_lines_b=make_store_b_lines(
        make_scanned_line("MILK 1L", 3), make_scanned_line("MILK 1L", 9, day(4, 1))
    ),
    expected=[("MILK 1L", "2025-03", "Milk 1l", 400.0, 300.0, 0.75, "B")],
)
register_example(
    "pack_shrinkage",
    receipts_a=[
        make_dated_receipt(1, day(1, 9), make_sale("Jam 250g"), make_sale("Jam 100g")),
        make_dated_receipt(2, day(2, 1), make_sale("Jam 200g")),
    ],
    expected=[("Jam 250g", "Jam 200g", 0.25, 0.2, day(1, 9), day(2, 1), 1.25)],
)
register_example(
    "promotion_uplift",
    receipt_lines_b=make_store_b_lines(
        make_scanned_line("tea", 12, day(3, 2), quantity=6, discount_value=1),
        make_scanned_line("tea", 2, day(3, 3), discount_value=1),
        *(make_scanned_line("tea", 2, day(3, n)) for n in (9, 10)),
    ),
    expected=[("B", "tea", 1, 2, 6.0, 1.5, 4.0)],
)
register_example(
    "spend_change_split",
    receipt_lines_b=make_store_b_lines(
        make_scanned_line("milk", 4, "2024-05-01", quantity=2),
        make_scanned_line("milk", 9, quantity=3),
        make_scanned_line("old milk", 1, "2024-05-01"),
        make_scanned_line("new milk", 5),
    ),
    expected=[("Dairy", 500, 1400, 500, 100, 200.0, 300.0)],
)
_BASKETS = [
    *(
        make_receipt(file_id, make_sale(), make_sale(), make_sale("Bread"))
        for file_id in range(10)
    ),
    *(
        make_receipt(file_id, make_sale("Bread"), make_sale(total=-1))
        for file_id in range(10, 16)
    ),
    *(make_receipt(file_id, make_sale()) for file_id in range(16, 20)),
    make_receipt(20, make_sale("Tea")),
]
register_example(
    "type_pair_lift",
    receipts_a=_BASKETS,
    expected=[("bread", "milk", 10, 16, 14, 0.625, 200 / 224)],
)
register_example(
    "frequent_type_sets",
    receipts_a=_BASKETS,
    expected=[
        (["bread"], 1, 16, 0.8),
        (["milk"], 1, 14, 0.7),
        (["bread", "milk"], 2, 10, 0.5),
    ],
)
register_example(
    "receipt_local_times",
    receipts_a=[
        make_receipt(1, header=make_header("soon", "2025-07-01T22:30:59Z")),
        make_receipt(2, header=None, household_id=2),
    ],
    households=[
        {"household_id": 1, "time_zone": "Europe/Warsaw"},
        {"household_id": 2, "time_zone": "+02:00"},
    ],
    expected=[
        (1, "Europe/Warsaw", "07/02/2025", "00:30", True),
        (2, "UTC", None, None, None),
    ],
)
register_example(
    "sort_chronological",
    receipt_lines_b=make_store_b_lines(
        make_scanned_line("tea", 1, day(1, 2)),
        make_scanned_line("tea", -2, "2024-12-31"),
        make_scanned_line("tea", 5, None),
    ),
    expected=[
        (1, "B", 2, 2, None, "10:15", 500, 500),
        (2, "B", 1, 1, date(2024, 12, 31), "10:15", -200, 300),
        (3, "B", 0, 0, day(1, 2), "10:15", 100, 400),
    ],
)
register_example(
    "corrected_spending",
    receipt_lines_b=make_store_b_lines(
        make_scanned_line("milk", 4.354, discount_value=0.5)
    )
    * 2,
    expected=[
        (
            3.85,
            1.0,
            0.0,
            "no",
            "PLN",
            1,
            3.85,
            "Dairy",
            "milk",
            "03/02/2025",
            "10:15",
            "B",
        )
    ],
)
register_example(
    "clean_sheet_rows",
    sheet_rows=[
        make_sheet_row(1, cost=" COST"),
        make_sheet_row(5, cost=" -2,5", mass_kg="1e3", currency="", date="3/2/2025"),
    ],
    expected=[
        (
            5,
            1,
            -2.5,
            1.0,
            None,
            "no",
            "PLN",
            1.0,
            3.99,
            "Dairy",
            "Milk",
            None,
            "10:15",
            "A",
            2,
        )
    ],
)
register_example(
    "convert_sheet_amounts",
    sheet_rows=[
        make_sheet_row(i, cost="2", currency=currency, ex_rate=rate)
        for i, (currency, rate) in enumerate(
            [("PLN", "7"), ("EUR", "5"), ("eur", "0"), ("USD", None)]
        )
    ],
    fx_rates=[
        {"rate_date": rate_date, "currency": "EUR", "rate": rate}
        for rate_date, rate in ((day(1, 1), 4.0), (day(3, 1), None), (day(3, 3), 9.0))
    ],
    expected=[
        (0, "PLN", 1.0, "home", None, 2.0),
        (1, "EUR", 5.0, "own", None, 10.0),
        (2, "EUR", 4.0, "table", day(1, 1), 8.0),
        (3, "USD", None, "none", None, None),
    ],
)
register_example(
    "export_whole_sheet",
    sheet_rows=[make_sheet_row(7, cost=" 2,50", amount_ps="1.0", type="")],
    receipt_lines_b=make_store_b_lines(
        make_scanned_line("milk", 4.35, discount_value=0.5, quantity=5e-7),
        make_scanned_line("tea", -1e-9, quantity=1e7),
    ),
    expected=[
        (
            7,
            " 2,50",
            "1.0",
            "0",
            "no",
            "PLN",
            "1",
            "3.99",
            "Dairy",
            None,
            "03/02/2025",
            "10:15",
            "A",
        ),
        (
            8,
            "3.85",
            "0",
            "0.000001",
            "no",
            "PLN",
            "1",
            "3.85",
            "Dairy",
            "milk",
            "03/02/2025",
            "10:15",
            "B",
        ),
        (
            9,
            "0",
            "10000000",
            "0",
            "no",
            "PLN",
            "1",
            "0",
            "Other",
            "Other",
            "03/02/2025",
            "10:15",
            "B",
        ),
    ],
)
register_example(
    "sheet_repeated_blocks",
    sheet_rows=[
        make_sheet_row(2 * i, place=place) for i, place in enumerate("AABAACA")
    ],
    expected=[(6, 8, 1, 2, 0)],
)
register_example(
    "reconcile_receipt_totals",
    receipts_a=[
        make_receipt(
            total or 0,
            make_sale(total=10),
            make_discount(2),
            make_discount(3),
            make_sum_line(total),
        )
        for total in (None, 8, 5, 10)
    ],
    expected=[
        (0, 10, 2, 3, None, "no_total"),
        (8, 10, 2, 3, 8, "equal"),
        (5, 10, 2, 3, 5, "ignored_discounts"),
        (10, 10, 2, 3, 10, "differs"),
    ],
)
register_example(
    "audit_discount_lines",
    receipts_a=[
        make_receipt(
            1,
            make_discount(1),
            make_sale(),
            make_discount(2, False),
            make_discount(3),
            make_note(),
            make_discount(4),
        )
    ],
    expected=[
        (1, 0, 1, None, "leading"),
        (1, 2, 2, 1, "applied"),
        (1, 3, 3, 1, "stacked"),
        (1, 5, 4, 1, "detached"),
    ],
)
register_example(
    "duplicate_receipts",
    receipts_a=[
        *[make_receipt(1, make_sale())] * 2,
        make_receipt(2, make_sale(), household_id=2),
        make_receipt(3, make_sale(), uploaded_at=datetime(2025, 3, 3)),
        make_receipt(4, make_sale(), make_note()),
    ],
    expected=[(1, 3, True, 3), (2, 3, False, 3)],
)
register_example(
    "profile_store_b",
    receipt_lines_b=make_store_b_lines(
        make_scanned_line(" ", 0, "02.03.2025", time="9:05"),
        make_scanned_line(
            "tea", 1, day(3, 11), discount_value=None, quantity=float("nan")
        ),
        make_scanned_line("tea", 1, discount_value=1, discount="YES"),
    )
    * 2,
    expected=[("2025-03", 3, 3, 1, 1, 1, 1, 1, 1, 1, 1)],
)
register_example(
    "price_outliers",
    receipt_lines_b=make_store_b_lines(
        *(make_scanned_line("tea", price) for price in (0.39, 10, 200, *[2] * 7)),
        make_scanned_line("rare", 1),
        make_scanned_line("rare", 99),
    ),
    expected=[(0, 0, "tea", 0.39, 2.0), (2, 2, "tea", 200.0, 2.0)],
)
register_example(
    "repair_scan_dates",
    receipt_lines_b=make_store_b_lines(
        *(
            make_scanned_line("tea", 1, raw_date, file_id=0)
            for raw_date in ("2025-03-02", "01.03.2025", "2025-09-03", "01.03/2025")
        ),
        make_scanned_line("tea", 1, "2025-12-12"),
    ),
    expected=[
        (0, 0, 1, day(3, 2), day(3, 2), "as_read", 100),
        (0, 1, 1, None, day(3, 1), "day_first", 100),
        (0, 2, 1, day(9, 3), day(3, 9), "swapped", 100),
        (0, 3, 1, None, day(3, 1), "receipt", 100),
        (4, 4, 1, day(12, 12), None, "unknown", 100),
    ],
)
register_example(
    "upload_delays",
    receipt_lines_b=make_store_b_lines(
        *(
            make_scanned_line("tea", 1, purchase_date)
            for purchase_date in (
                day(2, 28),
                day(3, 1),
                day(3, 8),
                day(3, 9),
                day(3, 12),
            )
        )
    ),
    expected=[("B", "2025-02", 1, 10, 10, 10, 1), ("B", "2025-03", 4, 1, 9, 9, 0)],
)
_AMBIGUOUS_LINES = make_store_b_lines(
    make_scanned_line("Milk bread", 2),
    make_scanned_line("milk", 1, household_id=2),
    make_scanned_line(" Tea", 4),
    make_scanned_line("tea", -1),
)
register_example(
    "keyword_conflicts",
    receipt_lines_b=_AMBIGUOUS_LINES,
    expected=[(1, 2, 1, 1, 200, False)],
)
register_example(
    "keyword_usage",
    receipt_lines_b=_AMBIGUOUS_LINES,
    expected=[(1, 0, "milk", 2, 2, 2, 1), (2, 0, "bread", 1, 1, 1, 1)],
)
register_example(
    "top_unmatched_names",
    receipt_lines_b=_AMBIGUOUS_LINES,
    expected=[("B", 1, "tea", 2, 1, 300)],
)
register_example(
    "double_counted_spend",
    receipt_lines_b=_AMBIGUOUS_LINES[:2],
    expected=[("B", "Dairy", 1, 2, 100, 300, 200), ("B", "Bakery", 1, 1, 200, 200, 0)],
)
register_example(
    "classify_with_custom_entries",
    receipt_lines_b=_AMBIGUOUS_LINES[:3],
    custom_categories=[
        {"custom_id": 1, "household_id": 1, "category": "Own", "keywords": ["IL"]}
    ],
    expected=[
        (1, "Milk bread", 1, "custom", "Own", "Other"),
        (2, "milk", 1, "shared", "Dairy", "milk"),
        (1, " Tea", 1, "none", "Other", "Other"),
    ],
)
register_example(
    "classify_as_of_upload",
    receipt_lines_b=make_store_b_lines(
        make_scanned_line("milk bread", 1, uploaded_at=datetime(2025, 3, 3)),
        make_scanned_line("milk bread", 1),
    ),
    category_edits=[make_edit(1, UPLOADED_AT, {"entry_no": 2}, deleted=True)],
    expected=[("B", 0, 0, 2, "Bakery", "bread"), ("B", 1, 1, 1, "Dairy", "milk")],
)
register_example(
    "scan_category_map",
    category_map=[
        make_category_entry(1, "A", "rye", "RYE", "ry"),
        make_category_entry(2, None, "oat"),
        make_category_entry(3, "C"),
    ],
    expected=[
        (1, 0, "rye", "A", "rye", None),
        (1, 1, "RYE", "A", "rye", "repeated"),
        (1, 2, "ry", "A", "rye", "nested"),
        (2, 0, "oat", None, "oat", "no_label"),
        (3, -1, None, "C", None, "no_keyword"),
    ],
)
register_example(
    "score_dictionary",
    name_labels=[
        {"label_id": label_id, "item_name": name, "category": category}
        for label_id, (name, category) in enumerate(
            [
                ("milk", "Drinks"),
                ("milk", "Dairy"),
                ("bread cheese", "Dairy"),
                ("kefir", "Dairy"),
                ("bread", None),
            ]
        )
    ],
    expected=[
        ("Dairy", 3, 1, 1, 1, 1.0, 1 / 3, "Bakery"),
        ("Bakery", 0, 1, 0, 0, 0.0, None, None),
        ("Other", 0, 1, 0, 0, 0.0, None, None),
    ],
)
register_example(
    "stream_latest_prices",
    receipt_lines_b=make_store_b_lines(
        make_scanned_line("tea", 1),
        make_scanned_line("tea", 6, quantity=2),
        make_scanned_line("tea", 7, day(3, 1)),
        make_scanned_line("tea", 8, day(3, 11)),
    ),
    expected=[("tea", day(3, 2), 1, 3.0)],
)
register_example(
    "stream_run_summary",
    landing_files=[
        make_upload(1, "csv", "ż"),
        make_upload(2, "json", "abc", file_name="x.CSV"),
        make_upload(3, "csv", None, trashed=True),
    ],
    expected=[
        (datetime(2025, 3, 10, 8), "csv", 2, 5, 3),
        (datetime(2025, 3, 10, 8), "trashed", 1, 0, 0),
    ],
)


@pytest.mark.parametrize("job", EXAMPLES)
def test_job_returns_expected_rows(spark, tmp_path, job):
    tables, expected = EXAMPLES[job]
    assert_same_rows(JOBS[job](spark, write_tables(tmp_path, **tables)), expected)
