"""Edge-case rows for every rule. All data, including the malformed files, is synthetic."""

import json
from datetime import date, datetime, timedelta
from itertools import count
from math import inf, nan

from tests.tables import (
    CSV_HEADER,
    PRINTED_AT,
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
)
from tillroll.schemas import SPENDING_COLUMNS

NAMES = [
    None,
    "",
    "   ",
    "MILK",
    " milk 1,5l ",
    "Milk\N{NO-BREAK SPACE}1l",
    "Buttermilk 450G",
    "Rice 4x100g",
    "Salt 30 g",
    "3grel 2lata",
    "Water 0g",
    "ŻÓŁTY ser 0.25kg",
    "z\N{COMBINING DOT ABOVE}ółty",
    "50% (a.b) [x] \\d",
    'Jam, "sweet"',
    "Line\nbreak 5ml",
    "\N{GRAPES} grapes \N{GRAPES}",
    "\N{FULLWIDTH LATIN SMALL LETTER Z} grapes",
    "tomato " * 300 + "1kg",
]
QUANTITIES = [
    None,
    "",
    "abc",
    "2",
    "2,000",
    " 3 ",
    "0,786",
    "1.5",
    "-1",
    "-0,5",
    "0",
    "1e1",
    "NaN",
    "Infinity",
    "2d",
]
INSTANTS = [
    "2025-01-02T10:15:30Z",
    "2024-12-31T23:30:00.5-02:00",
    "2025-01-01T00:30:00.123456+01:00",
    "2025-03-09T02:30:00.000Z",
    "2025-03-30T00:59:59.999Z",
    "2025-10-26T01:00:00.000Z",
    "2024-02-29T12:00:00.000Z",
    "2025-02-29T12:00:00.000Z",
    "2025-01-02T25:00:00.000Z",
    "2025-01-02T10:15:30",
    "2025-01-02",
    "yesterday",
    "",
]
DAYS = [
    None,
    "",
    "2024-02-29",
    "2025-02-29",
    "2025-13-01",
    "02/01/2025",
    "2025-1-5",
    " 2025-01-05",
    "2026-12-01",
]
TIMES = [
    None,
    "",
    "00:00",
    "23:59",
    "24:00",
    "9:05",
    "25:71",
    "16:01:00",
    "16:01:61",
    " 10:15",
]
NUMBERS = [None, nan, inf, -inf, 0.0, -0.0, 0.005, 1.005, 2.675, -0.125, 0.5, -2.5, 1e9]

_ids = count(-10_000)


def _make_receipt_rows() -> list[dict]:
    bodies = [
        [make_sale(name) for name in NAMES],
        [
            make_sale(name, quantity)
            for name in ("Milk 1l", "Apples")
            for quantity in QUANTITIES
        ],
        [
            make_discount(),
            make_sale(),
            make_discount(),
            make_discount(50),
            make_sale(),
            make_note(),
            make_discount(),
            make_sale(),
            None,
            make_discount(),
        ],
        [
            make_sale(),
            make_discount(flag=False),
            make_sale(),
            make_discount(flag=None),
            make_sale(),
            make_discount(None),
            make_sale(total=None),
        ],
        [
            make_sale(total=None),
            make_discount(),
            make_sale(total=-399),
            make_sale(),
            make_discount(-20),
            make_sum_line(20),
            make_sum_line(None),
        ],
        [
            make_sale() | make_discount(10),
            make_sale() | make_discount(20),
            make_sum_line(778),
        ],
        [
            make_sale(),
            make_discount(),
            make_discount(9),
            make_sum_line(1),
            make_sum_line(290),
        ],
        [make_note()],
        [],
    ]
    headers = [
        None,
        [],
        [None],
        make_header(None),
        make_header("bad", PRINTED_AT),
        make_header(PRINTED_AT, PRINTED_AT, None),
    ]
    headers += [make_header(timestamp) for timestamp in INSTANTS]
    rows = [make_receipt(next(_ids), *body) for body in bodies]
    rows += [
        make_receipt(next(_ids), make_sale(), header=header, household_id=household_id)
        for header in headers
        for household_id in (1, 2, 3, 4)
    ]
    rows.append(make_receipt(next(_ids), body=None, household_id=99))
    for size, days in {
        "250g": ("01-05", "02-01"),
        "200g": ("02-02",),
        "225g": ("02-01",),
        "180g": ("06-01",),
    }.items():
        rows += [
            make_receipt(
                next(_ids),
                make_sale(f"Butter {size}"),
                header=make_header(f"2024-{day}T09:00:00Z"),
            )
            for day in days
        ]
    # Re-uploaded receipts: one whose latest version has no lines, and one with two versions tied on upload time.
    for name, versions in {
        "gone.json": [(0, 2), (200, 0)],
        "tied.json": [(0, 3), (200, 2), (200, 1)],
    }.items():
        for days, num_lines in versions:
            rows.append(
                make_receipt(
                    next(_ids),
                    *[make_sale()] * num_lines,
                    file_name=name,
                    uploaded_at=UPLOADED_AT + timedelta(days),
                )
            )
    return rows + rows[:3] * 2


def _make_line_rows() -> list[dict]:
    files = [
        [{"item_name": name} for name in NAMES],
        [{"date": day} for day in DAYS],
        [{"time": time} for time in TIMES],
        [
            {"discount": flag, "discount_value": value}
            for flag in (None, "", "YES", "yes")
            for value in (None, -1.0)
        ],
        *(
            [{column: number} for number in NUMBERS]
            for column in ("quantity", "price", "discount_value")
        ),
        [
            {"time": time, "date": "2025-04-01"}
            for time in ("08:00", "09:30", "11:01", "23:30")
        ],
        [{"time": "00:45", "date": "2025-04-02"}],
        [{"price": 20.0, "date": "2025-05-02"}, {"price": -20.0, "date": "2025-05-31"}],
    ]
    files_with_ids = zip(_ids, files, strict=False)
    rows = [
        make_receipt_line(file_id, line_no, **overrides)
        for file_id, lines in files_with_ids
        for line_no, overrides in enumerate(lines)
    ]
    rows += [
        make_receipt_line(next(_ids), item_name=name, household_id=household_id)
        for household_id in (2, 3, 4)
        for name in NAMES
    ]
    return rows + rows[:25]


def _make_upload_rows() -> list[dict]:
    valid_json = json.dumps(
        {
            "header": make_header(PRINTED_AT),
            "body": [make_sale(name) for name in NAMES] + [make_discount(), None],
        }
    )
    json_contents = [
        valid_json,
        json.dumps(json.loads(valid_json), indent=2, ensure_ascii=False).replace(
            "\n", "\r\n"
        )
        + "\r\n",
        json.dumps(
            {
                "header": make_header("bad", None, PRINTED_AT),
                "body": [make_sale() | {"extra": [1]}],
                "till": {"no": 4},
            }
        ),
        json.dumps(
            {
                "header": make_header(PRINTED_AT),
                "body": [{"sellLine": {}}, {}, make_sale(quantity=2)],
            }
        ),
        json.dumps({"body": [make_sale()]}),
        '{"header": []}',
        '{"header": null, "body": null}',
        "{}",
        None,
        " \r\n\t",
        valid_json[:-20],
        valid_json + valid_json,
        valid_json + ",",
        valid_json + " the end",
        f"[{valid_json}]",
        "[]",
        "null",
        "12",
        '"text"',
        "<html>Sign in</html>",
        "{'body': []}",
        '{"body": [],}',
        '{"body": {}}',
        '{"body": ""}',
        '{"body": [1]}',
        '{"body": [[]]}',
        '{"header": [{"headerData": "today"}]}',
        *(
            json.dumps({"body": [make_sale(total=total)]})
            for total in ("399", 3.99, True, "")
        ),
        *(json.dumps({"body": [make_discount(flag=flag)]}) for flag in ("true", 1)),
        json.dumps({"body": [make_sum_line("much")]}),
    ]
    valid_line = "Milk,1,3.99,0,no,10:15,2025-03-02"
    edge_case_lines = [
        '"Jam, ""sweet""",2,7.50,-1.5,yes,10:15,2025-03-02',
        'back\\slash\\,1,1,0,"",10:15,2025-03-02',
        '"ends in \\",1,1,0,no,10:15,2025-03-02',
        " padded ,1,1,0, no ,10:15 ,2025-03-02",
        "#1 tea,1,1,0,no,10:15,2025-03-02",
        '12" pizza,1,1,0,no,10:15,2025-03-02',
        'Milk,two,"3,49",NaN,no,9:05,02.03.2025',
        "Milk,1,3,49,0,no,10:15,2025-03-02",
        "Milk,1",
        ",,,,,,",
        valid_line + ",",
        valid_line + "," * 30_000,
    ]
    reordered_header = "DATE;time;discount;discount_value;price;quantity;Item_Name"
    csv_contents = [
        "\n".join([CSV_HEADER, valid_line, "", "  ", valid_line, *edge_case_lines]),
        f"{CSV_HEADER.upper()}\r\n{valid_line}\r\n\r\n",
        CSV_HEADER,
        f"{CSV_HEADER}\n \n",
        f"\n{CSV_HEADER}\n{valid_line}",
        f" {CSV_HEADER}\n{valid_line}",
        f"{CSV_HEADER},shop\n{valid_line},B",
        f"Here is the receipt:\n```csv\n{CSV_HEADER}\n{valid_line}\n\n{edge_case_lines[0]}\n```\nAnything else?",
        f'{reordered_header}\r\n2025-03-02;10:15;no;0;3,99;1;"Jam; sweet, red"\r\n2025-03-02;10:15\r\n',
        f"```\n{CSV_HEADER}\n```",
        valid_line,
        "",
    ]
    rows = [make_upload(next(_ids), "json", content) for content in json_contents]
    rows += [make_upload(next(_ids), "csv", content) for content in csv_contents]
    skipped_cases = [
        {"trashed": True},
        {"mime_type": "image/png"},
        {"mime_type": "TEXT/CSV"},
        {"file_name": ".a.json"},
    ]
    rows += [
        make_upload(next(_ids), "json", valid_json, **overrides)
        for overrides in skipped_cases
    ]
    rows.append(
        make_upload(
            next(_ids), "json", f"{CSV_HEADER}\n{valid_line}", file_name="SCAN.CSV"
        )
    )
    # Repeated uploads of one file name: with tied timestamps, at a session boundary and at a run boundary.
    attempts = [
        (0, "{"),
        (0, valid_json),
        (0.5, "{}"),
        (1800.5, valid_json),
        (1800.5, valid_json),
        (3601, ""),
        (14400, "{"),
    ]
    for seconds, content in attempts:
        uploaded_at = UPLOADED_AT + timedelta(seconds=seconds)
        rows.append(
            make_upload(
                next(_ids),
                "json",
                content,
                household_id=2,
                file_name="again.json",
                uploaded_at=uploaded_at,
            )
        )
    return rows


def _make_sheet_rows() -> list[dict]:
    block = [{"time": "08:00"}, {"time": "08:00", "cost": "1"}]
    row_overrides = [
        *block,
        {"time": "09:00"},
        block[0],
        dict.fromkeys(SPENDING_COLUMNS),
        dict.fromkeys(SPENDING_COLUMNS, " "),
        {"cost": " Cost "},
        block[1],
        {"time": None},
        *reversed(block),
        {"time": ""},
        {"time": None},
        *(
            {"cost": cost}
            for cost in (
                " 1,5 ",
                "-2",
                "+2",
                "1.",
                ".5",
                "1e3",
                "1 000",
                "ten",
                "",
                "\t1",
            )
        ),
        *({"date": day} for day in ("2/3/2025", "02/30/2025", "2025-03-02", None)),
        *(
            {"currency": currency, "ex_rate": "4,5"}
            for currency in (None, " pln ", "xts", "???")
        ),
        *(
            {"currency": "xts", "ex_rate": "0", "date": f"03/{day:02d}/2025"}
            for day in (1, 3, 4, 6, 7, 31, 32)
        ),
    ]
    return [
        make_sheet_row(3 * index - 1000, **overrides)
        for index, overrides in enumerate(row_overrides)
    ]


def _make_custom_entry(
    custom_id: int, household_id: int, category: str | None, *keywords: str | None
) -> dict:
    return {"custom_id": custom_id, "household_id": household_id} | make_category_entry(
        0, category, *keywords
    )


_RATES = [(3, 2.0), (3, 2.0), (4, None), (5, nan), (6, -1.0), (7, 2.5), (8, inf)]

ROWS = {
    "receipts_a": _make_receipt_rows(),
    "receipt_lines_b": _make_line_rows(),
    "landing_files": _make_upload_rows(),
    "sheet_rows": _make_sheet_rows(),
    "category_map": [
        make_category_entry(-9, "Dairy", "Milk", "mil", "MILK", None),
        make_category_entry(-8, "Dairy", "Buttermilk", "Butter "),
        make_category_entry(-7, None, "żółty"),
        make_category_entry(-6, "Grains", "rice", type=None),
        make_category_entry(-5, "Sweets", "milk", "% (a.b) [", "\\d"),
        make_category_entry(-4, 'Jams, "home-made"', "jam,", "\N{GRAPES}"),
        make_category_entry(-3, "Unused"),
        make_category_entry(-2, "Unused", keywords=None),
    ],
    "category_edits": [
        make_edit(-1, UPLOADED_AT, make_category_entry(-9, "Drinks", "Milk 1")),
        make_edit(-2, UPLOADED_AT, {"entry_no": -9}, deleted=True),
        make_edit(-3, datetime(2024, 1, 1), {"entry_no": -8}, deleted=True),
        make_edit(
            -4,
            UPLOADED_AT + timedelta(microseconds=1),
            make_category_entry(-8, "Dairy", "Butter"),
        ),
        *[make_edit(-5, UPLOADED_AT, make_category_entry(-6, None, keywords=None))] * 2,
        make_edit(-6, UPLOADED_AT, {"entry_no": -100}, deleted=True),
        make_edit(-7, UPLOADED_AT, make_category_entry(-101, "Spices", "salt")),
    ],
    "custom_categories": [
        _make_custom_entry(-1, 1, "Mine", "mi", None),
        _make_custom_entry(-2, 1, None, "MI", "\N{GRAPES} g"),
        _make_custom_entry(-3, 2, "Everything", ""),
        _make_custom_entry(-4, 3, "Nothing"),
    ],
    "name_labels": [
        {
            "label_id": -index,
            "item_name": name,
            "category": "Dairy" if index % 7 else None,
        }
        for index, name in enumerate(NAMES * 2, start=1)
    ],
    "households": [
        {"household_id": 1, "time_zone": "Europe/Warsaw", "budget_cents": 1500},
        {"household_id": 2, "time_zone": "europe/warsaw", "budget_cents": 0},
        {"household_id": 3, "time_zone": "+02:00", "budget_cents": None},
        {"household_id": 4, "time_zone": "Pacific/Kiritimati", "budget_cents": -1},
    ],
    "fx_rates": [
        {"rate_date": date(2025, 3, day), "currency": "XTS", "rate": rate}
        for day, rate in _RATES
    ],
}
