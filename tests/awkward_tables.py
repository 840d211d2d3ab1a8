"""Input tables covering the edge-case values that could break a parser or a join.

All people, contact details and malformed strings are synthetic. The tables include just enough
valid rows to pass the reject-rate checks.
"""

import random
import uuid
from datetime import date, datetime, timedelta
from decimal import Decimal

START = datetime(2026, 1, 1)
LATER = datetime(2026, 6, 1)

NAMES = [
    None,
    "",
    "  ",
    "Solo",
    " A  B ",
    "A\tB\t",
    "\tA",
    "A\u00a0B",
    "Ж Я\nЮ",
    "A\vB C",
    "😀 😁",
]
EMAILS = [
    *(
        None,
        "",
        "no-at",
        "a@b",
        "a@b.c",
        "a@b.example\n",
        "a b@c.example",
        "a\v@c.example",
    ),
    *("twin@x.example", " TWIN@X.example ", "Twin@x.example ", "twín@x.example"),
    *("twi\u0301n@x.example", "ø@x.example", "o@x.example", "a@b.c1"),
]
PHONES = [
    *(
        None,
        "",
        " +999 12345678",
        "\t+999 12345678",
        "+0 12345678",
        "+1234567",
        "0555 123 456",
    ),
    *(
        "+1234567890123456",
        "555-123-4567",
        "1 555 123 4567",
        "00 999 12345678",
        "0012345678",
    ),
    "٥٥٥١٢٣٤٥٦٧",
]
ADDRESSES = [
    *(
        None,
        "",
        "nowhere",
        "A, B, 01234 C, 56789 D",
        "A,1234\tB",
        "A\nB, 12345 C\n",
        ", 12345 X",
    ),
    *(
        "A, 123 B",
        "A, 1234567 B",
        " Quay 1, 12345  Town ",
        "Quay 2, 12345 TOWN",
        "A, 12345 \t",
    ),
]
DATES = [
    *(
        None,
        "",
        "today",
        "0000-01-01",
        "0001-01-01",
        "31.12.9999",
        "2021-02-29",
        "29.02.2020",
    ),
    *(
        " 2020-01-02 ",
        "2020-1-2",
        "2020-01-02\n",
        "02/01/2020",
        "1582-10-10",
        "2020-01-02 00:00",
    ),
]
PRICES = [
    *(
        None,
        "",
        "0",
        "0,00",
        "7,5",
        " 7.50 ",
        "7.",
        ",5",
        "-1",
        "+1",
        "1,234",
        "1.000,00",
        "1e2",
    ),
    *("999999999.99", "1000000000", "\t1", "007"),
]
QUANTITIES = [None, "", "0", " 2 ", "-1", "1.0", "999999999", "1000000000", "two", "٣"]
CATEGORIES = [
    None,
    "",
    " ",
    "\t",
    "Café",
    "CAFÉ",
    "cafe",
    " café ",
    "a  b",
    "a b",
    'say "hi"',
]
TEXTS = ["", " ", 'a;"b",c', "a\nb", "a\r\nb", "\r", "\\", "\\N", "#x", "NULL", "😀ÿĀ"]
DOCUMENTS = [
    *(
        None,
        "",
        " ",
        "null",
        "[]",
        "1",
        '"x"',
        "{}",
        "{'a': 1}",
        '{"a": 1,}',
        '{"a": NaN}',
    ),
    *(
        '{"a": 1} x',
        '{"a": 1}{"a": 2}',
        '{"a": 01}',
        "{1: 2}",
        "1, 2",
        '{"amount": null}',
    ),
    '{"type": "a", "type": "b", "user": {"name": "x", "name": 1}, "tags": ["promo", 1, "app"]}',
    '{"Type": "a", "type": 1, "user": "x", "tags": "app promo", "amount": 1e400}',
    '{"type": "\\u00e9\\"1", "user": {"name": "n"}, "user": {}, "tags": [["app"], "promo"]}',
    *(
        '{"newsletter": "YES", "lang": "DE"}',
        '{"newsletter": " yes", "language": 1, "lang": "x"}',
    ),
    *(
        '{"newsletter": 1e-400, "n": 1.50}',
        '{"newsletter": -0.0e5, "😀": [], "\uffff": {}}',
    ),
    '{"newsletter": true, "newsletter": [true], "big": 123456789012345678901234567890123456789012}',
]
CLIENT_TIMES = [
    *(
        "2026-03-08 02:30:00Z",
        "2026-11-01T01:30:00-04:00",
        "2026-01-01 00:00:00-00:30",
        "now",
        "",
    ),
    *(
        "1900-01-01 00:00:00+14:00",
        "2999-12-31 23:59:59-14:00",
        "2026-01-01 00:00:00+14:01",
    ),
    *("1899-12-31 23:59:59Z", "2026-02-30 00:00:00Z", "2026-01-01 24:00:00Z"),
    *("2026-01-01 23:59:60Z", "2026-01-01 00:00:00", "2026-01-01 00:00:00+01:60"),
    " 2026-01-01 00:00:00Z",
]
FLOATS = [
    *(
        0.29,
        2.675,
        -2.675,
        1.005,
        0.125,
        0.135,
        0.005,
        0.0049999999999999975,
        -0.001,
        0.0,
        1e-300,
    ),
    *(
        9.994999999999995,
        99.99499999999995,
        9999999999.994,
        9999999999.995,
        1e10,
        9.3e16,
        1e300,
    ),
    *(float("nan"), float("inf"), float("-inf")),
]
WALL_CLOCKS = [
    datetime(2024, month, day, hour, minute, 0, 1)
    for month, day in [(3, 10), (3, 30), (3, 31), (10, 26), (10, 27)]
    for hour, minute in [(1, 59), (2, 0), (2, 30), (3, 0)]
]
AMOUNTS = [
    *(
        None,
        "",
        " 1",
        "1.234",
        "1.234,5",
        "1.234.567,895",
        "1,234.5",
        "12.34,5",
        "0,004",
        "0,005",
    ),
    *(
        "-1",
        "-0",
        "9999999999,994",
        "9999999999.995",
        "-" + "9" * 60,
        "0" * 50 + "1",
        "1e3",
    ),
    "1." + "4" * 60,
]
CATALOG_LINES = [
    *(
        "N1;Lamp;Tools;1.50",
        'N2;"a;""b""";" tools ";2',
        "N3;x;Other;1",
        "N4;x;;1",
        "P1;x;Tools;1",
    ),
    *(
        "N5;x;Tools;1",
        "N5;x;Tools;1",
        "P2;x;Other;1",
        "P2;y;Tools;1",
        "",
        ";;;",
        "N6;x;Tools",
    ),
    *(
        'N7;a"b;Tools;1',
        'N8;"a"b;Tools;1',
        "N9;x;Tools;1;",
        '"";x;Tools;1',
        "N1;x;Tools;1,5",
    ),
    *("sku;title;category;price", ' N1;\t;Tools;"9999999999.99"'),
    'N10;"' + 'a""' * 9000 + '";Tools;1',
]
PRICE_LINES = [
    "A;1;x",
    "A;2.5;",
    "B;3;y",
    'B;4;"a;b"',
    "C;123456789;x",
    ";1;x",
    'a;5;""',
    "A;9",
]


def build_edge_case_tables() -> dict[str, list[dict]]:
    """Return the rows of every input table, keyed by table name."""
    rng = random.Random(7)
    legacy_tables = {
        "customers": _build_customers(),
        "products": _build_products(),
        "order_lines": _order_lines(rng),
    }
    return {
        **{f"legacy_{name}": rows for name, rows in legacy_tables.items()},
        **{
            f"later_{name}": _build_later_snapshot(name, rows, rng)
            for name, rows in legacy_tables.items()
        },
        "code_map": _rows(
            "entity old_code new_code",
            ("country", "åland", "AX"),
            ("country", "x", "XX"),
            ("order_status", "x", "cancelled"),
            ("order_status", "n", "new"),
        ),
        "legacy_payments": _build_payments(),
        "import_lines": _build_import_lines(),
        "shop_accounts": _build_accounts(rng),
        "shop_orders": _build_shop_orders(),
        "shop_events": _build_events(rng),
        **_build_other_tables(),
        **_build_write_logs(rng),
    }


def _rows(columns: str, *values: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def _inject_edge_cases(rows: list[dict], **edge_cases: list) -> list[dict]:
    """Write each edge-case value to a separate row in place, starting at the first row."""
    cells = (
        (column, value) for column, values in edge_cases.items() for value in values
    )
    for index, (column, value) in enumerate(cells):
        rows[index][column] = value
    return rows


def _build_customers() -> list[dict]:
    valid_rows = _rows(
        "cust_no full_name email country created active updated_at",
        *(
            (
                n,
                f"Made Up{n}",
                f"u{n % 700}@x.example",
                "Åland",
                "2020-01-01",
                "A",
                START,
            )
            for n in range(800)
        ),
    )
    for row in valid_rows[700:]:
        row.update(
            phone=f"+999 1234567{row['cust_no'] // 3}", address="Quay 1, 12345 Town"
        )
        row["created"] = "31.12.2019" if row["cust_no"] % 2 else "01.01.2020"
    return _inject_edge_cases(
        valid_rows,
        full_name=NAMES,
        email=EMAILS,
        phone=PHONES,
        address=ADDRESSES,
        created=DATES,
        country=[None, "", " ÅLAND ", "X", "n"],
        active=[None, "a", "I", " A"],
    )


def _build_products() -> list[dict]:
    defaults = {"title": "t", "price": "1,25", "category": "Tools"}
    valid_rows = [{"sku": f"P{n}", **defaults} for n in range(400)]
    valid_rows[0]["category"] = "Only rejected"
    return _inject_edge_cases(
        valid_rows, price=PRICES, category=CATEGORIES, title=[None, *TEXTS], sku=TEXTS
    )


def _order_lines(rng: random.Random) -> list[dict]:
    def build_line(order_no: int, line_no: int) -> tuple:
        updated_at = START + timedelta(hours=order_no, microseconds=line_no)
        header = (
            100 + order_no % 700,
            f"{1 + order_no % 28:02}.{1 + order_no % 12:02}.2025",
            "NX"[order_no % 2],
        )
        return (
            f"O{order_no}",
            line_no,
            *header,
            f"P{100 + order_no % 300}",
            "2",
            "4,25",
            updated_at,
        )

    columns = (
        "order_no line_no cust_no order_date status_code sku qty unit_price updated_at"
    )
    single_line_rows = _inject_edge_cases(
        _rows(columns, *(build_line(order_no, 1) for order_no in range(2000))),
        order_no=TEXTS,
        cust_no=[None, -1, *range(10, 28)],
        order_date=DATES,
        status_code=[None, "", " n ", "åland"],
        sku=[None, "p100", "P0", "P2", *TEXTS],
        qty=QUANTITIES,
        unit_price=PRICES,
        updated_at=[
            datetime(2026, 3, 8, 2, 30),
            datetime(2026, 1, 31, 23, 59, 59, 999999),
        ],
    )
    multi_line_rows = _rows(
        columns, *(build_line(o, n) for o in range(2000, 2300) for n in (1, 2, 10))
    )
    for row in multi_line_rows[:6]:
        row.update(qty="999999999", unit_price="999999999,99")
    for override in (
        {"cust_no": None},
        {"status_code": "n"},
        {"order_date": "2025-01-01"},
    ):
        rng.choice(multi_line_rows[6:]).update(override)
    return single_line_rows + multi_line_rows


def _build_later_snapshot(
    table: str, rows: list[dict], rng: random.Random
) -> list[dict]:
    """Build a later snapshot of the table with random deletes, inserts and updates.

    Updates copy values from another row. Some changes do not advance ``updated_at``.
    """
    primary_keys = {
        "customers": ["cust_no"],
        "products": ["sku"],
        "order_lines": ["order_no", "line_no"],
    }
    *_, last_key = primary_keys[table]
    value_columns = [
        column
        for column in rows[0]
        if column not in (*primary_keys[table], "updated_at")
    ]
    snapshot = []
    for index, row in enumerate(rows):
        draw = rng.random() * (1 if index < 100 or len(rows) - index < 100 else 20)
        timestamp_update = (
            {"updated_at": LATER} if "updated_at" in row and rng.random() < 0.8 else {}
        )
        if draw < 0.1:
            continue
        if draw < 0.25:
            source_row = rng.choice(rows)
            row = (
                row
                | {
                    column: source_row.get(column)
                    for column in rng.sample(value_columns, 2)
                }
                | timestamp_update
            )
        elif draw < 0.35:
            new_key = row[last_key] + ("+" if table == "products" else 5000)
            snapshot.append(row | {last_key: new_key} | timestamp_update)
        snapshot.append(row)
    return snapshot


def _build_payments() -> list[dict]:
    return _inject_edge_cases(
        _rows(
            "payment_id order_id paid_on amount currency",
            *((n, n % 40, "31/12/2025", "1.5", "EUR") for n in range(4000)),
        ),
        order_id=[None, -5, 2**40],
        paid_on=[*DATES, "29/02/2021", "01/01/0000"],
        amount=AMOUNTS,
        currency=[None, "", " usd ", "EURO", "E1R", "ÉUR", "EUR\n"],
    )


def _build_import_lines() -> list[dict]:
    files = [
        ("catalog", CATALOG_LINES[:6]),
        ("prices", PRICE_LINES[::-1]),
        ("catalog", CATALOG_LINES[6:]),
        ("prices", PRICE_LINES[:3]),
    ]
    return [
        {"file_no": file_no, "line_no": line_no, "feed": feed, "line_text": text}
        for file_no, (feed, lines) in enumerate(files)
        for line_no, text in enumerate(["H;1;x", *lines], start=1)
    ]


def _build_accounts(rng: random.Random) -> list[dict]:
    uuids = [str(uuid.UUID(int=rng.getrandbits(128))) for _ in range(8)]
    wishlists = [None, [], [None], ["a", "a", "A"], ["b", None], ["a", "b"]]
    valid_rows = [
        {
            "account_id": n,
            "email": f"u{n % 90}@x.example",
            "full_name": f"Made Up{n}",
            "street": rng.choice([None, "", "Quay 1"]),
            "city": rng.choice([None, "Town", "Łódź"]),
            "zip": rng.choice([None, "01234"]),
            "wishlist": rng.choice(wishlists),
            "created_at": START - timedelta(days=n % 4),
            "deleted_at": START if n % 3 == 0 else None,
        }
        for n in range(200)
    ]
    return _inject_edge_cases(
        valid_rows,
        email=[None, *EMAILS, ""],
        full_name=NAMES[1:],
        phone=PHONES,
        preferences=DOCUMENTS,
        public_id=[
            *uuids,
            uuids[0].upper(),
            uuids[1] + "\n",
            uuids[2].replace("-", ""),
            "",
            "",
        ],
        tax_number=["", "", "1", "1 "],
        country_code=["", "XA"],
        fax=TEXTS,
        skype=["s"],
        avatar=[b"", b"\0\xff", b"\0\xff"],
        bio=["é" * 32768, "a" * 65535],
    )


def _build_shop_orders() -> list[dict]:
    return _inject_edge_cases(
        _rows(
            "order_id account_id created_at sku quantity price status billing_code",
            *(
                (n, n % 70, START - timedelta(days=n), "P1", 3, 1.1, "new", "X")
                for n in range(150)
            ),
        ),
        price=FLOATS,
        created_at=WALL_CLOCKS,
        quantity=[0, -2, -(2**31), 2**31 - 1],
        status=[" PAID ", "Shiped", "on_hold", "On_Hold", "", "paid\t"],
        billing_code=["N", "PEND", "p", "S ", ""],
        refunded_at=[START],
        account_id=[-1, 2**31],
        order_id=[-25000, 25000, 25001, 12345678901, 2**63 - 1],
    )


def _build_events(rng: random.Random) -> list[dict]:
    events = [{"kind": "visit", "payload": payload} for payload in DOCUMENTS]
    events += [{"kind": "search", "client_time": time} for time in CLIENT_TIMES]
    for _ in range(200):
        order_row = {"created_at": rng.choice([None, LATER, START]), "status": "paid"}
        order_row |= {
            "quantity": len(events) % 7,
            "price": FLOATS[len(events) % len(FLOATS)],
        }
        events.append(
            {
                "kind": rng.choice(
                    ["order_insert", "order_update", "order_delete", "visit"]
                ),
                "order_id": rng.choice([None, *range(100, 170)]),
                "account_id": rng.choice([None, -1, *range(20)]),
                "order_row": rng.choice([None, order_row, order_row]),
            }
        )
        name_parts = {
            part: rng.choice([None, *NAMES[:3]]) for part in ("first_name", "last_name")
        }
        events.append(
            {
                "kind": "name_write",
                "account_id": rng.choice([None, -1, *range(120)]),
                "name_row": rng.choice(
                    [None, {}, name_parts, {"full_name": rng.choice(NAMES)}]
                ),
            }
        )
    month_boundaries = [
        datetime(2026, 7, 1),
        datetime(2026, 8, 1),
        datetime(2027, 1, 1),
        datetime(1999, 1, 1),
    ]
    for event_id, event in enumerate(events):
        created_at = rng.choice(month_boundaries) - timedelta(microseconds=event_id % 2)
        event.update(event_id=event_id, created_at=created_at)
    return rng.sample(events, len(events)) + events[::5]


def _build_other_tables() -> dict[str, list[dict]]:
    order_dates = [
        datetime(2024, 2, 29, 12),
        datetime(2022, 2, 28),
        datetime(2022, 2, 27, 23, 59),
        None,
    ]
    texts = [None, "", "  ", "one", " a  b ", "\na b\n", "a\u00a0b\vc"]
    doc_ids = [-1, 0, 1, 20000, 20001, 2**40, 2**63 - 1]
    return {
        "nation": _rows("n_nationkey n_name", (0, "a"), (2**31 - 1, "b")),
        "customer": _rows("c_custkey c_nationkey", (1, 0), (2, 0), (3, None), (4, -1)),
        "supplier": _rows("s_suppkey s_nationkey", (1, None)),
        "orders": _rows(
            "o_orderkey o_totalprice o_orderdate",
            *(
                (n, [0.1, None, float("nan")][n % 3], day)
                for n, day in enumerate(order_dates * 2)
            ),
        ),
        "lineitem": _rows(
            "l_orderkey l_linenumber", *((n, 1) for n in (0, 1, 2, 2, 2, 3, 99))
        ),
        "documents": _rows("doc_id text", *zip(doc_ids, texts, strict=True)),
        "labels": _rows(
            "doc_id quality toxic", (0, 1, None), (1, None, None), (5, 0, 0)
        ),
    }


def _build_write_logs(rng: random.Random) -> dict[str, list[dict]]:
    def build_log(num_writes: int, **choices: list) -> list[dict]:
        payloads = (
            {name: rng.choice(values) for name, values in choices.items()}
            for _ in range(num_writes)
        )
        rows = [
            {"write_id": n, "written_at": LATER + timedelta(n % 9), **payload}
            for n, payload in enumerate(payloads)
        ]
        return rng.sample(rows, num_writes) + rows[::5]

    lines = _rows(
        "line_no sku qty unit_price_cents",
        *[
            (2, "a", 1, -5),
            (None, "b", 1, 1),
            (1, None, None, None),
            (2, "c", -3, 2**63 - 1),
        ],
    )
    deleted_flags = [False, False, True]
    dates = [None, date(1, 2, 3), date(2026, 5, 1)]
    return {
        "price_writes": build_log(
            900,
            order_id=[*range(25), *range(-40, 0), *[3] * 30],
            price=[*[None, 1.1, 2.675, 0.29] * 12, *FLOATS],
            unit_price=[
                None,
                None,
                None,
                *map(Decimal, ("1.10", "2.68", "-9999999999.99")),
            ],
        ),
        "customer_writes": build_log(
            150,
            cust_no=[-1, *(row["cust_no"] for row in _build_customers()[:60])],
            deleted=deleted_flags,
            first_name=[None, "", "Made"],
            last_name=[None, "Up"],
            street=[None, "", "Quay 1"],
            zip=["01234"],
            city=[None, "Town", "Town"],
            country_code=[None, "AX", "XX", "ax", "cancelled"],
            created_on=dates,
            active=[None, True, False],
        ),
        "product_writes": build_log(
            60,
            sku=["new", *(row["sku"] for row in _build_products()[:20])],
            deleted=deleted_flags,
            title=[None, " t "],
            category_name=[None, "Toys"],
            price_cents=[None, 0, -5, 123450, -(2**63)],
        ),
        "order_writes": build_log(
            90,
            order_no=["new", *(row["order_no"] for row in _order_lines(rng)[:60])],
            deleted=deleted_flags,
            cust_no=[None, 1],
            order_date=dates,
            status=[None, "new", "on_hold"],
            lines=[None, [], [None], lines, lines[::-1], lines[:1]],
        ),
    }
