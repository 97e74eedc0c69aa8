"""A small edge-case dataset: ties, duplicates, hot keys, NaN, infinities, odd text, malformed CSV.

All data is synthetic, including the deliberately corrupted text.
"""

import math
import random
from datetime import timedelta
from pathlib import Path

from invoicemill.schemas import RAW_COLUMNS, RULE_SCHEMA
from invoicemill.sources import datasets
from tests.building import utc_datetime, make_invoice, raw_row, write_parquet

EDGE_CASE_FLOATS = [None, math.nan, math.inf, -math.inf, -0.0, 0.0, -1.5, 1.0, 4096.0]
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "Décor",
    "Décor",
    "DÉCOR ",
    "a,b",
    'say "x"',
    "x\\",
    "～",
    "😀",
]
EDGE_CASE_TIMESTAMPS = [
    None,
    utc_datetime("1999-12-31 23:59:59.999999"),
    utc_datetime("2024-02-29 23:59:59"),
    utc_datetime("2024-03-01"),
    utc_datetime("2024-05-31 23:30"),
    utc_datetime("2024-06-01"),
    utc_datetime("2025-07-01"),
    utc_datetime("2025-12-31 00:00:01"),
    utc_datetime("2026-01-01"),
    utc_datetime("2026-01-01 00:00:00.000001"),
]
RAW_NUMBERS = [
    None,
    "",
    " ",
    " 4 ",
    "4.9",
    "-4.9",
    ".5",
    "-.5",
    "5.",
    "+3",
    "1e1",
    "3d",
    "2.5F",
]
RAW_NUMBERS += [
    "3 pcs",
    "12,50",
    "15%",
    "NaN",
    "Infinity",
    "-0",
    "2147483648",
    "1.00000001",
    ".",
]
RAW_NUMBERS += ["-$9.99", "€1,5", "1,000", " 12.5 % ", "FREE", "none", "9999999999 pcs"]
RAW_TIMES = [
    None,
    "",
    "2024",
    "2024-03",
    "2024-3-9",
    " 2024-03-09 14:05 ",
    "2024-03-09T14:05:06Z",
]
RAW_TIMES += [
    "2024-03-31 23:30:00-05:00",
    "2024-03-09 14:05+02:00",
    "2024-03-09 14:05:06.25",
]
RAW_TIMES += ["2024-02-30", "2024-03-09 25:00", "3/9/2024 14:05", "10:30", "2099-01-01"]
RAW_TIMES += ["1969-12-31", "13/1/2024", "2/29/2024"]
RAW_KEYS = [
    None,
    "",
    "0",
    "007",
    " 64 ",
    "63",
    "128",
    "INV-5",
    "9" * 18,
    "9" * 19,
    "-3",
    "١٢",
]
CSV_FIELDS = [
    "",
    '""',
    '"a,b"',
    '"a\\"b"',
    '"a""b"',
    '"a"b',
    'a"b',
    '"a\\\\"',
    '"a\\n"',
    " x ",
]
CSV_FIELDS += [
    '"',
    '"open',
    '"open\\',
    ' "a"',
    '"a" ',
    "é😀",
    '"' + "long, " * 3000 + '"',
]


def _maybe_edge_case(rng: random.Random, default: object, edge_cases: list) -> object:
    return rng.choice(edge_cases) if rng.random() < 0.08 else default


def _make_invoice(rng: random.Random, key: str | None) -> dict:
    """Generate a random invoice. About a third are the same sale at one of three timestamps."""
    if rng.random() < 1 / 3:
        offset = timedelta(minutes=rng.choice([0, 10, 21]))
        return make_invoice(
            key, date_of_invoice=utc_datetime("2024-03-09 14:05") + offset
        )
    product = rng.randrange(30)
    sold_at = utc_datetime("2023-11-01") + timedelta(hours=rng.randrange(19_000))
    price = rng.choice([10, 10, 10.25, 9.5, 11]) * (
        4 ** rng.randrange(5) if product < 4 else 1
    )
    dimensions = {
        "product_sku": f"P{product}",
        "product_description": f"item {product + rng.randrange(2) * (product % 13 > 0)}",
        "category": f"C{product % 2}",
        "fkid_customer": f"U{rng.randrange(40)}",
        "country": rng.choice(["Xland", "Yland"]),
        "payment_method": "Card",
        "slaes_channel": rng.choice(["Online", "In-store"]),
        "shipment_provider": "Post",
        "warehouse_location": rng.choice(["North", "South"]),
    }
    amounts = {
        "unity_price": (
            _maybe_edge_case(rng, 10.0, [price, price, 1e6]) if product % 2 else price
        ),
        "percentage_discount": rng.randrange(9) / 8,
        "shipping_cost": rng.randrange(40) / 4,
        "total_cost_invoice": rng.randrange(12) / 2,
    }
    dirty_descriptions = [
        None,
        "",
        " ",
        f" {dimensions['product_description'].upper()}",
    ]
    return make_invoice(
        key,
        quantity=_maybe_edge_case(rng, rng.randrange(-1, 6), [None, 2**31 - 1]),
        date_of_invoice=_maybe_edge_case(rng, sold_at, EDGE_CASE_TIMESTAMPS),
        is_returned=rng.choice([False, False, False, False, True, None]),
        order_priority=rng.choice([-1, 1, 2, 3]),
        **{
            name: _maybe_edge_case(rng, default, EDGE_CASE_FLOATS)
            for name, default in amounts.items()
        },
        **{
            name: _maybe_edge_case(
                rng,
                default,
                dirty_descriptions if "description" in name else EDGE_CASE_STRINGS,
            )
            for name, default in dimensions.items()
        },
    )


def _make_preprocessed_rows(rng: random.Random) -> list[dict]:
    rows = [_make_invoice(rng, str(number)) for number in range(900, 1500)]
    rows += [
        _make_invoice(rng, rng.choice(["0", "0", "0", None, ""])) for _ in range(400)
    ]
    for row in rng.sample(rows, 150):
        lines = [
            row | {"product_sku": f"P{n}"}
            for n in rng.sample(range(7), rng.randrange(6))
        ]
        credit_note = {
            "pkid_invoice": f"N{len(rows)}",
            "is_returned": True,
            "quantity": -1,
        }
        rows += rng.choice(
            [[row], lines, lines, [row | {"quantity": None}], [row | credit_note] * 2]
        )
    return rows


def _make_corrections(rng: random.Random, processed: list[dict]) -> list[dict]:
    entries = []
    for change_id in range(450):
        key = "5" if change_id % 3 == 0 else str(rng.randrange(800, 1100))
        invoice = (
            rng.choice(processed) if change_id % 10 == 1 else _make_invoice(rng, key)
        )
        changed_at = utc_datetime("2026-01-02") + timedelta(days=rng.randrange(4))
        metadata = {
            "change_id": change_id,
            "changed_at": changed_at,
            "is_deleted": rng.random() < 0.2,
        }
        entries.append(metadata | invoice)
    return entries + rng.sample(entries, 60)


def _make_bronze_rows(rng: random.Random) -> list[dict]:
    edge_cases = dict.fromkeys(RAW_COLUMNS, EDGE_CASE_STRINGS)
    edge_cases |= dict.fromkeys(
        ["quantity", "unitprice", "discount", "shippingcost"], RAW_NUMBERS
    )
    edge_cases |= {
        "invoiceno": RAW_KEYS,
        "invoicedate": RAW_TIMES,
        "returnstatus": [None, "", "Returned", "returned", "Returned "],
        "orderpriority": [None, "", "Medium", "High", "high"],
    }
    rows = []
    for _ in range(1500):
        defaults = raw_row(str(rng.randrange(2500)), category=f"C{rng.randrange(40)}")
        row = {
            name: _maybe_edge_case(rng, defaults[name], edge_cases[name])
            for name in RAW_COLUMNS
        }
        received_at = utc_datetime("2024-03-09 14:05") + timedelta(
            hours=rng.randrange(-30, 2000)
        )
        rows.append(
            row
            | {"received_at": _maybe_edge_case(rng, received_at, EDGE_CASE_TIMESTAMPS)}
        )
    return rows + [rows[0]] * 700


def _make_csv_lines(rng: random.Random) -> list[dict]:
    columns = list(RAW_COLUMNS)
    headers = [
        columns,
        [f'"{name.upper()}"' for name in reversed(columns)],
        ["", "Zeta", *columns, "alpha", "zeta"],
        [*columns, "DISCOUNT"],
        [" invoiceno", *columns[2:]],
    ]
    files = [[None, "", "  "], [",".join(columns)]]
    for header in headers:
        lines = [rng.choice([None, "", "  "]), ",".join(header)]
        for _ in range(300 if header is columns else 60):
            num_fields = _maybe_edge_case(rng, len(header), [1, 5, 25])
            line = ",".join(
                _maybe_edge_case(rng, f"v{n}", CSV_FIELDS) for n in range(num_fields)
            )
            lines.append(
                _maybe_edge_case(rng, line, [None, "", " ", "\t", ",", lines[1]])
            )
        files.append(lines)
    return [
        {"file_id": file_id, "line_no": 1000 * index - 1, "line_text": text}
        for file_id, lines in enumerate(files, -1)
        for index, text in enumerate(lines)
    ]


def _make_rules() -> list[dict]:
    rule_specs = [
        ("date_of_invoice", "not_null", None, None, None, True),
        ("unity_price", "range", 0.0, 1000.0, None, True),
        ("percentage_discount", "range", None, None, None, False),
        ("shipping_cost", "range", math.nan, math.nan, None, False),
        ("quantity", "range", 1.5, None, None, None),
        ("category", "length", 2.0, 5.0, None, False),
        ("country", "allowed", None, None, ["Xland", "Décor", None], False),
        ("payment_method", "allowed", None, None, None, False),
        ("order_priority", "not_null", None, None, None, True),
        ("Category", "not_null", None, None, None, True),
        ("category", "range", 0.0, 1.0, None, True),
        ("quantity", "length", 0.0, 1.0, None, True),
        (None, None, None, None, None, None),
    ]
    return [
        dict(zip(RULE_SCHEMA.names, (n, "same name", *s)))
        for n, s in enumerate(rule_specs, -1)
    ]


def write_edge_case_dataset(directory: Path, seed: int = 0) -> str:
    """Write each table as a directory of three Parquet files, with rows in random order."""
    rng = random.Random(seed)
    processed = [_make_invoice(rng, str(number)) for number in range(1000)]
    tables = {
        datasets.BRONZE: _make_bronze_rows(rng),
        datasets.CSV_LINES: _make_csv_lines(rng),
        datasets.PREPROCESSED: _make_preprocessed_rows(rng),
        datasets.PROCESSED: processed,
        datasets.CORRECTIONS: _make_corrections(rng, processed),
        datasets.QUALITY_RULES: _make_rules(),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        for part in range(3):
            path = Path(
                datasets.table_path(str(directory), name), f"part-{part}.parquet"
            )
            write_parquet(path, rows[part::3], datasets.TABLE_SCHEMAS[name])
    return str(directory)


def write_empty_dataset(directory: Path) -> str:
    """Write each table with its schema and no rows."""
    for name, schema in datasets.TABLE_SCHEMAS.items():
        write_parquet(Path(datasets.table_path(str(directory), name)), [], schema)
    return str(directory)
