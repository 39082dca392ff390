"""Synthetic test tables with low-cardinality values, so that edge cases occur frequently."""

import random
from datetime import date, timedelta
from decimal import Decimal

import pyarrow.parquet as pq

from tallyhouse.schema import LINE_TYPES, GEOGRAPHY_COLUMNS
from tallyhouse.sources.dataset import TABLE_TYPES
from tests.support import create_arrow_table

# The last two values sort differently in code point order and UTF-16 order.
LABELS = ["a", "A", "a ", "", None, "\N{FULLWIDTH TILDE}", "\N{PACKAGE}"]
NAMES = [
    *LABELS,
    'x "q", y',
    "two\nlines",
    "ends\r\n",
    "back\\",
    "a|b",
    *"bcdefghijklmnopqrstuvw",
]
AMOUNTS = ["0", "10", "10", "-10", "2.5", "0.0001", "99999999.9999"]
AMOUNT_TEXTS = [*AMOUNTS, " 1.00005 ", "-1.00005", ".5", "5.", "1.5E+02", "2e-3", "+7"]
UNPARSEABLE_VALUES = [
    "",
    "NaN",
    "3,0",
    "1 2",
    "2/30/2015",
    "99999999999999999999",
    "7\t",
]


def make_tables(seed):
    rng = random.Random(seed)
    geographies = [_make_geography(rng) for _ in range(30)]
    return {
        "sales_raw": [
            _make_raw_line(rng, ids=600, customers=60, dirt=0.012) for _ in range(400)
        ],
        "sales_snapshots": _make_snapshots(rng),
        "export_lines": _make_export_lines(rng),
        "stored_customers": [_make_customer(index) for index in range(25)],
        "stored_products": [_make_product(rng, index) for index in range(14)],
        "stored_geography": [
            {"geography_id": 2 * n, **row}
            for n, row in enumerate(geographies + geographies[:3])
        ],
        "stored_facts": [
            _make_fact(rng, row_id) for row_id in rng.sample(range(900), 300)
        ],
        "sales_clean": _make_clean_lines(rng),
    }


def write_tables(output_dir, tables):
    for name, types in TABLE_TYPES.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), types),
            f"{output_dir}/{name}.parquet",
        )


def _make_geography(rng):
    return {
        column: rng.choice(LABELS if rng.random() < 0.2 else LABELS[:2])
        for column in GEOGRAPHY_COLUMNS
    }


def _make_customer(index):
    name = LABELS[index % 7]
    segment = LABELS[3 + index % 2]
    return {"customer_id": f"C{index}", "customer_name": name, "segment": segment}


def _make_product(rng, index):
    return {
        "product_id": f"P{index}",
        "category": rng.choice(LABELS[3:6]),
        "sub_category": rng.choice(LABELS[3:5]),
        "product_name": rng.choice(NAMES[index % len(NAMES) :][:2]),
    }


def _make_date(rng):
    return date(2020, 11, 1) + timedelta(days=rng.randrange(0, 1600, 37))


def _make_fact(rng, row_id):
    order_date = _make_date(rng)
    return {
        "row_id": row_id,
        "order_id": f"O{rng.choice([0, rng.randrange(60), rng.randrange(60)])}",
        "order_date": order_date,
        "ship_date": order_date + timedelta(days=rng.choice([-2, 0, 3, 3, 400])),
        "ship_mode": rng.choice(LABELS[3:5]),
        "customer_id": f"C{rng.choice([0, rng.randrange(28), rng.randrange(28)])}",
        "product_id": f"P{rng.randrange(16)}",
        "geography_id": 2 * rng.randrange(37),
        "sales": Decimal(rng.choice(AMOUNTS)),
        "quantity": rng.choice([-1, 1, 2, 2**31 - 1]),
        "discount": Decimal(rng.choice(["0", "0.2", "0.75"])),
        "profit": Decimal(rng.choice(AMOUNTS)),
    }


def _make_raw_line(rng, ids, customers, dirt):
    order_date = _make_date(rng)
    fields = {
        "row_id": rng.choice(["{}", "{}", "00{}", " +{} "]).format(rng.randrange(ids)),
        "order_id": f"O{rng.randrange(80)}",
        "order_date": f"{order_date.month}/{order_date.day:02}/{order_date.year - 7}",
        "ship_date": rng.choice(["2/29/2016", " 01/5/2018"]),
        "ship_mode": rng.choice(LABELS),
        **_make_customer(rng.randrange(customers)),
        **_make_geography(rng),
        **_make_product(rng, rng.choice([n for n in range(28) if n % 7])),
        "sales": rng.choice(AMOUNT_TEXTS),
        "quantity": rng.choice(["1", "-2", "+3"]),
        "discount": rng.choice(["0", ".2", "0.75"]),
        "profit": rng.choice(AMOUNT_TEXTS),
    }
    for name in fields:
        if rng.random() < dirt:
            fields[name] = rng.choice([None, rng.choice(UNPARSEABLE_VALUES)])
    return fields


def _make_clean_lines(rng):
    """Generate lines that pass a strict load, two only because their geography is incomplete."""
    lines = [
        _make_raw_line(rng, ids=1, customers=60, dirt=0)
        | {"row_id": str(row_id), "order_date": "2/3/2016"}
        for row_id in range(0, 900, 9)
    ]
    incomplete_geo = {"state": None, "customer_id": "C99", "product_id": "P99"}
    return [
        *lines,
        lines[0] | incomplete_geo,
        lines[0] | incomplete_geo | {"sales": None, "city": "far"},
    ]


def _make_snapshots(rng):
    """Generate small snapshots with duplicate row IDs or customer conflicts.

    These may be accepted if the previous snapshot has already loaded the same key.
    """
    lines, new_lines = [], []
    for snapshot_no in [1, 2, 3, 5, 8, 9, 10, 11, 12, 14, 15, 16]:
        duplicates = []
        if new_lines and rng.random() < 0.7:
            prev_line = rng.choice(new_lines)
            other_line = _make_raw_line(rng, ids=200, customers=99, dirt=0)
            conflicting_line = other_line | {
                "customer_id": prev_line["customer_id"],
                "customer_name": "new",
            }
            duplicates = [prev_line, rng.choice([prev_line, conflicting_line])]
        new_lines = [
            _make_raw_line(rng, ids=200, customers=99, dirt=0.002) for _ in range(3)
        ]
        lines += [
            fields | {"snapshot_no": snapshot_no} for fields in new_lines + duplicates
        ]
    rng.shuffle(lines)
    return lines


def csv_record(values, quote_all=False):
    def format_field(value):
        if value is None:
            return ""
        needs_quotes = (
            quote_all or value == "" or any(char in value for char in '",\r\n')
        )
        return '"' + value.replace('"', '""') + '"' if needs_quotes else value

    return ",".join(map(format_field, values))


def _make_export_lines(rng):
    def make_csv(num_records, line_ending="\n", quote_all=False):
        lines = [
            _make_raw_line(rng, ids=3000, customers=200, dirt=0.005)
            for _ in range(num_records)
        ]
        rows = [
            LINE_TYPES,
            *([fields[name] for name in LINE_TYPES] for fields in lines),
        ]
        return "".join(csv_record(row, quote_all) + line_ending for row in rows)

    files = {
        "plain.csv": make_csv(80),
        "dos 100%+.csv": make_csv(40, "\r\n"),
        "_sub/\N{PACKAGE}*.csv": "\N{ZERO WIDTH NO-BREAK SPACE}"
        + make_csv(20, quote_all=True),
        "": make_csv(0),
        "short.csv": make_csv(5) + "1,2\n",
        "cut.csv": make_csv(5) + '1,"open\n',
    }
    rows = [
        {"file_name": name, "line_no": 7000 * index + 3, "line_text": line_text}
        for name, content in files.items()
        for index, line_text in enumerate(content.split("\n")[:-1])
    ]
    rng.shuffle(rows)
    return rows
