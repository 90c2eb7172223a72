"""Small shop datasets for tests. All names, IDs and amounts are synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillroll.sources.schemas import AMOUNT, SCHEMAS, TIME

_PARSERS = {TIME: datetime.fromisoformat, AMOUNT: Decimal}


def write_shop_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write all shop tables as Parquet, from rows keyed by table name without the ``shop_`` prefix.

    Omitted tables are written empty and short rows are padded with nulls. Timestamps and amounts may be strings.
    """
    folder.mkdir(parents=True, exist_ok=True)
    for table, schema in SCHEMAS.items():
        records = [
            {
                field.name: (
                    _PARSERS.get(field.dataType, str)(value)
                    if isinstance(value, str)
                    else value
                )
                for field, value in zip(schema, row)
            }
            for row in tables.pop(table.removeprefix("shop_"), [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(schema)),
            folder / f"{table}.parquet",
        )
    assert not tables, f"unknown tables: {list(tables)}"
    return str(folder)


STATUSES = (
    ["delivered"] * 30
    + ["canceled", "shipped"] * 4
    + ["unavailable", "Delivered", "delivered ", "Other", ""]
)
STATES = ["AA"] * 8 + ["BB"] * 4 + ["CC", "aa", " AA", "", "ÇA", "\U0001f600", "Ａ"]
CITIES = [
    "são luís",
    "SÃO LUÍS",
    "sa\u0303o\u00a0 luis\t",
    'vila, "velha"',
    "vila\nnova",
    "  ",
    "",
    "x" * 3000,
]
METHODS = ["card"] * 30 + ["slip"] * 8 + ["voucher", "Other", "", " slip"]
LABELS = [
    ("c0", "toys"),
    ("c0", "toys"),
    ("c1", "toys"),
    ("c2", 'tents, "all weather"'),
    ("c2", " padded "),
    ("c3", None),
    ("c4", ""),
    ("c5", "two\r\nlines\n"),
    ("c6", "Toys"),
    ("c7", "thé\\"),
    ("c8", "#1\r"),
    ("c9", "unpriced"),
    (None, "unsorted"),
]

# Synthetic CSV lines: mostly malformed on purpose, with a few valid ones mixed in.
IMPORT_TEXTS = {
    "shop_orders": [
        "901,1,delivered,2023-10-01 00:30:00,2023-10-05 10:00:00,2023-10-09 00:00:00",
        '"901","2","ship,ped ""x""","2024-02-29 23:59:59","",',
        "902,,,0001-01-01 00:00:00,9999-12-31 23:59:59,1582-10-10 00:00:00",
        "000000000000000903,3, spaced ,,,",
        "5,1,delivered,,,",
        ",1,delivered,,,",
        "1234567890123456789,1,x,,,",
        "904,-1,x,,,",
        "905,1,x,2023-02-29 00:00:00,,",
        "906,1,x,0000-01-01 00:00:00,,",
        "907,1,x,2023-01-01 24:00:00,,",
        "908,1,x,2023-01-01 23:59:60,,",
        "909,1,x,2023-01-01T10:00:00,,",
        "910,1,x,,,2023-01-01 10:00:00\n",
        "٩١١,1,x,,,",
        '912,1,a"b,,,',
        '913,1,"open,,,',
        '914,1,"a"b,,,',
        "915,1,x,,",
        "916,1,x,,,,",
        '917,1,"' + 'long "" text ' * 20_000 + '",,,',
        "order_id,customer_id,status,purchased_at,delivered_at,promised_at",
    ],
    "shop_payments": [
        "1,card,10",
        "1,card,10",
        '"2","two\nlines","-0.5"',
        ",,",
        '"","",""',
        '3,"""",9999999999.99',
        "4,card,-0",
        "5,card,12345678901",
        "6,card,1.234",
        "7,card,1.",
        "8,card,.5",
        '9,card,"1,50"',
        "10,card,$5",
        "11,card, 5",
        "7.1234E+13,card,5",
        " ",
    ],
    "shop_items": ["1,2,3,4.50,0", "n/a,2,3,4.50,0", "1,2,3,4,50,0"],
    "shop_customers": ["1,são luís,AA", '2,"vila, velha",', "3,tab\there,back\\slash"],
    "shop_sellers": ["1"],
    "Shop_Orders": ["1,2,x,,,"],
}


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate tables with nulls, duplicate rows and keys, orphaned foreign keys, extreme values and skew.

    In skewed columns, one hot key accounts for about a third of the rows.
    """
    rng = random.Random(seed)
    start = datetime(2023, 10, 1, 0, 30)

    def add_nulls_and_duplicates(rows: list[tuple]) -> list[tuple]:
        rows_with_nulls = [
            tuple(None if rng.random() < 0.05 else value for value in row)
            for row in rows
        ]
        return rows_with_nulls + rng.choices(
            rows_with_nulls, k=len(rows_with_nulls) // 10
        )

    def sample_skewed_key(limit: int) -> int:
        return 1 if rng.random() < 1 / 3 else rng.randrange(limit)

    def sample_amount() -> Decimal:
        return (
            Decimal(
                rng.choice(
                    [
                        0,
                        -1,
                        -700,
                        1,
                        500,
                        5000,
                        5000,
                        rng.randrange(30_000),
                        int(rng.lognormvariate(8, 2)),
                    ]
                )
            )
            / 100
        )

    def sample_order_fields() -> tuple:
        purchased_at = start + timedelta(
            days=rng.choice([0, 0, -600, -400, -100, -93, 45, 300, 380]),
            hours=rng.choice([0, 7, 700]),
        )
        delivered_at = (
            purchased_at + timedelta(days=rng.uniform(-2, 30))
            if rng.random() < 0.85
            else None
        )
        promised_at = (purchased_at + timedelta(days=rng.randrange(-3, 25))).replace(
            hour=0, minute=0
        )
        return (
            sample_skewed_key(70),
            rng.choice(STATUSES),
            purchased_at,
            delivered_at,
            promised_at,
        )

    orders = add_nulls_and_duplicates(
        [(rng.randrange(400), *sample_order_fields()) for _ in range(500)]
        + [(-(2**63), *sample_order_fields()), (2**63 - 1, *sample_order_fields())]
    )
    items = add_nulls_and_duplicates(
        [
            (
                sample_skewed_key(420),
                sample_skewed_key(110),
                sample_skewed_key(14),
                sample_amount(),
                sample_amount(),
            )
            for _ in range(1500)
        ]
    )
    items += [
        (2, 2, 2, Decimal("9999999999.99"), Decimal("-9999999999.99")),
        (3, 500, 2, None, None),
    ]
    customers = add_nulls_and_duplicates(
        [(rng.randrange(60), rng.choice(CITIES), rng.choice(STATES)) for _ in range(90)]
    )
    products = add_nulls_and_duplicates(
        [(rng.randrange(100), f"c{rng.choice([*range(9), 77])}") for _ in range(140)]
    )
    changes = []
    for change_id in rng.sample(range(10_000), 400):
        changed_at = start + timedelta(
            hours=rng.choice([-72, -1, 0, 0, 1, 200, rng.randrange(900)])
        )
        received_at = changed_at + timedelta(
            hours=rng.choice([0, 1, 71, 72, 73, 12_000])
        )
        op = rng.choice(["insert", "update", "update", "update", "delete", "DELETE"])
        customer_id, status, *timestamps = sample_order_fields()
        order = (customer_id, rng.choice([status, "shipped", None]), *timestamps)
        changes.append(
            (
                change_id,
                sample_skewed_key(60) * 8,
                op,
                changed_at,
                received_at,
                *(order if rng.random() < 0.9 else ()),
            )
        )
    lines = [
        (f"{table}_{index % 2}.csv", table, index // 2 + 1, text)
        for table, texts in IMPORT_TEXTS.items()
        for index, text in enumerate(["header", "1,card,10", None, "", *texts])
    ]
    return {
        "orders": orders,
        "items": items,
        "payments": add_nulls_and_duplicates(
            [
                (
                    rng.choice([2, *rng.sample(range(420), 9)]),
                    rng.choice(METHODS),
                    sample_amount(),
                )
                for _ in range(600)
            ]
        ),
        "customers": [*customers, (1, "rio", "AA")],
        "products": [*products, (500, "c9"), (1, "c0")],
        "sellers": add_nulls_and_duplicates([(rng.randrange(16),) for _ in range(24)]),
        "category_labels": LABELS,
        "order_changes": changes + rng.choices(changes, k=40),
        "import_lines": [(line_id, *line) for line_id, line in enumerate(lines)],
    }
