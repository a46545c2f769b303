"""A small test dataset consisting mostly of edge cases.

All ids, customer keys, phone numbers and malformed CSV lines are synthetic. The data is skewed: one id, one
customer and one description each account for about a third of the rows. The calendar has gaps.
"""

from __future__ import annotations

import datetime as dt
import random
from collections.abc import Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from cardtally.sources.inputs import INPUT_SCHEMAS
from tests.support import day, moment, coerce_rows

CLEANING_RULES = [
    ("wallet", -5, r"^PAY \*"),
    ("tag", 0, "^TAP "),
    ("phone_number", 10, "0?[0-9]{3}[ -]?[0-9]{3}[ -]?[0-9]{4}"),
    ("post_code", 20, "[A-Z]{1,2}[0-9] ?[0-9][A-Z]{2}"),
    ("country_suffix", 30, " (?:GBR|IRL) *$"),
    ("country_suffix", 30, " (?:GBR|IRL) *$"),
    ("country_suffix", 90, " LUX$"),
    ("store", 40, "#[0-9]+"),
    (None, 40, '"[A-Z]+"'),
    ("", 40, "AB"),
    ("matches_empty_text", 50, "^Z*"),
    ("unclosed", 60, "(OPEN"),
    ("empty", 61, ""),
    ("missing", 62, None),
    ("unranked", None, "[0-9]"),
    (None, None, None),
]
UPDATED_CLEANING_RULES = [rule for rule in CLEANING_RULES if rule[0] != "store"] + [
    ("till", 5, "TILL [0-9]+")
]

MERCHANTS = [
    "NORTHGATE BAKERY",
    "NORTHGATE BAKERS",
    "northgate  bakery",
    "HARBOUR FUEL STOP",
    "HARBOUR FUEL STO",
    'THE "YARD", LTD',
    "Straße Café",
    "CORNER 🛒 SHOP",
    "CORNER Ａ SHOP",
    "商店",
    "AAA",
    "AAAA",
    "XAAABBB",
    "BACK\\SLASH\tTAB",
    "TWO\nLINES\rHERE",
    " LEADING SPACE",
    "",
]
PHONES = ["", "", "", " 0555 010 0001", " 555-010-0002", " 05550100003"]
SUFFIXES = [
    "",
    "",
    " GBR",
    " GBR GBR IRL",
    " LUX",
    " #12",
    " ZZ1 1ZZ GBR",
    " TILL 7",
    "         #1",
    "   ",
]
MALFORMED_DATES = [
    None,
    "",
    "2020-02-30",
    "2020-8-27",
    " 2020-08-27",
    "2020-08-27\n",
    "2020-08-27 00:00:00",
    "２０２０-08-27",
    "0000-01-01",
    "0001-01-01",
    "9999-12-31",
]
BOUNDARY_DATES = [
    "2019-02-28",
    "2019-03-01",
    "2020-02-29",
    "2019-08-02",
    "2019-08-03",
    "2019-08-30",
    "2019-08-31",
]
BOUNDARY_DATES += [
    "2020-08-02",
    "2020-08-03",
    "2020-08-30",
    "2020-08-31",
    "2020-12-28",
    "2021-04-05",
    "2021-04-09",
]
AMOUNTS = [
    None,
    "0.00",
    "0.50",
    "-0.50",
    "9.99",
    "9.99",
    "-9.99",
    "120.00",
    "99999999.99",
    "-99999999.99",
]

ERASED_KEYS = [
    "CUST999999999999",
    "CUST999999999999",
    "cust000000000004",
    "CUST000000000005 ",
    "",
    None,
    "UNKNOWN",
]
ERASED_KEYS += [f"CUST{i:012}0" for i in range(15)]

VALID_CSV_LINES = [
    "a1,2020-08-20,2020-08-24,1.005,SHOP GBR  ,CUST000000000001",
    '"a2","2019-08-20","","-1.005","SAY ""HI"", THERE","CUST000000000001"',
]
EDGE_CASE_CSV_LINES = [
    'a3,2020-08-21,,1e3,5" NAILS,CUST000000000002',
    'a4,2020-08-21,2020-08-22, 1.00,  PADDED\t,"UNCLOSED, KEY',
    'a5,2020-08-21,2020-08-22,99999999.995,back\\slash,"',
    'a6,2020-08-21,2020-08-22,99999999.994,"UNCLOSED,CUST000000000002',
    'a7,2020-08-21,"',
    '#a8,2020-02-30,20200221,.5,"""",null',
    "a9,2020-08-21,2020-08-22,007,商店 🛒,CUST000000000002,EXTRA",
    "a10,2020-08-21,2020-08-22,-0.004,   ,CUST000000000002",
    f"a11,2020-08-21,2020-08-22,5.,{'X' * 101},CUST000000000002",
    f"a12,2020-08-21,2020-08-22,{'9' * 50},{'🛒' * 100}   ,CUST000000000002",
    "a1,2020-08-20,2020-08-25,+1,SHOP,CUST000000000001",
    ",,,,,",
    ",,,,,,",
    '""',
    "id,made,posted,amount,text,holder",
]
HEADER = "id,made,posted,amount,text,holder"
CSV_FILES = {
    -1: [HEADER, "1,2020-01-01,,7,x,-3", "2,2020-01-02,,7.5,,4"],
    7: [HEADER, *VALID_CSV_LINES],
    8: [
        "",
        " \t",
        'Ref,,"Booked, on"',
        "",
        VALID_CSV_LINES[0],
        "  ",
        VALID_CSV_LINES[1],
    ],
    9: [HEADER, *reversed(VALID_CSV_LINES)],
    10: [HEADER, *EDGE_CASE_CSV_LINES, *VALID_CSV_LINES, *VALID_CSV_LINES],
    11: ["", "\t"],
    12: [HEADER],
    13: [*VALID_CSV_LINES],
    5_000_000_000: ["other,header", *VALID_CSV_LINES],
}


def _calendar(rng: random.Random) -> list[tuple]:
    days = [day("2018-08-01") + dt.timedelta(offset) for offset in range(981)]
    gaps = {
        day("2020-03-08"),
        day("2020-05-16"),
        day("2020-05-17"),
        day("2020-08-25"),
        day("2020-12-31"),
    }
    gaps |= {day("2020-10-05") + dt.timedelta(offset) for offset in range(9)}
    rows = [
        (d, "Y" if d.weekday() > 4 or rng.random() < 0.03 else "N")
        for d in days
        if d not in gaps
    ]
    return rows + [
        (d, rng.choice(["Y", "N", "y", "", None])) for d, _ in rng.sample(rows, 40)
    ]


def _generate_transaction(rng: random.Random, txn_id: str | None) -> tuple:
    txn_date = rng.choice(
        [day("2019-08-20"), day("2020-03-10"), day("2020-08-20"), day("2021-03-10")]
    )
    txn_date += dt.timedelta(int(rng.gauss(0, rng.choice([3, 20, 150]))))
    if rng.random() < 0.1:
        txn_date = day(rng.choice(BOUNDARY_DATES))
    posting_date = txn_date + dt.timedelta(rng.choice([0, 1, 2, 3, 4, 7, 8, 9, 60, -3]))
    dates = [
        rng.choice(MALFORMED_DATES) if rng.random() < 0.08 else str(d)
        for d in (txn_date, posting_date)
    ]

    txn_desc = (
        rng.choice(["", "", "TAP ", "PAY *"])
        + rng.choice(MERCHANTS)
        + rng.choice(PHONES)
        + rng.choice(SUFFIXES)
    )
    desc_weights = {
        txn_desc: 60,
        "HOT SHOP GBR": 33,
        None: 4,
        "L" * 100 + "  ": 1,
        "L" * 101: 2,
    }
    cust_key = f"CUST{rng.randrange(25):012}"
    cust_weights = {
        cust_key: 58,
        "CUST999999999999": 33,
        cust_key.lower(): 3,
        None: 3,
        "": 2,
        cust_key + "0": 1,
    }
    sampled = [
        rng.choices(list(weights), list(weights.values()))[0]
        for weights in (desc_weights, cust_weights)
    ]
    return (txn_id, *dates, rng.choice(AMOUNTS), *sampled)


def _extract(rng: random.Random) -> list[tuple]:
    rows = [_generate_transaction(rng, f"T{i}") for i in range(600)]
    rows += [
        _generate_transaction(rng, rng.choice([None, None, "", "t1", "T2", "X" * 37]))
        for _ in range(40)
    ]
    rows += [_generate_transaction(rng, "HOT") for _ in range(330)]
    rows += [
        (None, "2020-08-20", "2020-08-21", "9.99", "SAME", "CUST000000000001")
    ] * 20 + [(None,) * 6] * 2
    rows += rng.sample(rows, 30) + [
        (*row[:4], f"{row[4]} GBR", row[5]) for row in rows[10:40]
    ]
    for i, offset in enumerate([0, 27, 60, 60, 94, 121, 151, 181, 207]):
        charge_date = str(day("2019-01-05") + dt.timedelta(offset))
        rows.append(
            (
                f"S{i}",
                charge_date,
                charge_date,
                "4.00",
                "STREAM CLUB",
                "CUST000000000003",
            )
        )
    for i, refund_date in enumerate(
        ["2019-01-04", "2019-03-06", "2019-10-29", "2019-10-30"]
    ):
        rows.append(
            (
                f"R{i}",
                refund_date,
                None,
                "-4.00",
                "stream  club GBR",
                "CUST000000000003",
            )
        )
    rng.shuffle(rows)
    return rows


def _generate_mandates(rng: random.Random) -> list[tuple]:
    """Generate overlapping recurring payment plans with frequent price changes, for two customers at one merchant."""
    rows = []
    for plan in range(16):
        charge_date = day("2019-01-01") + dt.timedelta(rng.randrange(12))
        for amount in rng.choices(range(1, 60), k=6):
            for _ in range(rng.choice([2, 3, 3, 3, 3, 4])):
                charge_date += dt.timedelta(rng.choice([26, 34, *[27, 30, 30, 33] * 6]))
                rows.append(
                    (
                        f"M{len(rows)}",
                        str(charge_date),
                        None,
                        f"{amount}.00",
                        "GYM GBR",
                        f"CUST{plan % 2:012}",
                    )
                )
    return rows


def _generate_feed(rng: random.Random) -> list[tuple]:
    epsilon = dt.timedelta(microseconds=1)
    lags = [
        dt.timedelta(0),
        dt.timedelta(seconds=5),
        dt.timedelta(hours=72),
        dt.timedelta(hours=72) + epsilon,
    ]
    lags += [dt.timedelta(days=40), dt.timedelta(days=-1)]
    # The last timestamp does not exist in New York local time: it falls in the spring DST gap.
    base_times = [
        moment("2021-02-28 02:30"),
        moment("2021-03-11 02:00"),
        moment("2021-03-14 02:30"),
    ]
    offsets = [
        dt.timedelta(0),
        epsilon,
        -epsilon,
        dt.timedelta(minutes=15),
        dt.timedelta(minutes=59.99),
        dt.timedelta(days=14),
    ]
    rows = []
    for msg_id in rng.sample(range(-50, 2000), 450):
        txn_id = rng.choice(
            ["HOT", f"T{rng.randrange(570, 630)}", f"T{rng.randrange(570, 630)}"]
        )
        txn_id = txn_id if rng.random() < 0.95 else rng.choice([None, "X" * 37])
        msg_kind = rng.choice(
            ["pending"] * 5 + ["posted"] * 3 + ["corrected", "withdrawn", "Withdrawn"]
        )
        sent_at = rng.choice(base_times) + rng.choice(offsets) + rng.choice(offsets)
        payload = (
            (txn_id, *[None] * 5)
            if msg_kind == "withdrawn"
            else _generate_transaction(rng, txn_id)
        )
        rows.append(
            (2 * msg_id, msg_kind, sent_at, sent_at + rng.choice(lags), *payload)
        )
    return (
        rows
        + rng.sample(rows, 20)
        + [rows[0]] * 200
        + [(row[0] + 1, *row[1:]) for row in rows[:40]]
    )


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    extract = _extract(rng)
    prev_extract = [
        row if rng.random() < 0.8 else _generate_transaction(rng, row[0])
        for row in extract
        if rng.random() < 0.9
    ]
    categories = ["fuel", "dining", None]
    label_dates = ["2021-02-01", "2021-03-20"]
    labels = [
        (row[4], rng.choice(categories), rng.choice(label_dates)) for row in extract
    ]
    return {
        "raw_txns": extract,
        "raw_txns_prev": prev_extract
        + [_generate_transaction(rng, f"GONE{i}") for i in range(20)],
        "mandate_txns": _generate_mandates(random.Random(seed)),
        "txn_feed": _generate_feed(rng),
        "txn_csv_lines": [
            (file_id, 3 * i + 1, line)
            for file_id, lines in CSV_FILES.items()
            for i, line in enumerate(lines)
        ][::-1],
        "merchant_labels": [label for label in labels if label[0] is not None],
        "erasure_requests": [
            (i, key, "2021-04-01") for i, key in enumerate(ERASED_KEYS)
        ],
        "clean_rules": CLEANING_RULES,
        "clean_rules_next": UPDATED_CLEANING_RULES,
        "work_calendar": _calendar(rng),
        "holiday_notices": [
            (d, None)
            for d in [
                "2020-08-20",
                "2020-08-20",
                "2020-08-22",
                "2020-08-25",
                "2022-06-01",
            ]
        ],
    }


def write_tables(output_dir: Path, tables: Mapping[str, list]) -> str:
    """Write all input tables as Parquet, with small row groups so files can be split. Omitted tables are empty."""
    output_dir.mkdir(exist_ok=True)
    for name, schema in INPUT_SCHEMAS.items():
        rows = [
            dict(zip(schema.names, row, strict=True))
            for row in coerce_rows(schema, tables.get(name, []))
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(schema)),
            output_dir / f"{name}.parquet",
            200,
        )
    return str(output_dir)
