"""Test data for a small shop. All names, malformed records and error responses are synthetic."""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType

from tillhouse.datasets import (
    ALL_DATASETS,
    LONG,
    PRODUCT_SNAPSHOT_SCHEMA,
    RECORD_SCHEMA,
    RESPONSE_SCHEMA,
    SHOP_DATASETS,
    TEXT,
    TIME,
    Dataset,
    build_schema,
)

SCHEMAS = {
    **{dataset.source_table: dataset.schema for dataset in ALL_DATASETS},
    "landed_csv": RECORD_SCHEMA,
    "stock_responses": RESPONSE_SCHEMA,
    "product_snapshots": PRODUCT_SNAPSHOT_SCHEMA,
    "events": build_schema(
        event_id=LONG,
        ts=TIME,
        user_id=LONG,
        event_type=TEXT,
        value=DoubleType(),
        props=TEXT,
    ),
}

NAMES = [
    *(
        None,
        "",
        " ",
        "NULL",
        "\\N",
        "#first",
        "tea",
        "Tea",
        " tea ",
        "t\tea",
        "a, b",
        '"',
        '""',
        'say "hi", twice',
    ),
    *(
        "back\\slash\\",
        '\\"',
        "two\nlines",
        "cr\rlf\r\n",
        "\n\n",
        "7,x,3\r\n8",
        "é",
        "e\u0301",
        "É",
        "\uffee",
        "🍋",
    ),
    *("\ufeffmark", "\x01", "\u2028", 'long, "text"\n' * 3000),
]
IDS = [None, -(2**63), -1, 0, 1, 2, 3, 4, 5, 6, 2**40, 2**63 - 1]
RUN_DATES = [date(2021, 11, day) for day in (19, 20, 21, 23, 25)]
SNAPSHOT_DATES = [
    date(2021, 11, 17),
    date(2021, 11, 20),
    date(2021, 12, 24),
    date(2022, 1, 2),
    date(2022, 2, 20),
]
MIDNIGHTS = [
    datetime(2021, 11, 15) + timedelta(day)
    for day in (0, 1, 2, 4, 5, 6, 8, 20, 48, 90, 96, 97, 98, 99, 111)
]
# The last timestamp falls in a DST gap in the session time zone.
TIMES = [
    None,
    *MIDNIGHTS,
    *(day + timedelta(seconds=86399.9995) for day in MIDNIGHTS),
    datetime(2022, 3, 13, 2, 30),
]
VALUES_BY_TYPE = {
    "bigint": IDS,
    "int": [None, -(2**31), -2, 0, 1, 1, 2, 3, 2**31 - 1],
    "string": NAMES,
    "timestamp_ntz": TIMES,
    "double": [None, 0.0, -0.0, float("nan"), float("inf"), 0.1 + 0.2, 5e-324, 1e21],
}

EDGE_CASE_INTEGERS = [
    "+8",
    "008",
    '"8"',
    "-0",
    " 6 ",
    "7.0",
    '""',
    "x",
    "0x1",
    "٣",
    '"5\n"',
    "2147483648",
    str(2**63),
    "-",
]
EDGE_CASE_TIMESTAMPS = [
    *(
        "2021-11-19",
        "2021-11-19T00:00:00Z",
        "2021-11-19 02:00:00+02",
        "2021-11-18 14:30:00.000-09:30",
        '""',
    ),
    *(
        "notadate",
        "2021-13-01",
        "2021-02-30 10:00:00",
        "2021-11-19 25:61:00",
        "0000-00-00 00:00:00",
    ),
    "2021-11-07 04:00:00Z",
]
EDGE_CASE_JSON_ELEMENTS = [
    *(
        "null",
        "5",
        '"text"',
        '"{\\"product_id\\":1}"',
        "[1]",
        "true",
        "{}",
        '{"product_id":"2"}',
        '{"product_id":3.5}',
    ),
    *(
        '{"Product_ID":4,"date":null}',
        '{"product_id":[1],"date":false}',
        '{"product_id":1,"date":""}',
    ),
    *(
        '{"date":20211119}',
        f'{{"product_id":{2**63}}}',
        '{"product_id":2,"date":"2021-11-19T02:00:00+02:00"}',
    ),
    *('{"note":" \\"]},{\\n","origin":{"date":"x"}}', '{"":""," product_id":1}'),
]
BAD_RESPONSES = [
    *(
        (None, None),
        (None, "[]"),
        (500, "[]"),
        (199, "[]"),
        (300, "[1]"),
        (200, None),
        (200, ""),
        (204, " \t\r\n"),
    ),
    *(
        (200, "<html>"),
        (200, '[{"product_id": 1'),
        (200, "[1] x"),
        (200, "[1]]"),
        (200, "[1],[2]"),
        (200, "['a']"),
    ),
    *(
        (200, '{"message": "later"}'),
        (200, "null"),
        (200, '"[]"'),
        (200, "12"),
        (200, '[1],["end"]] x'),
    ),
]


def csv_record(values) -> str:
    """Serialize a row in the shop database's CSV export format."""

    def format_field(value) -> str:
        if value is None:
            return ""
        text = str(value)
        return (
            '"' + text.replace('"', '""') + '"'
            if text == "" or set(text) & set(',"\r\n')
            else text
        )

    return ",".join(map(format_field, values))


def write_table(path: Path, table: str, rows) -> None:
    schema = to_arrow_schema(SCHEMAS[table])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_tables(folder: Path, rows_by_table: dict[str, list]) -> str:
    """Write every table as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    for table in SCHEMAS:
        write_table(folder / f"{table}.parquet", table, rows_by_table.get(table, []))
    return str(folder)


def generate_edge_case_rows(seed: int = 7) -> dict[str, list]:
    """Generate rows per table from small value pools to cover nulls, duplicates, conflicts, ties and extremes."""
    rng = random.Random(seed)

    def generate_rows(table: str, count: int) -> list[tuple]:
        value_pools = [
            VALUES_BY_TYPE[field.dataType.simpleString()] for field in SCHEMAS[table]
        ]
        rows = [tuple(map(rng.choice, value_pools)) for _ in range(count)]
        return rows + rng.choices(rows, k=count // 4) + [(None,) * len(value_pools)] * 2

    row_counts = dict.fromkeys((dataset.source_table for dataset in ALL_DATASETS), 10)
    row_counts |= {
        "shop_orders": 300,
        "shop_products": 16,
        "shop_clients": 60,
        "out_of_stock": 120,
        "events": 80,
    }
    rows_by_table = {
        table: generate_rows(table, count) for table, count in row_counts.items()
    }
    rows_by_table["events"] += [
        (1, None, None, None, zero, None) for zero in (0.0, -0.0)
    ]
    for i in range(9):
        rows_by_table["shop_clients"] += [
            (100 + i, f"link {i}", 1),
            (101 + i, f" Link\t{i}", 1),
        ]
    rows_by_table["product_snapshots"] = [
        (*product, day)
        for day in SNAPSHOT_DATES
        for product in rng.sample(rows_by_table["shop_products"], 17)
    ]
    rows_by_table["landed_csv"] = _generate_landed_csv(rng, rows_by_table)
    rows_by_table["stock_responses"] = _generate_stock_responses(
        rng, rows_by_table["out_of_stock"]
    )
    return rows_by_table


def _generate_landed_csv(
    rng: random.Random, rows_by_table: dict[str, list]
) -> list[tuple]:
    files = []
    for dataset in SHOP_DATASETS:
        header, source = (
            ",".join(dataset.columns),
            rows_by_table[dataset.source_table][-40:],
        )
        files += [
            (dataset.name, run_date, 0, texts)
            for run_date, texts in _generate_valid_files(rng, dataset, source)
        ]
        reordered = ",".join(reversed(dataset.columns))
        duplicated = f"{header},{dataset.columns[0]}"
        for invalid_header in (
            reordered,
            duplicated,
            header + ",",
            " " + header,
            "," * (len(dataset.columns) - 1),
            "",
        ):
            records = [
                invalid_header,
                csv_record(source[0]),
                csv_record([*source[1], "extra"]),
                "",
            ]
            files.append((dataset.name, rng.choice(RUN_DATES), 0, records))
        files.append(
            (dataset.name, date(2021, 11, 26), 1, [header, csv_record(source[0])])
        )
    files += [
        (unknown_dataset, RUN_DATES[0], 0, ["id", "1"])
        for unknown_dataset in ("gift cards/../50%", "", "007")
    ]
    records = [
        (file_id, dataset, run_date, record_no, text)
        for file_id, (dataset, run_date, first_record_no, texts) in enumerate(files)
        for record_no, text in enumerate(texts, first_record_no)
    ]
    return rng.sample(records, len(records))


def _generate_valid_files(rng: random.Random, dataset: Dataset, source: list[tuple]):
    header = ",".join(dataset.columns)
    padding = "," * (len(dataset.columns) - 1)
    edge_cases = [
        "",
        "   ",
        "\t",
        "1",
        padding + ",",
        padding + ',"a, b"',
        *(n + padding for n in EDGE_CASE_INTEGERS),
    ]
    if dataset.name == "orders":
        edge_cases += [f"9,1,1,1,1,{ts}" for ts in EDGE_CASE_TIMESTAMPS] + [
            f"9,x,1,1,{n},x" for n in EDGE_CASE_INTEGERS[:2]
        ]
        edge_cases += [f"9,1,1,1,{n}," for n in EDGE_CASE_INTEGERS]
    for run_date in RUN_DATES:
        if (dataset.name, run_date.day) in (
            ("aisles", 20),
            ("orders", 21),
            ("clients", 25),
        ):
            yield run_date, [header]
        elif (dataset.name, run_date.day) not in (("stores", 21), ("store_types", 23)):
            late_orders = [
                f"{run_date.day}{day},1,1,1,1,2021-11-{day}"
                for day in range(18, 26)
                if dataset.name == "orders"
            ]
            for header_variant in (
                header,
                '"' + header.upper().replace(",", '","') + '"',
            ):
                sampled_records = map(csv_record, rng.sample(source, len(source) // 2))
                yield run_date, [
                    header_variant,
                    *sampled_records,
                    *rng.sample(edge_cases, 12),
                    *late_orders,
                ]


def _generate_stock_responses(rng: random.Random, reports: list[tuple]) -> list[tuple]:
    json_records = [
        json.dumps({"product_id": product_id, "date": ts and str(ts)})
        for product_id, ts in reports
    ]

    def generate_body() -> str:
        return (
            "\n[ "
            + ",\r\n\t".join(
                rng.sample(json_records, 25) + rng.sample(EDGE_CASE_JSON_ELEMENTS, 9)
            )
            + "] "
        )

    dates_with_data = [date(2021, 11, day) for day in (19, 21, 23, 18, 28)]
    responses = [(run_date, 200, generate_body()) for run_date in dates_with_data * 2]
    responses += [responses[0], (RUN_DATES[1], 299, "[]")]
    responses += [
        (run_date, status, body)
        for run_date in (RUN_DATES[0], RUN_DATES[4])
        for status, body in BAD_RESPONSES
    ]
    fetched_at = datetime(2021, 12, 1)
    return [
        (i, run_date, fetched_at, status, body)
        for i, (run_date, status, body) in enumerate(responses)
    ]
