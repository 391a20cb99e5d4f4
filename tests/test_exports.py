"""Tests for writing and reading the lake's CSV exports. All data, valid or malformed, is synthetic."""

import random
from datetime import date, datetime

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from tests.made_up_shop import NAMES, csv_record
from tests.support import FRIDAY, SATURDAY, to_multiset, list_data_files, create_df
from tillhouse.datasets import (
    AISLES,
    CLIENTS,
    LONG,
    ORDERS,
    TEXT,
    TIME,
    Dataset,
    build_schema,
)
from tillhouse.plans.silver import LoadCounts, MissingInputError, conform
from tillhouse.sources.exports import (
    cast_to_string,
    read_export_feed,
    read_export,
    write_export,
)
from tillhouse.storage.folders import Folder
from tillhouse.storage.lake import Lake

ALPHABET = [
    *'ab ,""\\#\t\n\r',
    "\r\n",
    "\\N",
    "NULL",
    "é",
    "🍋",
    "\x01",
    "\ufeff",
    "\u2028",
]

NOTES = Dataset(
    "notes", build_schema(id=LONG, note=TEXT, written=TIME), "notes", "notes"
)
TEXT_STRATEGY = st.text(st.characters(codec="utf-8", min_codepoint=1))
NOTE_STRATEGY = st.tuples(
    st.none() | st.integers(-(2**63), 2**63 - 1),
    st.none() | TEXT_STRATEGY,
    st.none() | st.datetimes(),
)


def generate_edge_case_clients() -> list[tuple]:
    rng = random.Random(3)
    names = NAMES + [
        "".join(rng.choices(ALPHABET, k=rng.randint(0, 6))) for _ in range(3000)
    ]
    return [
        (rng.choice([None, -(2**63), 7]), name, rng.choice([None, 2**63 - 1]))
        for name in names
    ]


def test_export_matches_database_csv_format_byte_for_byte(spark, lake):
    clients = generate_edge_case_clients()
    assert write_export(
        lake, "clients", create_df(spark, clients, CLIENTS.schema).coalesce(1), FRIDAY
    ) == len(clients)
    (file,) = list_data_files(lake.exports("clients").folder)
    assert file.read_bytes().decode() == "".join(
        csv_record(row) + "\n" for row in [CLIENTS.columns, *clients]
    )


def test_edge_case_text_round_trips_in_first_and_last_columns(spark, lake):
    rows = [
        (name, client_id, name) for client_id, name, _ in generate_edge_case_clients()
    ]
    write_export(
        lake,
        "notes",
        create_df(spark, rows, "first string, id long, last string"),
        FRIDAY,
    )
    assert to_multiset(read_export(lake, "notes", FRIDAY)) == to_multiset(rows)


def test_unicode_characters_round_trip(spark, lake):
    characters = "".join(
        chr(code) for code in range(1, 0x110000) if not 0xD800 <= code <= 0xDFFF
    )
    rows = [
        (text, text) for text in (characters, *characters[:0x300], "\ufffe", "\uffff")
    ]
    write_export(
        lake, "notes", create_df(spark, rows, "first string, last string"), FRIDAY
    )
    assert to_multiset(read_export(lake, "notes", FRIDAY)) == to_multiset(rows)


@pytest.mark.parametrize(
    ("column", "values"), [("tag string", NAMES), ("tag long", [1, None])]
)
def test_single_column_export_preserves_nulls_and_blanks(spark, lake, column, values):
    rows = [(value,) for value in (None, *values, None)]
    write_export(lake, "tags", create_df(spark, rows, column).coalesce(1), FRIDAY)
    assert to_multiset(read_export(lake, "tags", FRIDAY)) == to_multiset(rows)


def test_data_types_and_special_column_names_round_trip(spark, lake):
    exprs = {
        "a.dotted name": "true",
        "with, comma": "-128Y",
        "ratio": "0.1D + 0.2D",
        "small": "float('-inf')",
        "price": "-12345678901234567890.000000000000000001BD",
        "day": "DATE'1582-10-10'",
        "local_time": "TIMESTAMP_NTZ'2022-03-13 02:30:00.000001'",
        "instant": "TIMESTAMP_LTZ'2021-11-07 04:00:00.25Z'",
        "bytes": "X'00FF2C0A'",
        "list": """array('a,"b"', NULL, '')""",
        "pairs": "map('k', 1.5D)",
        "nested": "named_struct('at', TIMESTAMP_NTZ'2021-11-19 01:02:03.456789')",
    }
    df = spark.range(0, 2, 1, 1).selectExpr(
        *(f"if(id = 0, {sql}, NULL) AS `{name}`" for name, sql in exprs.items())
    )
    assert cast_to_string(df).dtypes == [(name, "string") for name in exprs]
    write_export(lake, "everything", df, FRIDAY)
    exported_df = read_export(lake, "everything", FRIDAY)
    assert exported_df.dtypes == df.dtypes
    assert exported_df.collect() == df.collect()


@settings(max_examples=6, deadline=None, derandomize=True, phases=[Phase.generate])
@given(notes=st.lists(NOTE_STRATEGY, min_size=40))
def test_silver_load_deduplicates_arbitrary_rows(spark, tmp_path_factory, notes):
    lake = Lake(Folder(spark, tmp_path_factory.mktemp("lake")))
    write_export(
        lake, NOTES.name, create_df(spark, notes + notes[::-1], NOTES.schema), FRIDAY
    )
    conform(lake, read_export_feed(lake, NOTES, FRIDAY))
    silver_rows = lake.silver(NOTES).read_date(FRIDAY).toArrow().to_pylist()
    assert to_multiset(row.values() for row in silver_rows) == to_multiset(set(notes))


def test_rerun_overwrites_only_its_partition_even_when_empty(spark, lake):
    aisles_df = create_df(spark, [(1, "tea"), (2, "jam")], AISLES.schema)
    for run_date in (FRIDAY, SATURDAY):
        write_export(lake, "aisles", aisles_df, run_date)
    assert write_export(lake, "aisles", aisles_df.limit(0), FRIDAY) == 0
    assert [
        file.read_text()
        for file in list_data_files(lake.exports("aisles").folder_of(FRIDAY))
    ] == ["aisle_id,aisle\n"]
    assert to_multiset(read_export(lake, "aisles", SATURDAY)) == to_multiset(aisles_df)


def test_uncommitted_export_is_ignored(spark, lake):
    lake.exports("aisles", AISLES.schema).replace_date(
        FRIDAY, create_df(spark, [(1, "tea")], AISLES.schema)
    )
    assert not read_export_feed(lake, AISLES, FRIDAY).dates
    with pytest.raises(FileNotFoundError):
        read_export(lake, "aisles", FRIDAY)


def test_missing_export_rows_prevent_silver_commit(spark, lake):
    write_export(
        lake,
        "aisles",
        create_df(spark, [(1, "tea"), (2, "jam")], AISLES.schema),
        FRIDAY,
    )
    min(list_data_files(lake.exports("aisles").folder)).write_text("aisle_id,aisle\n")
    with pytest.raises(MissingInputError, match="2 rows of aisles were exported"):
        conform(lake, read_export_feed(lake, AISLES, FRIDAY))
    assert not lake.silver(AISLES).is_sealed(FRIDAY)


def test_narrower_source_types_are_upcast_to_declared_schema(spark, lake):
    source_schema = "ORDER_ID int, product_id short, client_id int, store_id byte, quantity int, order_date date"
    write_export(
        lake,
        "orders",
        create_df(spark, [(1, 2, None, 4, 5, date(2021, 11, 15))], source_schema),
        FRIDAY,
    )
    conform(lake, read_export_feed(lake, ORDERS, FRIDAY))
    assert to_multiset(lake.silver(ORDERS).read_date(FRIDAY)) == to_multiset(
        [(1, 2, None, 4, 5, datetime(2021, 11, 15))]
    )


def test_source_column_changed_to_string_is_validated_per_value(spark, lake):
    write_export(
        lake,
        "aisles",
        create_df(
            spark, [("1", "tea"), ("x", "j\nam")], "aisle_id string, aisle string"
        ),
        FRIDAY,
    )
    assert conform(lake, read_export_feed(lake, AISLES, FRIDAY)) == LoadCounts(
        2, 1, 2, 1
    )
    assert to_multiset(lake.silver(AISLES).read_date(FRIDAY)) == to_multiset(
        [(1, "tea"), (None, "j\nam")]
    )
    assert to_multiset(
        lake.rejects(AISLES).read().select("bad_column", "raw_text")
    ) == to_multiset([("aisle_id", 'x,"j\nam"')])


def test_export_with_reordered_columns_is_not_loaded(spark, lake):
    write_export(
        lake,
        "aisles",
        create_df(spark, [("tea", 1)], "aisle string, aisle_id long"),
        FRIDAY,
    )
    assert not read_export_feed(lake, AISLES, FRIDAY).dates
