"""Tests for strict integer and timestamp parsing. All malformed input is synthetic."""

from datetime import datetime

import pytest

from tests.support import (
    FRIDAY,
    to_multiset,
    create_df,
    make_landed_feed,
    session_settings,
)
from tillhouse.datasets import INT, LONG, ORDERS, TIME
from tillhouse.functions.values import from_text

VALID_INTEGERS = {
    "5": 5,
    "+8": 8,
    "008": 8,
    "-0": 0,
    "0" * 30 + "1": 1,
    str(2**31 - 1): 2**31 - 1,
}
INVALID_INTEGERS = [
    None,
    "",
    " 6",
    "6 ",
    "6\n",
    "7.0",
    "1e3",
    "0x1",
    "٣",
    "-",
    "+-1",
    str(2**63),
]
VALID_TIMESTAMPS = {
    "2021-11-19": datetime(2021, 11, 19),
    "2021-11-19T10:11:12": datetime(2021, 11, 19, 10, 11, 12),
    "2021-11-19 10:11:12.5Z": datetime(2021, 11, 19, 10, 11, 12, 500000),
    "2021-11-19 10:11:12.123456+02": datetime(2021, 11, 19, 8, 11, 12, 123456),
    "2021-11-19 23:00:00-09:30": datetime(2021, 11, 20, 8, 30),
    "2022-03-13 02:30:00": datetime(2022, 3, 13, 2, 30),
    "2024-02-29 00:00:00": datetime(2024, 2, 29),
    "2021-12-31 23:59:59": datetime(2021, 12, 31, 23, 59, 59),
}
INVALID_TIMESTAMPS = [
    *(
        "notadate",
        "now",
        "epoch",
        "2021",
        "2021-13-01",
        "2021-02-29",
        "2021-04-31 10:00:00",
        "0000-01-01",
    ),
    *(
        "2021-11-19 24:00:00",
        "2021-11-19 10:60:00",
        "2021-11-19 10:00:00+99",
        " 2021-11-19",
        "2021-11-19 soon",
    ),
]


def parse_texts(spark, texts, data_type) -> dict:
    df = create_df(spark, ([text] for text in texts), "text string")
    return dict(df.select("text", from_text("text", data_type)).collect())


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def any_ansi_mode(spark, request):
    with session_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def test_integer_parsing_accepts_only_optional_sign_and_digits(spark, any_ansi_mode):
    expected = VALID_INTEGERS | dict.fromkeys(INVALID_INTEGERS)
    assert parse_texts(spark, expected, LONG) == expected


def test_integer_overflow_returns_null(spark, any_ansi_mode):
    assert parse_texts(spark, [str(2**31)], LONG) == {str(2**31): 2**31}
    assert parse_texts(spark, [str(2**31)], INT) == {str(2**31): None}


def test_timestamp_parsing_converts_to_utc_and_returns_null_if_invalid(
    spark, any_ansi_mode
):
    expected = VALID_TIMESTAMPS | dict.fromkeys(INVALID_TIMESTAMPS)
    assert parse_texts(spark, expected, TIME) == expected


def test_reject_prefilter_flags_every_invalid_date(spark):
    timestamps = [
        f"2021-{month:02}-{day:02} 12:00:00" for month in range(14) for day in range(33)
    ]
    feed = make_landed_feed(
        spark,
        ORDERS,
        {
            FRIDAY: [
                f"{n},1,1,1,1,{text}"
                for n, text in enumerate(timestamps + INVALID_TIMESTAMPS, 1)
            ]
        },
    )
    flagged_ids = to_multiset(feed.entries.filter("_is_faulty").select("order_id"))
    assert len(flagged_ids) == len(timestamps) - 365 + len(INVALID_TIMESTAMPS)
    assert to_multiset(feed.rejects().select("record_no")) == flagged_ids
