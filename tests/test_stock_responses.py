"""Test stock response parsing against Python's JSON parser. The malformed bodies are synthetic."""

import json
import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.made_up_shop import BAD_RESPONSES, EDGE_CASE_JSON_ELEMENTS
from tests.support import (
    FRIDAY,
    SATURDAY,
    SUNDAY,
    to_multiset,
    create_df,
    session_settings,
)
from tillhouse.plans.bronze import land_responses
from tillhouse.sources.stock_responses import parse_responses, with_response_validation

RESPONSES_DDL = "response_id long, ds date, status int, body string"
ESCAPES = [
    r'"\\"',
    r'"\\\""',
    r'"\u0022 x\u005c"',
    r'"\\u0022"',
    r'{"\u0070roduct_id":5}',
    r'{"date":["\" ","\\"]}',
]


@pytest.fixture(scope="module")
def bodies() -> list[str]:
    """Return JSON arrays of edge-case elements, most with one character deleted, replaced or inserted."""
    rng = random.Random(11)

    def corrupt(text: str) -> str:
        position = rng.randrange(len(text) + 1)
        return (
            text[:position]
            + rng.choice(["", "", *'"\\[]{},: \n0x'])
            + text[position + rng.randint(0, 1) :]
        )

    arrays = (
        "["
        + ", ".join(rng.sample(EDGE_CASE_JSON_ELEMENTS + ESCAPES, rng.randint(0, 3)))
        + "]"
        for _ in range(1500)
    )
    return [
        *map(corrupt, arrays),
        *(body for status, body in BAD_RESPONSES if body and body.strip()),
    ]


def get_expected_outcome(body: str) -> str:
    try:
        return "accepted" if isinstance(json.loads(body), list) else "not_array"
    except ValueError:
        return "broken_json"


def create_responses_df(spark, bodies):
    return create_df(
        spark,
        [(response_id, FRIDAY, 200, body) for response_id, body in enumerate(bodies)],
        RESPONSES_DDL,
    )


def test_response_validation_matches_strict_json_parser(spark, bodies):
    validated_df = with_response_validation(create_responses_df(spark, bodies)).select(
        "body", "verdict"
    )
    assert dict(validated_df.collect()) == {
        body: get_expected_outcome(body) for body in bodies
    }


def test_parsing_preserves_json_types_and_rejected_values(spark, bodies):
    accepted_bodies = [
        body for body in bodies if get_expected_outcome(body) == "accepted"
    ]
    rows = (
        parse_responses(create_responses_df(spark, accepted_bodies))
        .filter("element_no IS NOT NULL")
        .collect()
    )
    assert len(rows) == sum(len(json.loads(body)) for body in accepted_bodies)
    for row in rows:
        element = json.loads(accepted_bodies[row.response_id])[row.element_no]
        assert row["_is_row"] == isinstance(element, dict)
        raw_id = element.get("product_id") if row["_is_row"] else None
        assert row.product_id == (
            raw_id if type(raw_id) is int and -(2**63) <= raw_id < 2**63 else None
        )
        assert (row.reason == "bad_product_id") == (
            raw_id is not None and row.product_id is None
        )
        if row.reason:
            assert json.loads(row.raw_text) == element


def test_accepts_response_with_duplicate_json_key(spark):
    body = '[{"product_id": 1, "product_id": 1, "date": "2021-11-19"}]'
    parsed_df = parse_responses(create_responses_df(spark, [body])).select(
        "product_id", "date", "reason"
    )
    assert to_multiset(parsed_df) == to_multiset([(1, datetime(2021, 11, 19), None)])


def test_large_response_elements_are_parsed_across_partitions(spark):
    body = json.dumps(
        [
            {"product_id": product_id, "date": "2021-11-19"}
            for product_id in range(60_000)
        ]
    )
    parsed_df = parse_responses(create_responses_df(spark, [body]))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        partition_counts = (
            parsed_df.groupBy(F.spark_partition_id()).agg(F.count("date")).collect()
        )
    assert sum(count for _, count in partition_counts) == 60_000
    assert max(count for _, count in partition_counts) < 20_000


def test_landing_overwrites_only_dates_with_accepted_responses(spark, lake):
    initial_rows = [
        (1, FRIDAY, 200, "[1]"),
        (2, SATURDAY, 200, "[2]"),
        (3, SUNDAY, 503, "busy"),
    ]
    assert land_responses(lake, create_df(spark, initial_rows, RESPONSES_DDL)) == {
        FRIDAY,
        SATURDAY,
    }
    rerun_rows = [
        (4, FRIDAY, 200, "[\r\n 4 ]"),
        (5, SATURDAY, None, None),
        (6, SUNDAY, 200, "[]"),
    ]
    assert land_responses(lake, create_df(spark, rerun_rows, RESPONSES_DDL)) == {
        FRIDAY,
        SUNDAY,
    }

    documents_df = lake.documents().read().select("ds", "body")
    assert to_multiset(documents_df) == to_multiset(
        [(FRIDAY, "[\r\n 4 ]"), (SATURDAY, "[2]"), (SUNDAY, "[]")]
    )
    assert to_multiset(lake.refused_responses().read()) == to_multiset(
        [(5, None, "no_answer", None, SATURDAY)]
    )
