"""Test the stock service client. The service, credentials and token are fake; no connection is opened."""

import io
import json
import urllib.error
import urllib.request
from datetime import datetime
from email.message import Message
from functools import partial

import pytest
from pyspark.sql.datasource import InputPartition

from tests.support import FRIDAY, SATURDAY, SUNDAY, to_multiset
from tillhouse.environment import Environment
from tillhouse.plans.bronze import land_responses
from tillhouse.plans.daily import run_day
from tillhouse.settings import Settings
from tillhouse.sources.stock_service import (
    LiveService,
    LoginError,
    StockServiceReader,
    StockServiceSource,
    send_request,
)

OPTIONS = {
    "loginUrl": "https://stock.example.com/auth",
    "url": "https://stock.example.com/out_of_stock",
    "username": "reader",
    "password": "made-up",
    "tokenScheme": "JWT",
}


def pretend_service(request: urllib.request.Request, timeout: float):
    payload = json.loads(request.data)
    if request.full_url == OPTIONS["loginUrl"]:
        return (
            (200, '{"access_token": "ticket"}')
            if payload["password"] == "made-up"
            else (401, '{"error": "no"}')
        )
    if request.get_header("Authorization") != "JWT ticket":
        return 401, "{}"
    if payload["date"] == SATURDAY.isoformat():
        return None, None
    return 200, json.dumps([{"product_id": 7, **payload}])


class FakeStockSource(StockServiceSource):
    transport = staticmethod(pretend_service)


def fetch_response(transport, **options) -> tuple:
    ((*_, status, body),) = StockServiceReader(OPTIONS | options, transport).read(
        InputPartition(FRIDAY)
    )
    return status, body


def test_authenticates_then_requests_date_with_ten_second_timeouts():
    calls = []

    def record_request(request, timeout):
        calls.append(
            (request.method, request.full_url, json.loads(request.data), timeout)
        )
        return pretend_service(request, timeout)

    assert fetch_response(record_request) == (
        200,
        '[{"product_id": 7, "date": "2021-11-19"}]',
    )
    assert calls == [
        (
            "POST",
            OPTIONS["loginUrl"],
            {"username": "reader", "password": "made-up"},
            10,
        ),
        ("GET", OPTIONS["url"], {"date": "2021-11-19"}, 10),
    ]


def test_invalid_credentials_fail_the_job_but_outage_fails_only_the_date():
    with pytest.raises(LoginError, match="401"):
        fetch_response(pretend_service, password="wrong")
    assert fetch_response(lambda request, timeout: (503, "busy")) == (503, "busy")


@pytest.mark.parametrize(
    ("error", "answer"),
    [
        (
            urllib.error.HTTPError(
                OPTIONS["url"], 404, "Not Found", Message(), io.BytesIO(b"none")
            ),
            (404, "none"),
        ),
        (urllib.error.URLError("no route"), (None, None)),
        (TimeoutError(), (None, None)),
    ],
)
def test_http_failures_are_returned_as_responses(monkeypatch, error, answer):
    def raise_error(request, timeout):
        raise error

    monkeypatch.setattr(urllib.request, "urlopen", raise_error)
    assert send_request(urllib.request.Request(OPTIONS["url"]), 10) == answer


def test_date_range_read_isolates_failures_per_date(spark, lake):
    responses_df = LiveService(spark, OPTIONS, FakeStockSource).responses(
        FRIDAY, SUNDAY
    )
    assert to_multiset(responses_df.select("ds", "status")) == to_multiset(
        [(FRIDAY, 200), (SATURDAY, None), (SUNDAY, 200)]
    )
    assert land_responses(lake, responses_df) == {FRIDAY, SUNDAY}


def test_daily_run_calls_configured_service(spark, lake, monkeypatch):
    monkeypatch.setattr(
        "tillhouse.environment.LiveService",
        partial(LiveService, source=FakeStockSource),
    )
    environment = Environment(
        spark, Settings(lake_root=lake.root.path, tables=(), service_http=OPTIONS)
    )
    run_day(environment, FRIDAY)
    assert to_multiset(environment.warehouse.read("outOfStock")) == to_multiset(
        [(7, datetime(2021, 11, 19))]
    )
