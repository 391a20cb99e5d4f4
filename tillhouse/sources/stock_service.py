"""Fetch stock service responses for a range of run dates over HTTP, or replay them from a table."""

from __future__ import annotations

import json
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from datetime import date, datetime, timezone
from http.client import HTTPException
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

from tillhouse.datasets import RESPONSE_SCHEMA
from tillhouse.functions.calendar import inclusive_date_range
from tillhouse.storage.scratch import materialize

TIMEOUT_SECONDS = 10

Response = tuple[int | None, str | None]
Transport = Callable[[urllib.request.Request, float], Response]


class LoginError(RuntimeError):
    """Raised when the login response contains no token."""


def send_request(request: urllib.request.Request, timeout: float) -> Response:
    """Send a request and return its status and body, even for HTTP errors, or ``(None, None)`` if no response arrives."""
    try:
        try:
            response = urllib.request.urlopen(request, timeout=timeout)
        except urllib.error.HTTPError as error:
            response = error
        with response:
            return response.status, response.read().decode(
                response.headers.get_content_charset("utf-8"), "replace"
            )
    except (OSError, HTTPException):
        return None, None


class StockServiceReader(DataSourceReader):
    """Reader with one partition per date. Each task logs in, so delayed or retried tasks never use an expired token."""

    def __init__(self, options: Mapping[str, str], transport: Transport):
        self._options = options
        self._transport = transport

    def partitions(self) -> list[InputPartition]:
        start_date, end_date = (
            date.fromisoformat(self._options[name]) for name in ("first", "last")
        )
        return [
            InputPartition(run_date)
            for run_date in inclusive_date_range(start_date, end_date)
        ]

    def read(self, partition: InputPartition | None) -> Iterator[tuple]:
        if partition is None:
            return
        run_date = partition.value
        status, body = self._ask_for(run_date)
        yield int(run_date.strftime("%Y%m%d")), run_date, datetime.now(
            timezone.utc
        ).replace(tzinfo=None), status, body

    def _ask_for(self, run_date: date) -> Response:
        options = self._options
        credentials = {"username": options["username"], "password": options["password"]}
        status, body = self._call("POST", options["loginUrl"], credentials)
        if status is None or status == 429 or status >= 500:
            # An outage fails only this date, which can be backfilled later. Invalid credentials fail the job.
            return status, body
        try:
            token = json.loads(body)[options.get("tokenField", "access_token")]
        except (ValueError, KeyError, TypeError):
            raise LoginError(
                f"the login was answered with status {status} and no token"
            ) from None
        authorization = f"{options.get('tokenScheme', 'Bearer')} {token}"
        return self._call(
            "GET", options["url"], {"date": run_date.isoformat()}, authorization
        )

    def _call(
        self, method: str, url: str, payload: dict, authorization: str | None = None
    ) -> Response:
        headers = {"Content-Type": self._options.get("contentType", "application/json")}
        request = urllib.request.Request(
            url, json.dumps(payload).encode(), headers, method=method
        )
        if authorization:
            request.add_unredirected_header("Authorization", authorization)
        return self._transport(
            request, float(self._options.get("timeout", TIMEOUT_SECONDS))
        )


class StockServiceSource(DataSource):
    """The ``stock_service`` data source: one raw response per date from option ``first`` to ``last``, inclusive.

    Required options: ``url``, ``loginUrl``, ``username`` and ``password``.
    Optional: ``tokenField``, ``tokenScheme``, ``contentType`` and ``timeout`` (seconds per request).
    """

    transport = staticmethod(send_request)

    @classmethod
    def name(cls) -> str:
        return "stock_service"

    def schema(self) -> StructType:
        return RESPONSE_SCHEMA

    def reader(self, schema: StructType) -> StockServiceReader:
        return StockServiceReader(self.options, self.transport)


class StockService(Protocol):
    def responses(self, start_date: date, end_date: date) -> DataFrame:
        """Return the responses for an inclusive range of run dates. Re-evaluating the result gives the same rows."""


class LiveService:
    """Stock service client that fetches responses over HTTP."""

    def __init__(
        self,
        spark: SparkSession,
        options: Mapping[str, str],
        source: type[DataSource] = StockServiceSource,
    ):
        spark.dataSource.register(source)
        self._spark = spark
        self._format = source.name()
        self._options = options

    def responses(self, start_date: date, end_date: date) -> DataFrame:
        reader = self._spark.read.format(self._format).options(**self._options)
        return materialize(
            reader.load(first=start_date.isoformat(), last=end_date.isoformat())
        )


class RecordedService:
    """Stock service client that replays previously fetched responses."""

    def __init__(self, responses_df: DataFrame):
        self._responses = responses_df

    def responses(self, start_date: date, end_date: date) -> DataFrame:
        return self._responses.filter(F.col("ds").between(start_date, end_date))
