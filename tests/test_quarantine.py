"""Test revalidating a date after its input is corrected. The invalid input is synthetic."""

from tests.support import FRIDAY, SATURDAY, to_multiset, create_df
from tillhouse.datasets import AISLES, OUT_OF_STOCK, RECORD_SCHEMA
from tillhouse.plans.bronze import validate_responses, quarantine_responses
from tillhouse.plans.silver import conform
from tillhouse.quality.landings import (
    quarantine_elements,
    quarantine_records,
    read_quarantined_records,
)
from tillhouse.sources.csv_records import LandedRecords
from tillhouse.sources.stock_responses import build_response_feed


def test_corrected_export_clears_rejects_for_its_date_only(spark, lake):
    for days, record in [([FRIDAY, SATURDAY], "x,tea"), ([FRIDAY], "1,tea")]:
        records = [
            (day.day, "aisles", day, *line)
            for day in days
            for line in enumerate(["aisle_id,aisle", record])
        ]
        quarantine_records(
            lake, LandedRecords(create_df(spark, records, RECORD_SCHEMA), [AISLES])
        )
    assert to_multiset(
        read_quarantined_records(lake).select("ds", "raw_text")
    ) == to_multiset([(SATURDAY, "x,tea")])


def test_corrected_responses_clear_rejects_for_their_date_only(spark, lake):
    for days, bodies in [([FRIDAY, SATURDAY], ["[5]", "<html>"]), ([FRIDAY], ["[]"])]:
        rows = [
            (day.day * 10 + page, day, 200, body)
            for day in days
            for page, body in enumerate(bodies)
        ]
        responses_df = create_df(
            spark, rows, "response_id long, ds date, status int, body string"
        )
        quarantine_responses(lake, validate_responses(responses_df))
        quarantine_elements(lake, responses_df)
    assert to_multiset(
        lake.refused_responses().read().select("ds", "body")
    ) == to_multiset([(SATURDAY, "<html>")])
    assert to_multiset(
        lake.rejects(OUT_OF_STOCK).read().select("ds", "raw_text")
    ) == to_multiset([(SATURDAY, "5")])


def test_quarantine_elements_preserves_responses_rejected_by_silver(spark, lake):
    rows = [(1, FRIDAY, 200, "[5]"), (2, FRIDAY, 503, "busy")]
    responses_df = create_df(
        spark, rows, "response_id long, ds date, status int, body string"
    )
    for _ in range(2):
        conform(lake, build_response_feed(responses_df))
    quarantine_elements(lake, responses_df)
    assert to_multiset(lake.refused_responses().read()) == to_multiset(
        [(2, 503, "http_error", "busy", FRIDAY)]
    )
