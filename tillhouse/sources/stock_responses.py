"""Validate raw stock service responses and parse them into typed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.datasets import LONG, OUT_OF_STOCK, TIME, Dataset
from tillhouse.functions import json_text
from tillhouse.functions.values import from_text
from tillhouse.operators.frames import optimizer_barrier, lookup_join
from tillhouse.sources.feed import Feed
from tillhouse.storage.scratch import materialize, materialize_with_metrics

# A response's elements are distributed across tasks in consecutive chunks of this size.
ELEMENTS_PER_CHUNK = 1000


def with_response_validation(responses_df: DataFrame) -> DataFrame:
    """Add ``verdict`` and, for accepted responses, the tagged ``elements`` of the body.

    A response is ``accepted`` if it has a 2xx status and its body is exactly one well-formed
    JSON array. Otherwise, ``verdict`` is the first match among ``no_answer``, ``http_error``,
    ``empty_body``, ``broken_json`` and ``not_array``.
    """
    is_success = F.col("status").between(200, 299)
    parsed_df = responses_df.withColumn(
        "elements", F.when(is_success, json_text.parse_json_array("body"))
    )
    verdict = (
        F.when(F.col("elements").isNotNull(), "accepted")
        .when(F.col("status").isNull(), "no_answer")
        .when(~is_success, "http_error")
        .when(json_text.is_blank_json("body"), "empty_body")
        .when(json_text.is_single_json_value("body"), "not_array")
        .otherwise("broken_json")
    )
    return parsed_df.withColumn("verdict", verdict).select(
        *responses_df.columns, optimizer_barrier("verdict", "elements")
    )


def parse_responses(responses_df: DataFrame) -> DataFrame:
    """Parse responses into one row per array element, or a single row for a rejected or empty (``[]``) response.

    An object yields a data row (``_is_row``) with ``product_id``, a 64-bit JSON integer, and ``date``, a
    timestamp string. Missing and null fields become null. Invalid values also become null and set the element's
    ``reason``; non-object elements get a reason too. A rejected response has its ``verdict`` as the reason
    and a null ``element_no``. Rows with a reason include their ``raw_text``.

    One task splits each body into elements. Type conversion, which is most of the work, is spread across all tasks.
    """
    return _parse_elements(
        with_response_validation(responses_df).withColumn("elements_before", F.lit(0))
    )


def parse_pages(pages_df: DataFrame) -> DataFrame:
    """Parse responses that are split into multiple arrays ordered by ``page_no``. See ``parse_responses``.

    If any page is rejected, the whole response is rejected and yields one row per invalid page and no elements.
    A non-null ``refusal`` overrides the page's own validation result.
    """
    overrides = {
        "verdict": F.coalesce("refusal", "verdict"),
        "elements": F.expr("if(refusal IS NULL, elements, NULL)"),
    }
    validated_df = with_response_validation(pages_df).withColumns(overrides)
    validated_df = materialize(
        validated_df.withColumn("body", F.expr("if(verdict = 'accepted', NULL, body)"))
    )
    response_window = Window.partitionBy("response_id")
    page_size = F.coalesce(F.array_size("elements"), F.lit(0))
    is_accepted = F.col("verdict") == "accepted"
    offsets_df = validated_df.select(
        "response_id",
        "page_no",
        (F.sum(page_size).over(response_window.orderBy("page_no")) - page_size)
        .cast("int")
        .alias("elements_before"),
        (is_accepted == F.bool_and(is_accepted).over(response_window)).alias("counts"),
    )
    return _parse_elements(
        lookup_join(
            validated_df,
            offsets_df.filter("counts"),
            ["response_id", "page_no"],
            "inner",
        )
    )


def _parse_elements(responses_df: DataFrame) -> DataFrame:
    # Elements are small but expensive to parse, so data size is a poor basis for the partition count.
    num_partitions = responses_df.sparkSession.sparkContext.defaultParallelism
    # Avoid copying the body of an accepted response to every exploded row.
    elements_df = (
        responses_df.selectExpr(
            "*", "CASE WHEN verdict != 'accepted' THEN body END AS refused_body"
        )
        .select("*", F.posexplode_outer("elements").alias("element_no", "element"))
        .withColumn("element_no", F.col("elements_before") + F.col("element_no"))
        .repartition(
            num_partitions,
            "response_id",
            F.expr(f"element_no DIV {ELEMENTS_PER_CHUNK}"),
        )
    )
    typed_df = (
        elements_df.withColumn(
            "members", json_text.extract_named_members("element", OUT_OF_STOCK.columns)
        )
        .selectExpr("*", "members.product_id AS given_id", "members.date AS given_date")
        .withColumn("date_text", json_text.extract_string("given_date"))
        .withColumns(
            {
                "product_id": from_text("given_id", LONG),
                "date": from_text("date_text", TIME),
            }
        )
    )
    validated_df = typed_df.selectExpr(
        "*",
        "members IS NOT NULL AS _is_row",
        """CASE
            WHEN verdict != 'accepted' THEN verdict
            WHEN element_no IS NOT NULL AND members IS NULL THEN 'not_object'
            WHEN given_id IS NOT NULL AND product_id IS NULL THEN 'bad_product_id'
            WHEN given_date IS NOT NULL AND date IS NULL THEN 'bad_date'
        END AS reason""",
    )
    is_invalid_element = F.expr("reason IS NOT NULL AND element_no IS NOT NULL")
    raw_text = F.when(is_invalid_element, json_text.untag_json("element")).otherwise(
        F.col("refused_body")
    )
    result_columns = optimizer_barrier(
        "product_id", "date", "_is_row", "reason", "raw_text"
    )
    validated_df = validated_df.withColumn("raw_text", raw_text)
    return validated_df.select(
        "response_id", "ds", "status", "verdict", "element_no", result_columns
    )


def get_rejected_elements(parsed_df: DataFrame) -> DataFrame:
    """Filter the output of ``parse_responses`` to elements with a rejection reason."""
    return parsed_df.dropna(subset=["element_no", "reason"])


def refused_responses(parsed_df: DataFrame) -> DataFrame:
    """Filter the output of ``parse_responses`` to rejected responses, including their ``body``."""
    return parsed_df.filter("verdict != 'accepted'").withColumnRenamed(
        "raw_text", "body"
    )


def build_response_feed(
    responses_df: DataFrame, dataset: Dataset = OUT_OF_STOCK
) -> Feed:
    """Build a feed for the silver layer from raw responses."""
    return build_parsed_feed(parse_responses(responses_df), dataset)


def build_parsed_feed(parsed_df: DataFrame, dataset: Dataset = OUT_OF_STOCK) -> Feed:
    """Build a feed from parsed responses, materializing them so the expensive JSON parsing runs only once."""
    is_invalid = "reason IS NOT NULL AND element_no IS NOT NULL"
    parsed_df, metrics = materialize_with_metrics(
        parsed_df,
        dates="collect_set(CASE WHEN verdict = 'accepted' THEN ds END)",
        refused="count_if(verdict != 'accepted')",
        faulty=f"count_if({is_invalid})",
    )
    return Feed(
        dataset,
        frozenset(metrics["dates"]),
        entries=parsed_df.selectExpr(
            "ds", *dataset.columns, "_is_row", f"{is_invalid} AS _is_faulty"
        ),
        rejects=lambda: get_rejected_elements(parsed_df),
        refused=refused_responses(parsed_df) if metrics["refused"] else None,
        expects_rejects=metrics["faulty"] > 0,
    )
