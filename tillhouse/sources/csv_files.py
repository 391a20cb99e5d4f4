"""Readers for unvalidated CSV files, which may be very large, have invalid headers or contain malformed records."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import date
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.datasets import RECORD_SCHEMA, Dataset
from tillhouse.operators.frames import lookup_join, no_rows
from tillhouse.sources.csv_records import LandedRecords
from tillhouse.sources.feed import Feed
from tillhouse.storage.folders import Folder
from tillhouse.storage.scratch import materialize, materialize_with_metrics

# Metadata column holding the path of each line's source file.
FILE_PATH = "_metadata.file_path"

_BYTE_RANGE_KEYS = ["file_id", "range_start"]


def read_csv_feed(source: Folder, dataset: Dataset, run_date: date) -> Feed:
    """Read a file or folder as one run date's input to silver. Without a valid file, the feed has no usable date."""
    return LandedRecords(read_records(source, dataset.name, run_date), [dataset]).feed(
        dataset
    )


def read_records(source: Folder, dataset: str, run_date: date) -> DataFrame:
    """Read a file or folder with ``split_into_records``. A missing or partially written source yields no records."""
    return split_into_records(
        source.spark,
        [source.path] if source.is_readable() else [],
        F.lit(dataset),
        F.lit(run_date),
    )


def split_into_records(
    spark: SparkSession, paths: Sequence[str], dataset: Column, run_date: Column
) -> DataFrame:
    """Split CSV files into one row per record, reading even a single large file in parallel.

    Spark's built-in reader assigns each multiline CSV file to a single task, because a line break
    ends a record only outside quotes, and a task that starts mid-file doesn't know the quote state.
    Here each byte range counts its records for both possible states, and a running sum over the
    file's ranges determines the actual state and the number of preceding records. The files are read
    once, and only those sums and the multiline records are shuffled.

    ``dataset`` and ``run_date`` may be derived from ``FILE_PATH``; ``file_id`` is the ``xxhash64`` of that path.
    The line ending (LF or CRLF) is inferred from each file's first line. A file that ends inside quotes fails the job.
    """
    if not paths:
        return no_rows(spark, RECORD_SCHEMA)
    lines = spark.read.text(list(paths), lineSep="\n", recursiveFileLookup=True).select(
        F.xxhash64(FILE_PATH).alias("file_id"),
        dataset.alias("dataset"),
        run_date.alias("ds"),
        F.col("_metadata.file_block_start").alias("range_start"),
        F.col("value").alias("line"),
        F.expr(
            """(octet_length(value) - octet_length(replace(value, '"', ''))) % 2 AS flips"""
        ),
    )
    lines = materialize(_number_lines(lines))
    ranges, metrics = materialize_with_metrics(
        _compute_range_start_states(lines),
        carried_lines="coalesce(max(carried_lines), 0)",
    )
    indexed_lines = lookup_join(lines, ranges, _BYTE_RANGE_KEYS, "inner").selectExpr(
        "*",
        "records_before + if(starts_quoted, line_no - even_starts, even_starts) - 1 AS record_no",
        "flips_before % 2 = int(starts_quoted) AND flips = 0 AS is_whole",
    )
    sorted_lines = F.sort_array(
        F.collect_list(F.struct("range_start", "line_no", "line"))
    )
    # Unlike ``is_whole``, this predicate is pushed down to the scan, which then skips ranges without multiline records.
    candidates = indexed_lines.filter(
        f"flips > 0 OR flips_before > 0 OR line_no <= {metrics['carried_lines']}"
    )
    multiline_groups = candidates.filter("NOT is_whole").groupBy(
        "file_id", "dataset", "ds", "record_no", "has_crlf"
    )
    multiline_records = multiline_groups.agg(
        F.array_join(sorted_lines["line"], "\n").alias("line")
    )
    records = (
        indexed_lines.filter("is_whole")
        .select(*multiline_records.columns)
        .union(multiline_records)
    )
    strip_cr_sql = (
        r"if(has_crlf AND endswith(line, '\r'), left(line, length(line) - 1), line)"
    )
    return records.withColumn("raw_text", F.expr(strip_cr_sql)).select(
        RECORD_SCHEMA.fieldNames()
    )


def _number_lines(lines: DataFrame) -> DataFrame:
    """Number the lines in each byte range, and add running counts of quote state changes and candidate record starts.

    One task reads each range sequentially, so the running sums avoid the shuffle and sort of a window function.
    The line flagged ``is_last`` holds the totals for its range.
    """

    @F.arrow_udf("line_no long, flips_before long, even_starts long, is_last boolean")
    def compute_running_sums(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        current_range = None
        for batch, next_batch in pairwise(chain(batches, [None])):
            file_ids, offsets, flips = (column.to_numpy() for column in batch)
            sums = np.zeros((3, len(flips)), np.int64)
            range_continues = next_batch and (
                next_batch[0][0].as_py(),
                next_batch[1][0].as_py(),
            ) == (file_ids[-1], offsets[-1])
            is_last = np.append(
                (file_ids[1:] != file_ids[:-1]) | (offsets[1:] != offsets[:-1]),
                not range_continues,
            )
            boundaries = np.flatnonzero(is_last[:-1]) + 1
            for start, end in zip([0, *boundaries], [*boundaries, len(flips)]):
                if current_range != (file_ids[start], offsets[start]):
                    current_range = (file_ids[start], offsets[start])
                    lines_seen = 0
                    flips_seen = 0
                    starts_seen = 0
                cumulative_flips = flips_seen + np.cumsum(flips[start:end])
                sums[0, start:end] = lines_seen + np.arange(1, end - start + 1)
                sums[1, start:end] = cumulative_flips - flips[start:end]
                sums[2, start:end] = starts_seen + np.cumsum(
                    sums[1, start:end] % 2 == 0
                )
                lines_seen = sums[0, end - 1]
                flips_seen = cumulative_flips[-1]
                starts_seen = sums[2, end - 1]
            yield pa.StructArray.from_arrays(
                [*sums, is_last], ["line_no", "flips_before", "even_starts", "is_last"]
            )

    return lines.withColumn(
        "sums", compute_running_sums(*_BYTE_RANGE_KEYS, "flips")
    ).select(*lines.columns, "sums.*")


def _compute_range_start_states(lines: DataFrame) -> DataFrame:
    """Compute whether each byte range starts inside quotes and how many records start before it.

    ``carried_lines`` is an upper bound on the leading lines that continue a quoted field from an earlier range.
    """
    file_window = Window.partitionBy("file_id")
    preceding_window = file_window.orderBy("range_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    unclosed_quote_error = F.raise_error(
        F.format_string("the CSV file with file_id %d ends inside quotes", "file_id")
    )
    return (
        lines.filter("is_last OR range_start = 0 AND line_no = 1")
        .groupBy(*_BYTE_RANGE_KEYS)
        .agg(
            F.expr("max(flips_before + flips) AS flips"),
            F.max("line_no").alias("lines"),
            F.max("even_starts").alias("even_starts"),
            F.expr(
                r"bool_or(range_start = 0 AND line_no = 1 AND endswith(line, '\r')) AS has_crlf"
            ),
        )
        .withColumn(
            "starts_quoted",
            F.coalesce(F.sum("flips").over(preceding_window), F.lit(0)) % 2 == 1,
        )
        .withColumn(
            "records", F.expr("if(starts_quoted, lines - even_starts, even_starts)")
        )
        .withColumn(
            "records_before",
            F.coalesce(F.sum("records").over(preceding_window), F.lit(0)),
        )
        .withColumn("has_crlf", F.bool_or("has_crlf").over(file_window))
        .withColumn("is_closed", F.sum("flips").over(file_window) % 2 == 0)
        .filter(F.when(F.col("is_closed"), True).otherwise(unclosed_quote_error))
        .withColumn("carried_lines", F.expr("if(starts_quoted, even_starts, 0)"))
        .select(
            *_BYTE_RANGE_KEYS,
            "starts_quoted",
            "records_before",
            "has_crlf",
            "carried_lines",
        )
    )
