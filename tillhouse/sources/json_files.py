"""Parallel reader for files that each contain one JSON array, which may be very large and have no line breaks."""

from __future__ import annotations

import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions import json_text
from tillhouse.operators.frames import lookup_join
from tillhouse.sources.csv_files import FILE_PATH
from tillhouse.storage.scratch import materialize

# Files are read as comma-delimited pieces, since commas separate array elements regardless of formatting.
PIECES_PER_BLOCK = 10_000

# Maximum nesting depth accepted by Spark's JSON parser.
_MAX_DEPTH = 1000
# File extensions that Spark decompresses automatically.
_COMPRESSED_FILE_PATTERN = r"\.(gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)$"
_BLOCK_KEYS = ["file_id", "range_start", "block_no"]
# Restores the commas that the reader stripped from around a block's text.
_FULL_TEXT_SQL = "if(place > 0, ',', '') || text || if(ends_with_comma, ',', '')"


def split_into_pages(
    spark: SparkSession, paths: Sequence[str], run_date: Column
) -> DataFrame:
    """Split JSON arrays into smaller arrays (pages), reading even a single large file in parallel.

    Spark's JSON reader assigns a whole document to one task. Here, each block's quotes and brackets are summarized to
    derive the parser state at the start of the next block, so blocks can be validated independently. Text is merged
    across blocks only for well-formed arrays, from one block's first top-level comma to the next such comma.

    Each page has ``file_id`` (the ``xxhash64`` of ``FILE_PATH``), ``ds``, a zero-based ``page_no``, ``refusal`` and
    ``body``. Pages of a valid array are standalone arrays that preserve element order and have a null ``refusal``.
    Any other file yields its raw blocks, rejected as ``empty_body``, ``broken_json`` or ``not_array``.
    An empty file yields no pages.
    """
    blocks_df = materialize(
        _with_state_transitions(_read_blocks(spark, paths, run_date))
    )

    def join_block_text(metadata_df: DataFrame) -> DataFrame:
        return lookup_join(
            blocks_df.select(*_BLOCK_KEYS, "ds", "text"), metadata_df, _BLOCK_KEYS
        ).withColumn("text", F.expr(_FULL_TEXT_SQL))

    page_assignments_df = materialize(
        _assign_pages(
            _validate_blocks(join_block_text(_compute_block_context(blocks_df)))
        )
    )
    fragments_df = join_block_text(page_assignments_df).selectExpr(
        "file_id",
        "ds",
        "refusal",
        "place",
        """stack(
            2,
            page_no - 1, string(substring(binary(text), 1, cut)) || ']',
            page_no, coalesce('[' || string(substring(binary(text), cut + 2)), text)
        ) AS (page_no, text)""",
    )
    return (
        fragments_df.dropna(subset="text")
        .groupBy("file_id", "ds", "page_no", "refusal")
        .agg(_concat_text_in_order("place", "", "body"))
    )


def _read_blocks(
    spark: SparkSession, paths: Sequence[str], run_date: Column
) -> DataFrame:
    """Read files as text blocks. One task reads each byte range sequentially, so row IDs give the order within it."""
    file_id = F.xxhash64(FILE_PATH).alias("file_id")
    is_compressed = F.col(FILE_PATH).rlike(_COMPRESSED_FILE_PATTERN)
    pieces_df = spark.read.text(
        list(paths), lineSep=",", recursiveFileLookup=True
    ).select(
        file_id,
        run_date.alias("ds"),
        F.col("_metadata.file_size").alias("file_bytes"),
        F.col("_metadata.file_block_start").alias("range_start"),
        F.monotonically_increasing_id().alias("piece_no"),
        F.col("value").alias("text"),
    )
    pieces_df = pieces_df.withColumn(
        "block_no", F.expr(f"piece_no DIV {PIECES_PER_BLOCK}")
    )
    blocks_df = pieces_df.groupBy(*_BLOCK_KEYS, "ds", "file_bytes").agg(
        _concat_text_in_order("piece_no", ",", "text")
    )
    # Get the uncompressed size by rereading with a different separator. This is exact if the file ends with a comma.
    compressed_df = spark.read.text(
        list(paths), lineSep="}", recursiveFileLookup=True
    ).filter(is_compressed)
    sizes_df = (
        compressed_df.select(file_id, "value")
        .groupBy("file_id")
        .agg(F.expr("sum(octet_length(value) + 1) - 1 AS size"))
    )
    return (
        lookup_join(blocks_df, sizes_df, "file_id")
        .withColumn("file_bytes", F.coalesce("size", "file_bytes"))
        .drop("size")
    )


def _concat_text_in_order(order: str, separator: str, name: str) -> Column:
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(order, "text")))["text"], separator
    ).alias(name)


def _with_state_transitions(blocks_df: DataFrame) -> DataFrame:
    """Add two parser state transitions per block: the first if it starts outside a string, the second if inside one.

    A transition covers the block and its trailing comma. It records whether the block ends inside a string
    (``quoted``), how many earlier brackets it closes (``closed``), the brackets it leaves open (``opened``), and its
    last structural character outside strings (``last``), which determines whether an open string is a key or a value.
    """

    def compute_transition(segments: list[bytes], starts_in_string: int) -> dict:
        tokens = re.sub(
            rb"[^\[\]{},:]+", b"", b"".join(segments[starts_in_string::2])
        ).decode()
        num_closed, open_brackets = 0, []
        for bracket in tokens.replace(",", "").replace(":", "").replace("{}", ""):
            if bracket in "[{":
                open_brackets.append(bracket)
            elif open_brackets:
                open_brackets.pop()
            else:
                num_closed += 1
        in_string = len(segments) % 2 == starts_in_string
        return {
            "quoted": in_string,
            "closed": num_closed,
            "opened": "".join(open_brackets[:_MAX_DEPTH]),
            "last": tokens[-1:],
        }

    @F.arrow_udf(
        "array<struct<quoted: boolean, closed: bigint, opened: string, last: string>>"
    )
    def compute_transitions(texts: pa.Array) -> pa.Array:
        segments_per_block = (
            re.sub(rb"\\.", b"", text.as_py() + b",").split(b'"') for text in texts
        )
        return pa.array(
            [
                [compute_transition(segments, 0), compute_transition(segments, 1)]
                for segments in segments_per_block
            ]
        )

    return blocks_df.withColumns(
        {
            "bytes": F.octet_length("text") + 1,
            "effects": compute_transitions(F.col("text").cast("binary")),
        }
    )


def _compute_block_context(blocks_df: DataFrame) -> DataFrame:
    """Compute each block's index (``place``) and short ``opening`` and ``closing`` stubs for the rest of its file."""

    def build_stubs(brackets: str, in_string: bool, last_token: str) -> tuple[str, str]:
        """Return JSON stubs for the text before a boundary comma and for the text from that comma onward."""
        prefix = brackets.replace("{", '{"":')
        suffix = brackets[::-1].replace("{", "}").replace("[", "]")
        if not in_string:
            return prefix + "0", (',"":0' if brackets.endswith("{") else ",0") + suffix
        if brackets.endswith("{") and last_token != ":":
            return prefix.removesuffix('":'), ',":0' + suffix
        return prefix + '"', ',"' + suffix

    def propagate_state(file_blocks: pa.Table) -> pa.Table:
        rows = file_blocks.sort_by(
            [(name, "ascending") for name in _BLOCK_KEYS]
        ).to_pylist()
        # The reader drops a trailing comma, so infer it from the file size, allowing for a 3-byte BOM.
        ends_with_comma = rows[0]["file_bytes"] - sum(row["bytes"] for row in rows) in (
            0,
            3,
        )
        brackets = ""
        in_string = False
        last_token = ""
        opening = ""
        for index, row in enumerate(rows):
            row.update(
                place=index,
                starts_quoted=in_string,
                depth=len(brackets),
                opening=opening,
                ends_with_comma=False,
            )
            transition = row.pop("effects")[in_string]
            brackets = (
                brackets[: max(len(brackets) - transition["closed"], 0)]
                + transition["opened"]
            )[:_MAX_DEPTH]
            in_string = transition["quoted"]
            last_token = transition["last"] or last_token
            opening, row["closing"] = build_stubs(brackets, in_string, last_token)
        rows[-1].update(closing="", ends_with_comma=ends_with_comma)
        return pa.Table.from_pylist(rows).drop_columns(["file_bytes", "bytes"])

    output_schema = """file_id long, range_start long, block_no long, place long, starts_quoted boolean, depth long,
        opening string, ends_with_comma boolean, closing string"""
    return (
        blocks_df.select(*_BLOCK_KEYS, "file_bytes", "bytes", "effects")
        .groupBy("file_id")
        .applyInArrow(propagate_state, output_schema)
    )


def _validate_blocks(blocks_df: DataFrame) -> DataFrame:
    """Check whether each block is valid JSON in context, and find the byte offset of its first top-level comma."""

    def find_split_offset(text: bytes, in_string: bool, depth: int) -> int | None:
        for match in re.finditer(rb'\\.|["\[\]{},]', text):
            if match[0] == b'"':
                in_string = not in_string
            elif not in_string:
                if match[0] == b"," and depth == 1:
                    return match.start()
                depth += (match[0] in b"[{") - (match[0] in b"]}")
        return None

    @F.arrow_udf("int")
    def find_split_offsets(
        texts: pa.Array, in_string_flags: pa.Array, depths: pa.Array
    ) -> pa.Array:
        return pa.array(
            [
                find_split_offset(*(value.as_py() for value in row))
                for row in zip(texts, in_string_flags, depths)
            ],
            pa.int32(),
        )

    return blocks_df.withColumn(
        "document", F.concat("opening", "text", "closing")
    ).select(
        *_BLOCK_KEYS,
        "place",
        "ends_with_comma",
        json_text.is_single_json_value("document").alias("is_sound"),
        F.regexp_extract("text", r"[^ \t\r\n]", 0).alias("opener"),
        find_split_offsets(
            F.col("text").cast("binary"), "starts_quoted", "depth"
        ).alias("cut"),
    )


def _assign_pages(blocks_df: DataFrame) -> DataFrame:
    """Assign each block its file's ``refusal`` and a ``page_no``. A non-null ``cut`` marks where that page starts."""
    file_window = Window.partitionBy("file_id")
    running_window = file_window.orderBy("place")
    rejection_reason = (
        F.when(F.max("opener").over(file_window) == "", "empty_body")
        .when(~F.bool_and("is_sound").over(file_window), "broken_json")
        .when(F.first("opener").over(running_window) != "[", "not_array")
    )
    return (
        blocks_df.withColumn("refusal", rejection_reason)
        .withColumn("cut", F.expr("if(refusal IS NULL AND place > 0, cut, NULL)"))
        .withColumn(
            "page_no",
            F.when(F.isnull("refusal"), F.count("cut").over(running_window)).otherwise(
                F.col("place")
            ),
        )
        .select(*_BLOCK_KEYS, "place", "ends_with_comma", "refusal", "cut", "page_no")
    )
