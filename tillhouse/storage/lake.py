"""Data lake layout and file formats."""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql.types import StructType

from tillhouse.datasets import INT, LONG, OUT_OF_STOCK, TEXT, Dataset, build_schema
from tillhouse.functions.json_text import STRICT_JSON_OPTIONS
from tillhouse.storage.dated_table import NULL_PARTITION_VALUE, DatePartitionedTable
from tillhouse.storage.folders import Folder, Journal

_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
}

# These options make Spark's output byte-identical to the shop database's native CSV export.
# U+0000, which the database can't store, is a sentinel for options that can't be disabled.
# Multiline CSV files aren't splittable, so limit the number of records per file.
CSV_WRITE_OPTIONS = {
    **_CSV_OPTIONS,
    "nullValue": "",
    "emptyValue": '""',
    "comment": "\0",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "maxRecordsPerFile": "1000000",
}
# Columns are mapped by position, so a header that doesn't match the schema must fail the read, as must a malformed record.
CSV_READ_OPTIONS = {
    **_CSV_OPTIONS,
    "nullValue": "\0",
    "emptyValue": "",
    "multiLine": "true",
    "enforceSchema": "false",
    "mode": "FAILFAST",
}
# Use small row groups for parallelism: a row group can't be split across tasks, and records are expensive to parse.
LANDED_RECORD_WRITE_OPTIONS = {"parquet.block.size": str(8 * 2**20)}

LANDED_RECORD_SCHEMA = build_schema(file_id=LONG, record_no=LONG, raw_text=TEXT)
DOCUMENT_SCHEMA = build_schema(response_id=LONG, status=INT, body=TEXT)
RESPONSE_REJECT_SCHEMA = build_schema(
    response_id=LONG, status=INT, verdict=TEXT, body=TEXT
)
RECORD_REJECT_SCHEMA = build_schema(
    file_id=LONG, record_no=LONG, reason=TEXT, bad_column=TEXT, raw_text=TEXT
)
ELEMENT_REJECT_SCHEMA = build_schema(
    response_id=LONG, status=INT, element_no=INT, reason=TEXT, raw_text=TEXT
)


class Lake:
    """Catalog of the data lake tables under a root folder."""

    def __init__(self, root: Folder, service_file: str = OUT_OF_STOCK.name):
        self.root = root
        self.spark = root.spark
        self._service_file = service_file

    def exports(
        self, name: str, schema: StructType | None = None
    ) -> DatePartitionedTable:
        """Return a source table's bronze export, as CSV with headers. ``schema`` is only needed to read or write rows."""
        folder = self.root / "bronze" / "tables" / name
        schema = schema or StructType()
        # In a single-column CSV, a null would be written as a blank line and skipped on read.
        write_options = (
            {**CSV_WRITE_OPTIONS, "nullValue": CSV_READ_OPTIONS["nullValue"]}
            if len(schema) == 1
            else CSV_WRITE_OPTIONS
        )
        return DatePartitionedTable(
            folder, schema, "ds", "csv", write_options, CSV_READ_OPTIONS
        )

    def landed_records(self, name: str) -> DatePartitionedTable:
        """Return a dataset's bronze table of raw records from CSV files landed by an external tool."""
        folder = self.root / "bronze" / "records" / name
        return DatePartitionedTable(
            folder, LANDED_RECORD_SCHEMA, write_options=LANDED_RECORD_WRITE_OPTIONS
        )

    def documents(self) -> DatePartitionedTable:
        """Return the bronze table of accepted stock service responses.

        Bodies are stored unmodified in JSON Lines files, one per line rather than one per file.
        """
        folder = self.root / "bronze" / "api" / f"{self._service_file}.json"
        return DatePartitionedTable(
            folder,
            DOCUMENT_SCHEMA,
            "ds",
            "json",
            read_options={**STRICT_JSON_OPTIONS, "mode": "FAILFAST"},
        )

    def silver(self, dataset: Dataset) -> DatePartitionedTable:
        """Return a dataset's silver table, with one typed, deduplicated snapshot per run date."""
        return DatePartitionedTable(self.root / "silver" / dataset.name, dataset.schema)

    def refused_responses(self) -> DatePartitionedTable:
        """Return the table of rejected API responses, shared by all jobs."""
        return DatePartitionedTable(
            self.root / "rejects" / "responses", RESPONSE_REJECT_SCHEMA
        )

    def record_rejects_folder(self) -> Folder:
        """Return the root folder for rejected CSV records, partitioned as ``dataset=<name>/ds=<date>``."""
        return self.root / "rejects" / "records"

    def record_rejects(self, name: str) -> DatePartitionedTable:
        """Return a CSV dataset's rejects table. ``name`` is escaped because it may come from input data."""
        escaped_name = re.sub(
            r"[^\w.\x80-\U0010ffff-]", lambda match: f"%{ord(match[0]):02X}", name
        )
        return DatePartitionedTable(
            self.record_rejects_folder()
            / f"dataset={escaped_name or NULL_PARTITION_VALUE}",
            RECORD_REJECT_SCHEMA,
        )

    def rejects(self, dataset: Dataset) -> DatePartitionedTable:
        """Return the table of records that failed silver schema validation, with their raw text and rejection reason."""
        if dataset.is_from_service:
            return DatePartitionedTable(
                self.root / "rejects" / "elements", ELEMENT_REJECT_SCHEMA
            )
        return self.record_rejects(dataset.name)

    def table(
        self, name: str, schema: StructType, partition_column: str
    ) -> DatePartitionedTable:
        """Return a derived table partitioned by the date in ``partition_column``."""
        return DatePartitionedTable(
            self.root / "tables" / name, schema, partition_column
        )

    def warehouse_folder(self) -> Folder:
        """Return the root of the file-based warehouse, used when there is no warehouse database."""
        return self.root / "warehouse"

    def run_journal(self, run_date: date) -> Journal:
        """Return the journal of run attempts for ``run_date``."""
        return Journal(self.root / "progress" / "runs" / run_date.isoformat())

    def arrivals_journal(self) -> Journal:
        """Return the journal of run dates for which each dataset has received usable streaming input."""
        return Journal(self.root / "progress" / "arrivals")

    def stream_progress(self, name: str) -> Folder:
        """Return a stream's checkpoint folder, stored alongside its tables so both are retained or lost together."""
        return self.root / "progress" / "streams" / name
