"""Command-line interface, with one command for the nightly run and one for each of its steps."""

from __future__ import annotations

import argparse
import logging
import re
from collections.abc import Iterable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession

from tillhouse.datasets import CLIENTS, RECORD_SCHEMA, RESPONSE_SCHEMA, Dataset
from tillhouse.environment import Environment
from tillhouse.functions.calendar import inclusive_date_range
from tillhouse.plans.bronze import get_bronze_feeds, export_tables, pull_stock
from tillhouse.plans.daily import run_day, run_landed_day
from tillhouse.plans.erasure import erase_deleted_clients, find_unerased_copies
from tillhouse.plans.gold import publish_run_date, verify_run_date
from tillhouse.plans.maintenance import maintain_silver
from tillhouse.plans.silver import MissingInputError, load_inbox_files, load_silver
from tillhouse.queries.catalog import all_queries
from tillhouse.session import start_session
from tillhouse.settings import PREFIX, Settings
from tillhouse.sources.deliveries import read_delivered_feeds
from tillhouse.sources.tables import ParquetTables
from tillhouse.storage.folders import Folder
from tillhouse.storage.warehouse import StaleRunDateError
from tillhouse.streaming.warehouse import stream_run_dates

log = logging.getLogger(__name__)

# Exit codes. SUPERSEDED means the lake is loaded, but the warehouse already has a later run date.
SUCCEEDED, FAILED, SUPERSEDED = 0, 1, 3

_PROPERTY_PATTERN = re.compile(r"(?P<key>[^\s=]+)\s*=?\s*(?P<value>.*)")


class Commands:
    """Commands that process a single run date. Each returns whether it succeeded."""

    def __init__(self, environment: Environment, options: argparse.Namespace):
        self._environment = environment
        self._options = options

    def run(self, run_date: date) -> bool:
        """Run the source-to-warehouse pipeline for a date, or resume its unfinished run."""
        run_day(self._environment, run_date, self._datasets(), self._options.afresh)
        return True

    def export(self, run_date: date) -> bool:
        """Export the source tables to bronze."""
        database_datasets = [
            dataset for dataset in self._datasets() if not dataset.is_from_service
        ]
        export_tables(self._environment, database_datasets, run_date)
        return True

    def silver(self, run_date: date) -> bool:
        """Load silver from bronze."""
        lake = self._environment.lake
        load_silver(
            lake, get_bronze_feeds(lake, self._datasets(), run_date), [run_date]
        )
        return True

    def publish(self, run_date: date) -> bool:
        """Publish a run date's silver snapshots to the warehouse."""
        publish_run_date(self._environment, self._datasets(), run_date)
        return True

    def verify(self, run_date: date) -> bool:
        """Check that the warehouse exactly matches a run date's silver snapshots."""
        # Safe to collect: one row per dataset.
        results = verify_run_date(
            self._environment, self._datasets(), run_date
        ).collect()
        for dataset, silver_count, warehouse_count, is_equal in sorted(results):
            print(
                f"{dataset}: {'equal' if is_equal else 'DIFFERENT'}, {silver_count} and {warehouse_count} rows"
            )
        return all(result.is_equal for result in results)

    def adopt(self, run_date: date) -> bool:
        """Load CSV and JSON files landed by another tool into silver and the warehouse."""
        paths = self._options.exports, self._options.documents
        feeds = read_delivered_feeds(
            self._environment.spark, self._datasets(), run_date, *paths
        )
        run_landed_day(self._environment, feeds, run_date)
        return True

    def _datasets(self) -> list[Dataset]:
        datasets = {dataset.name: dataset for dataset in self._environment.datasets}
        unknown_names = set(self._options.only or ()) - datasets.keys()
        if unknown_names:
            raise SystemExit(f"no such dataset: {', '.join(sorted(unknown_names))}")
        return [
            dataset
            for name, dataset in datasets.items()
            if name in (self._options.only or datasets)
        ]


class LakeCommands:
    """Commands that operate across all run dates."""

    def __init__(self, environment: Environment, options: argparse.Namespace):
        self._environment = environment
        self._options = options

    def inbox(self) -> None:
        """Load silver from all <dataset>/<run date> files in a folder."""
        environment = self._environment
        load_inbox_files(
            environment.lake,
            Folder(environment.spark, self._options.folder),
            environment.datasets,
        )

    def stream(self) -> None:
        """Stream the landed_csv and stock_responses tables in a folder, and publish each date once it is complete."""
        tables = ParquetTables(self._environment.spark, self._options.folder)
        streams = tables.stream("landed_csv", RECORD_SCHEMA), tables.stream(
            "stock_responses", RESPONSE_SCHEMA
        )
        stream_run_dates(
            *streams, self._environment, self._options.every
        ).awaitTermination()

    def maintain(self) -> None:
        """Compact small files in the retained silver snapshots, and print the folders of the expired ones."""
        environment = self._environment
        maintain_silver(
            environment.lake,
            environment.datasets,
            lambda folder: print(folder.path),
            self._options.keep,
        )

    def erase(self) -> None:
        """Erase clients deleted at the source from bronze, silver and the rejected records."""
        (clients,) = (
            dataset
            for dataset in self._environment.datasets
            if dataset.name == CLIENTS.name
        )
        erase_deleted_clients(
            self._environment.lake, self._environment.source.read(clients.source_table)
        ).show(10_000)
        if unerased_paths := [
            folder.path for folder in find_unerased_copies(self._environment.lake)
        ]:
            raise SystemExit(
                f"crashed jobs have left copies that may hold erased clients; remove {', '.join(unerased_paths)}"
            )


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the most severe exit code across its run dates."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    if options.command == "queries":
        for name, query in all_queries().items():
            print(f"{name:30} {query.__doc__.splitlines()[0]}")
        return SUCCEEDED

    lines = (
        options.properties.read_text(encoding="utf-8").splitlines()
        if options.properties
        else []
    )
    spark = start_session(
        f"tillhouse {options.command}", parse_properties([*lines, *options.set])
    )
    if options.command == "query":
        _run_query(spark, options)
        return SUCCEEDED
    environment = Environment(spark, Settings.from_session(spark))
    if hasattr(LakeCommands, options.command):
        getattr(LakeCommands(environment, options), options.command)()
        return SUCCEEDED
    exit_codes = _run_dates(environment, options)
    for run_date in (
        day for day, exit_code in exit_codes.items() if exit_code == FAILED
    ):
        log.error("%s did not succeed for %s", options.command, run_date)
    return FAILED if FAILED in exit_codes.values() else max(exit_codes.values())


def parse_properties(lines: Iterable[str]) -> dict[str, str]:
    """Parse ``key value`` or ``key=value`` lines, skipping blank lines and comments."""
    entries = (line.strip() for line in lines)
    return dict(
        _PROPERTY_PATTERN.fullmatch(entry).groups()
        for entry in entries
        if entry and not entry.startswith("#")
    )


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    result_df = all_queries()[options.name](spark, options.data)
    if options.out:
        result_df.write.parquet(options.out)
    else:
        result_df.show(truncate=60)


def _run_dates(
    environment: Environment, options: argparse.Namespace
) -> dict[date, int]:
    """Run the command for each run date and return exit codes by date. Missing input fails only the affected date."""
    start_date = options.date or environment.settings.run_date
    if start_date is None:
        raise SystemExit(f"give the run date with --date or as {PREFIX}runDate")
    run_dates = inclusive_date_range(start_date, options.through or start_date)
    if not run_dates:
        raise SystemExit("--through is before the first run date")
    if options.command == "pull":
        landed_dates = pull_stock(environment, start_date, run_dates[-1])
        return {
            run_date: SUCCEEDED if run_date in landed_dates else FAILED
            for run_date in run_dates
        }

    command = getattr(Commands(environment, options), options.command)

    def run_command(run_date: date) -> int:
        try:
            return SUCCEEDED if command(run_date) else FAILED
        except MissingInputError as missing_input_error:
            log.error("%s", missing_input_error)
            return FAILED
        except StaleRunDateError as stale_date_error:
            log.warning("%s", stale_date_error)
            return SUPERSEDED

    return {run_date: run_command(run_date) for run_date in run_dates}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="Nightly lake and warehouse loads."
    )
    parser.add_argument(
        "--properties",
        type=Path,
        metavar="FILE",
        help="settings; see conf/tillhouse.properties",
    )
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="one more setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_date_command(
        name: str, help_text: str, *, allow_range: bool = False, by_dataset: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(through=None)
        subparser.add_argument("--date", type=date.fromisoformat, help="the run date")
        if allow_range:
            subparser.add_argument(
                "--through",
                type=date.fromisoformat,
                metavar="DATE",
                help="the last of a range",
            )
        if by_dataset:
            subparser.add_argument(
                "--only",
                nargs="+",
                metavar="DATASET",
                help="these datasets instead of all",
            )
        return subparser

    add_date_command("run", Commands.run.__doc__).add_argument(
        "--afresh", action="store_true", help="redo what is finished"
    )
    add_date_command("export", Commands.export.__doc__)
    add_date_command(
        "pull",
        "Land the stock service's answers in bronze.",
        allow_range=True,
        by_dataset=False,
    )
    add_date_command("silver", Commands.silver.__doc__, allow_range=True)
    add_date_command("publish", Commands.publish.__doc__)
    add_date_command("verify", Commands.verify.__doc__)
    adopt_parser = add_date_command("adopt", Commands.adopt.__doc__, allow_range=True)
    adopt_parser.add_argument(
        "--exports",
        required=True,
        metavar="PATH",
        help="CSV files, with {dataset} and {ds}",
    )
    adopt_parser.add_argument(
        "--documents", required=True, metavar="PATH", help="JSON files, with {ds}"
    )

    def add_lake_command(name: str) -> argparse.ArgumentParser:
        help_text = getattr(LakeCommands, name).__doc__
        return subparsers.add_parser(name, help=help_text, description=help_text)

    add_lake_command("inbox").add_argument("folder")
    stream_parser = add_lake_command("stream")
    stream_parser.add_argument("folder")
    stream_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="such as '5 minutes'; without it, catch up and end",
    )
    add_lake_command("maintain").add_argument(
        "--keep",
        type=int,
        default=1,
        help="the newest snapshots to keep of each dataset",
    )
    add_lake_command("erase")

    subparsers.add_parser("queries", help="List the queries.")
    query_parser = subparsers.add_parser(
        "query", help="Run one query over a folder of Parquet tables."
    )
    query_parser.add_argument("name", choices=list(all_queries()), metavar="NAME")
    query_parser.add_argument("--data", required=True, metavar="FOLDER")
    query_parser.add_argument(
        "--out",
        metavar="FOLDER",
        help="a new folder for the result; without it, some rows are shown",
    )
    return parser
