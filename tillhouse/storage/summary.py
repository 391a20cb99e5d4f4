"""Incremental aggregates that handle late, duplicate and out-of-order facts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.rows import find_new_rows
from tillhouse.storage.dated_table import DatePartitionedTable
from tillhouse.storage.rewrites import growing


@dataclass(frozen=True)
class IncrementalAggregate:
    """Maintains a ``summary`` table of ``measures`` grouped by ``keys`` over the deduplicated rows in ``facts``.

    Both tables share a date partition column and an integer ``period`` column that subdivides it, such as the hour.
    No group spans multiple periods. Facts are append-only and the summary is derived entirely from them, so retrying
    ``add`` recovers from any interruption.
    """

    facts: DatePartitionedTable
    summary: DatePartitionedTable
    period: str
    keys: Sequence[Column | str]
    measures: Sequence[Column]

    def add(self, df: DataFrame) -> None:
        """Append the new facts in ``df`` and recompute the summary for the affected periods only."""
        # Safe to collect: dates and periods have low cardinality.
        affected_periods = (
            df.select(self.facts.column, self.period).distinct().collect()
        )
        if not affected_periods:
            return
        dates = {day for day, _ in affected_periods}
        is_affected = F.expr(
            f"{self.period} IN ({', '.join(str(period) for _, period in affected_periods)})"
        )
        with growing(dates, self.facts):
            self.facts.append(
                find_new_rows(df, self.facts.read(dates).filter(is_affected)),
                order=[self.period],
            )

        # Recompute missing summary partitions in full, as they may have been lost in an interrupted overwrite.
        summarized_dates = dates.intersection(self.summary.dates())
        facts_df = (
            self.facts.read(summarized_dates)
            .filter(is_affected)
            .unionByName(self.facts.read(dates - summarized_dates))
        )
        aggregated_df = facts_df.groupBy(
            self.facts.column, self.period, *self.keys
        ).agg(*self.measures)
        unaffected_df = self.summary.read(summarized_dates).filter(~is_affected)
        self.summary.replace_dates_in(
            self.summary.gathered(aggregated_df.unionByName(unaffected_df))
        )

    def read(self) -> DataFrame:
        return self.summary.read().drop(self.summary.column, self.period)
