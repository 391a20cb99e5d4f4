"""Common representation of parsed bronze input from any source."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from tillhouse.datasets import Dataset
from tillhouse.functions.sql_text import quoted


@dataclass(frozen=True)
class Feed:
    """Parsed bronze input for one dataset.

    ``dates`` are the run dates with usable input, even if that input has no rows.

    ``entries`` has one row per record or element: ``ds``, the dataset's typed columns, ``_is_row``
    (belongs in silver) and ``_is_faulty`` (belongs in the rejects). A record with an
    unparsable field has both flags set, and the field is null.

    ``rejects`` returns the invalid entries with their raw text. This may rescan the input, so it is
    called only if invalid entries exist. ``expects_rejects`` is true when that is known in advance.

    ``exported_rows`` is the expected row count, if the producer recorded one.

    ``refused`` holds the responses that were rejected entirely, if any.
    """

    dataset: Dataset
    dates: frozenset[date]
    entries: DataFrame
    rejects: Callable[[], DataFrame]
    exported_rows: int | None = None
    refused: DataFrame | None = None
    expects_rejects: bool = False

    def rows(self) -> DataFrame:
        """Return ``ds`` and the typed columns of the rows that belong in silver, without deduplicating."""
        return self.entries.filter("_is_row").selectExpr(
            "ds", *map(quoted, self.dataset.columns)
        )
