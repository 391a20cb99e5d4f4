"""Tests for intermediate table materialization and batch size limits."""

from pathlib import Path

from tillhouse.llm.runtime import (
    BATCH_BYTES,
    map_batches,
    ensure_deterministic_batches,
    working_tables,
)
from tillhouse.storage.scratch import CHECKPOINT_SETTING


def test_materializes_shuffled_input_but_not_scans(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_SETTING))
    with working_tables(spark) as materialize:
        materialized_df = ensure_deterministic_batches(
            spark.range(9).repartition(2), materialize
        )
        assert [
            str(checkpoint_dir) in file for file in materialized_df.inputFiles()
        ] == [True, True]
        scan_df = materialized_df.filter("id > 3").selectExpr("id + 1")
        assert ensure_deterministic_batches(scan_df, materialize) is scan_df
    assert not list(checkpoint_dir.glob("work-*"))


def test_batch_size_is_bounded_for_long_texts(spark):
    texts_df = spark.range(0, 40, 1, 1).selectExpr(
        "repeat(string(id % 10), 500000) AS text"
    )
    batch_sizes = map_batches(
        texts_df,
        lambda batches: ([[batch.nbytes]] for batch in batches),
        "bytes bigint",
    ).collect()
    assert max(batch_sizes).bytes <= BATCH_BYTES + 1_000_000
