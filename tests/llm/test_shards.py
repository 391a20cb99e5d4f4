"""Tests for corpora whose shard count exceeds the maximum number of shuffle tasks."""

import pytest

from tests.llm import brute_force
from tests.llm.support import documents, generate_text, override_arrow_batch_size
from tillhouse.llm import occurrences
from tillhouse.llm.substring_dedup import remove_repeated_windows
from tillhouse.llm.suffix_dedup import remove_repeated_strings

TEXTS = [
    f"{generate_text(i, 30)} {generate_text(100 + i % 7, 40)} {generate_text(200 + i, 5)}"
    for i in range(40)
]


@pytest.fixture(autouse=True)
def three_tasks(monkeypatch):
    monkeypatch.setattr(occurrences, "_MAX_TASKS", 3)


def test_task_processes_one_complete_shard_at_a_time(spark):
    def collect_ids(batches):
        yield [
            [sorted(row_id for batch in batches for row_id in batch["id"].to_pylist())]
        ]

    df = spark.range(100).selectExpr("id", "int(id % 10) AS shard")
    with override_arrow_batch_size(spark):
        mapped_df = occurrences.map_shards(df, 12, collect_ids, "ids array<bigint>")
        actual = mapped_df.selectExpr("ids", "spark_partition_id() AS task").collect()
    assert sorted(row.ids for row in actual) == [
        list(range(shard, 100, 10)) for shard in range(10)
    ]
    assert {row.task for row in actual} == {0, 1, 2}


def test_suffix_dedup_matches_brute_force(spark):
    actual_df = (
        remove_repeated_strings(documents(spark, enumerate(TEXTS)))
        .sort("doc_id")
        .select("removed", "kept_bytes")
    )
    assert actual_df.collect() == brute_force.remove_repeated_substrings(TEXTS, 100)


def test_window_dedup_matches_brute_force(spark):
    actual = (
        remove_repeated_windows(documents(spark, enumerate(TEXTS)))
        .sort("doc_id")
        .collect()
    )
    assert [row.removed for row in actual] == [
        spans for spans, _ in brute_force.remove_repeated_word_windows(TEXTS, 20)
    ]
