"""Tests for metadata files, journals and concurrent job execution."""

import pytest

from tillhouse.session import map_concurrently
from tillhouse.storage.folders import Folder, Journal


def test_metadata_file_cannot_be_overwritten(spark, tmp_path):
    folder = Folder(spark, tmp_path) / "50% off, é"
    assert folder.names() == []
    assert folder.read_note("a note") is None
    folder.write_note("a note", {"rows": 1})
    assert folder.names() == ["a note"]
    with pytest.raises(FileExistsError):
        folder.write_note("a note", {"rows": 2})
    assert folder.read_note("a note") == {"rows": 1}


@pytest.mark.parametrize("name", ["", ".", "..", "a/b"])
def test_path_join_rejects_invalid_child_names(spark, tmp_path, name):
    with pytest.raises(ValueError):
        Folder(spark, tmp_path) / name


def test_concurrent_journal_updates_are_not_lost(spark, tmp_path):
    map_concurrently(
        spark, lambda i: Journal(Folder(spark, tmp_path)).update({str(i): i}), range(12)
    )
    assert Journal(Folder(spark, tmp_path)).state() == {str(i): i for i in range(12)}


def test_failure_is_raised_only_after_other_jobs_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda i: results.append(1 / i), range(30))
    assert len(results) == 29
