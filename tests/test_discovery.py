"""Test incremental file discovery, which skips listing unchanged directories. All files are synthetic."""

from __future__ import annotations

import os

import pytest
from pyarrow import fs

from tests.made_up import write_tree
from trackspark.sources import file_tree
from trackspark.sources.file_tree import list_changes
from trackspark.sources.tables import create_small_table
from trackspark.streaming.files import FileIngest


@pytest.fixture
def look(spark, tmp_path):
    """Provide a function that adds files and returns the paths found by the next incremental listing."""
    cursors = {}

    def add_and_list_files(*new_paths: str) -> list[str]:
        root = write_tree(tmp_path / "tree", dict.fromkeys(new_paths, b"x"))
        cursors_df = (
            create_small_table(
                spark, list(cursors.items()), "folder string, stamp bigint"
            ).dropna()
            if cursors
            else None
        )
        listing = list_changes(spark, root, cursors_df, entries_per_task=500)
        cursors.update(listing.cursors.collect())
        return sorted(row.file_path for row in listing.files.collect())

    return add_and_list_files


def test_lists_only_changed_directories_and_finds_late_files_at_any_depth(
    look, tmp_path
):
    (tmp_path / "tree/empty").mkdir(parents=True)
    assert look("top", "a/1", "a/b/c/1", "d/1", "d/e/1") == [
        "a/1",
        "a/b/c/1",
        "d/1",
        "d/e/1",
        "top",
    ]
    assert look() == []
    assert look("a/b/c/2") == ["a/b/c/1", "a/b/c/2"]
    assert look("d/new/deep/down/1") == ["d/1", "d/new/deep/down/1"]
    (tmp_path / "tree/empty").rmdir()
    assert look() == ["top"]
    assert look("empty/again") == ["empty/again", "top"]


def test_large_directory_is_listed_lazily(tmp_path, monkeypatch):
    root = write_tree(tmp_path, {str(i): b"" for i in range(500)})
    consumed_entries = []
    original_scandir = os.scandir

    class ScandirSpy:
        def __init__(self, directory):
            self.entries = original_scandir(directory)

        def __enter__(self):
            return (consumed_entries.append(entry) or entry for entry in self.entries)

        def __exit__(self, *_):
            self.entries.close()

    monkeypatch.setattr(os, "scandir", ScandirSpy)
    children = file_tree._list_children(fs.LocalFileSystem(), root)
    assert next(children)[1] == 0 and len(consumed_entries) == 1
    assert len(list(children)) == 499


def test_storage_without_directory_mtimes_is_always_fully_listed(
    look, tmp_path, monkeypatch
):
    non_local_storage = (
        fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem()),
        "tree",
    )
    monkeypatch.setattr(file_tree, "storage_at", lambda *_: non_local_storage)
    assert look("a/b/1", "2") == look() == ["2", "a/b/1"]


def test_ingest_recovers_from_failure_skips_history_when_idle_and_rescans(
    spark, tmp_path, monkeypatch
):
    input_dir = tmp_path / "inbox"
    ingest = FileIngest(
        spark,
        str(tmp_path / "job"),
        write_tree(input_dir, {"a/1.csv": b"ID\n1\n"}),
        rescan_every=3,
    )
    ingest.apply(None, 0)
    write_tree(input_dir, {"a/2.csv": b"ID\n2\n"})
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(ingest.cursors, "replace", lambda *_, **__: 1 / 0)
        ingest.apply(None, 1)
    ingest.apply(None, 1)

    mtime_ns = (input_dir / "a").stat().st_mtime_ns
    write_tree(input_dir, {"a/hidden.csv": b"ID\n3\n"})
    os.utime(input_dir / "a", ns=(mtime_ns, mtime_ns))
    with monkeypatch.context() as patch:
        patch.setattr(ingest.seen, "read", lambda *_, **__: 1 / 0)
        ingest.apply(None, 2)
    assert sorted(row.aircraft_id for row in ingest.table().collect()) == ["1", "2"]
    ingest.apply(None, 3)
    assert sorted(row.aircraft_id for row in ingest.table().collect()) == [
        "1",
        "2",
        "3",
    ]
