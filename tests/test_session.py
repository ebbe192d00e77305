"""Session helpers and small pure helpers."""

from __future__ import annotations

from marquee.session import new_run_dir, qualified_path, shared_dir
from marquee.sources.jdbc import _clean_sql


def test_run_folders_live_under_the_shared_folder_and_never_repeat(spark):
    root = shared_dir(spark)
    first, second = new_run_dir(spark, "x"), new_run_dir(spark, "x")
    assert first != second
    assert first.startswith(root) and second.startswith(root)


def test_paths_are_qualified_with_the_default_file_system(spark):
    assert qualified_path(spark, "/tmp/some/where").startswith("file:")


def test_query_text_loses_its_trailing_semicolon():
    assert _clean_sql("  SELECT * FROM employees LIMIT 100; ") == "SELECT * FROM employees LIMIT 100"
