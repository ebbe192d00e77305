"""Streaming jobs on small arriving files: final results, restarts and late rows."""

from __future__ import annotations

import datetime as dt
import os
import time


from marquee.sources.tables import MOVIE_COLUMNS, MOVIE_SCHEMA, USER_API_PAGE_SCHEMA
from marquee.streaming.users import run_users_latest

T0 = dt.datetime(2024, 3, 1, 10, 0)


def _movie(title_id, year, minutes_after, title="t"):
    row = {c: None for c in MOVIE_COLUMNS}
    row.update(title_id=title_id, title=title, original_title=title, year=year,
               updated_at=T0 + dt.timedelta(minutes=minutes_after))
    return tuple(row[c] for c in MOVIE_COLUMNS)


def _land(spark, rows, folder, schema=MOVIE_SCHEMA):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_latest_users_prefer_newest_fetch(spark, scratch):
    source, work = os.path.join(scratch, "in"), os.path.join(scratch, "work")
    # Responses made up for the test.
    newer = (2, "u?page=1", T0 + dt.timedelta(hours=1), 200, '[{"id": 1, "name": "new"}]')
    older = (3, "u?page=1", T0, 200, '[{"id": 1, "name": "old"}, {"id": "2", "name": "x"}]')
    failed = (4, "u?page=2", T0, 503, "<html>busy</html>")
    _land(spark, [newer], source, USER_API_PAGE_SCHEMA)
    run_users_latest(spark, source, f"{work}/ckpt", f"{work}/users", f"{work}/rejected")
    _land(spark, [older, failed], source, USER_API_PAGE_SCHEMA)
    state = run_users_latest(spark, source, f"{work}/ckpt", f"{work}/users", f"{work}/rejected")
    assert sorted((r.id, r.name) for r in state.collect()) == [(1, "new"), (2, "x")]
    rejected = spark.read.parquet(f"{work}/rejected")
    assert [(r.page_id, r.reason) for r in rejected.collect()] == [(4, "http_error")]


def test_landing_ingest_with_no_exports_yet(spark, scratch):
    from marquee.streaming.landing import run_landing_ingest

    root = os.path.join(scratch, "landing")
    os.makedirs(os.path.join(root, "batch"))
    with open(os.path.join(root, "batch", "notes.txt"), "w") as f:
        f.write("not an export")
    rows = run_landing_ingest(spark, root, os.path.join(scratch, "ckpt"), os.path.join(scratch, "wh"))
    assert rows.count() == 0
    assert rows.columns[0] == "source_path"


def test_landing_ingest_batches_are_sized_by_bytes(spark, scratch, monkeypatch):
    from marquee.sources import landing as parsing
    from marquee.streaming import landing

    root, work = os.path.join(scratch, "landing"), os.path.join(scratch, "work")
    os.makedirs(root)

    def land(numbers):
        for i in numbers:
            with open(os.path.join(root, f"{i:02d}.csv"), "w") as f:
                f.write(f"title_id,title\na{i:02d},First\nb{i:02d},Second\n")  # 36 bytes

    def ingest():
        rows = landing.run_landing_ingest(spark, root, f"{work}/ckpt", f"{work}/wh")
        return sorted(r.title_id for r in rows.collect()), len(os.listdir(f"{work}/wh/bronze_movies"))

    monkeypatch.setattr(parsing, "ROWS_PER_FRAME", 3)
    land(range(20))
    first = sorted(f"{c}{i:02d}" for c in "ab" for i in range(20))
    assert ingest() == (first, 1)
    monkeypatch.setattr(landing, "BYTES_PER_BATCH", 80)
    land(range(20, 26))
    both = sorted(f"{c}{i:02d}" for c in "ab" for i in range(26))
    assert ingest() == (both, 1 + 3)


def test_landing_ingest_before_the_folder_exists(spark, scratch):
    from marquee.streaming.landing import run_landing_ingest

    rows = run_landing_ingest(spark, os.path.join(scratch, "missing"), os.path.join(scratch, "ckpt"),
                              os.path.join(scratch, "wh"))
    assert rows.count() == 0
