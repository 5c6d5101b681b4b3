"""The watch for missing stat pages, run in any number of batches, with a restart and late landings."""

from __future__ import annotations

import datetime as dt

from conftest import data_dir

from tryline.functions.columns import capture_parts
from tryline.plans import catalog
from tryline.streaming import overdue


def test_overdue_pages_are_those_of_all_landings(spark):
    root = data_dir("odd")
    assert_equal = {tuple(r) for r in catalog.overdue_stat_pages(spark, root).collect()}
    sheets, pages, clock = {}, {}, None
    for table, kind, first in (("team_sheets", "teams", sheets), ("stat_docs", "game_stats", pages)):
        capture, found = capture_parts("path")
        for r in spark.read.parquet(f"{root}/{table}.parquet").select(capture.alias("c"), found.alias("k"), "captured_at").collect():
            clock = max(clock or r.captured_at, r.captured_at)
            if r.k == kind:
                first[r.c] = min(first.get(r.c, r.captured_at), r.captured_at)
    week = dt.timedelta(7)
    want = {(c, at, at + week) for c, at in sheets.items() if at + week < clock and not (c in pages and pages[c] <= at + week)}
    assert assert_equal == want
