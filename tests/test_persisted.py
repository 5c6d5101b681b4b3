"""Loading jobs store their result, and storing twice changes nothing."""

from __future__ import annotations

from collections import Counter

import pytest
from conftest import data_dir

from tryline.plans import catalog, loads


def bag(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("name", [
    "land_raw_documents", "team_dimension", "load_status", "fetch_worklist",
    "silver_games", "silver_game_stats", "quality_report", "bronze_games",
])
def test_stored_equals_computed_and_rerun_is_stable(spark, scratch_dir, name):
    root = data_dir("sf0.001")
    job = getattr(loads, name)
    computed = bag(getattr(catalog, name)(spark, root))
    stored = bag(job(spark, root, scratch_dir))
    again = bag(job(spark, root, scratch_dir))
    assert stored == computed
    assert again == stored


def test_bronze_stat_load_appends_once(spark, scratch_dir):
    root = data_dir("sf0.001")
    computed = bag(catalog.bronze_game_stats(spark, root))
    rows = loads.bronze_game_stats(spark, root, scratch_dir)
    assert bag(rows) == computed
    first = rows.count()
    second = loads.bronze_game_stats(spark, root, scratch_dir).count()
    status = loads.load_status(spark, root, scratch_dir)
    assert first > 0 and second == 0
    assert {r.file_status for r in status.collect()} == {"bronze_loaded"}
