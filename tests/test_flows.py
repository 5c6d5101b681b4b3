"""The write flows: what they store, and that reruns and restarts change nothing."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from conftest import data_dir
from pyspark.sql import functions as F

from tryline.operators import ingest, refine
from tryline.plans import flows
from tryline.schemas import SILVER_STAT_COLUMNS
from tryline.sources.tables import read_named


def bag(df, cols=None):
    cols = cols or df.columns
    return Counter(tuple(r) for r in df.select(*cols).collect())


def test_fixture_flow_replaces_only_changed_pages(spark, scratch_dir):
    root = data_dir("sf0.001")
    docs = read_named(spark, root, "fixture_docs")
    lake = flows.Lakehouse(scratch_dir)
    flows.run_fixture_flow(spark, docs, lake)
    page = docs.select("path").orderBy("path").first()["path"]
    others = ["source_path", "ordinal", "date", "home_team", "away_team", "loaded_at"]
    first = bag(flows.read_bronze_games(spark, lake).where(F.col("source_path") != page), others)
    # A made-up later landing of one page that lists nothing.
    later = spark.createDataFrame([(page, "[]", dt.datetime(2030, 1, 1))], "path string, content string, captured_at timestamp_ntz")
    flows.run_fixture_flow(spark, docs.unionByName(later), lake)
    second = flows.read_bronze_games(spark, lake)
    changed = second.where(F.col("source_path") == page).collect()
    assert len(changed) == 1 and changed[0]["parse_error"] == "no_records"
    assert first == bag(second.where(F.col("source_path") != page), others)


def test_earlier_games_need_no_folder_for_each_slice(spark, scratch_dir):
    listed = read_named(spark, data_dir("sf0.001"), "listed_games")
    lake = flows.Lakehouse(scratch_dir)
    flows.seed_bronze_games(listed, lake)
    files = len(flows.read_bronze_games(spark, lake).inputFiles())
    assert files < listed.select("season", "source_team").distinct().count()
    cols = ["source_path", "season", "source_team", "ordinal", "date"]
    assert bag(flows.read_bronze_games(spark, lake), cols) == bag(listed, cols)


def test_stat_flow_adds_missing_keys_once(spark, scratch_dir):
    root = data_dir("sf0.001")
    docs, lines = read_named(spark, root, "stat_docs"), read_named(spark, root, "stat_lines")
    aliases = read_named(spark, root, "team_aliases")
    lake = flows.Lakehouse(scratch_dir)
    flows.seed_bronze_stats(lines, aliases, lake)
    out = flows.run_stat_flow(spark, docs, aliases, lake, loaded_at=dt.datetime(2030, 1, 1))

    before = refine.silver_game_stats(lines, aliases)
    new = ingest.with_load_time(ingest.bronze_game_stats(docs, lines), dt.datetime(2030, 1, 1))
    combined = refine.silver_game_stats(lines.unionByName(new), aliases)
    expected = before.unionByName(combined.join(before.select("game_key", "team"), ["game_key", "team"], "left_anti"))
    assert bag(out, SILVER_STAT_COLUMNS) == bag(expected, SILVER_STAT_COLUMNS)
    status = spark.read.parquet(lake.load_status)
    assert status.where(F.col("file_status") == "bronze_missing").count() == 0

    bronze_rows = flows.read_bronze_stats(spark, lake).count()
    flows.run_stat_flow(spark, docs, aliases, lake)
    assert flows.read_bronze_stats(spark, lake).count() == bronze_rows
    assert bag(spark.read.parquet(lake.silver_stats)) == bag(out)


def test_stat_flow_restart_after_bronze_append(spark, scratch_dir):
    root = data_dir("sf0.001")
    docs, lines = read_named(spark, root, "stat_docs"), read_named(spark, root, "stat_lines")
    aliases = read_named(spark, root, "team_aliases")
    lake = flows.Lakehouse(scratch_dir)
    flows.seed_bronze_stats(lines, aliases, lake)
    # A run that stopped after appending bronze but before touching silver.
    new = ingest.with_load_time(ingest.bronze_game_stats(docs, lines), dt.datetime(2030, 1, 1))
    new.write.mode("append").partitionBy("season").parquet(lake.bronze_stats)
    out = flows.run_stat_flow(spark, docs, aliases, lake)
    keys = out.groupBy("game_key", "team").count()
    assert keys.where("count > 1").count() == 0
    combined = refine.silver_game_stats(flows.read_bronze_stats(spark, lake), aliases)
    assert set(bag(combined, ["game_key", "team"])) <= set(bag(out, ["game_key", "team"]))


def test_stat_flow_starts_from_nothing(spark, scratch_dir):
    root = data_dir("sf0.001")
    docs, aliases = read_named(spark, root, "stat_docs"), read_named(spark, root, "team_aliases")
    lake = flows.Lakehouse(scratch_dir)
    out = flows.run_stat_flow(spark, docs, aliases, lake)
    loaded = flows.read_bronze_stats(spark, lake).select("match_id").distinct().count()
    ids = ingest.load_status(docs, flows.read_bronze_stats(spark, lake))
    assert ids.where(F.col("file_status") == "bronze_loaded").count() == loaded
    assert out.count() > 0


def test_incremental_silver_stats_equal_full_pivot(spark):
    root = data_dir("odd")
    lines, aliases = read_named(spark, root, "stat_lines"), read_named(spark, root, "team_aliases")
    full = refine.silver_game_stats(lines, aliases)
    # Silver that holds only some keys: every Home row of keys starting 0-7, no Away rows of keys 0-3.
    partial = full.where((F.col("team") == "Home") & (F.substring("game_key", 1, 1) < "8")).unionByName(
        full.where((F.col("team") == "Away") & (F.substring("game_key", 1, 1) >= "4")))
    want = full.join(partial.select("game_key", "team"), ["game_key", "team"], "left_anti")
    got = flows.silver_stats_to_add(lines, aliases, partial)
    assert bag(got, SILVER_STAT_COLUMNS) == bag(want, SILVER_STAT_COLUMNS)
    assert got.count() > 0
