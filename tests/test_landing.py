"""Stored pages survive later landings, and tables are read whether they are files or folders."""

from __future__ import annotations

import datetime as dt
import os

from conftest import data_dir

from tryline.operators import analysis, refine
from tryline.plans import catalog, flows
from tryline.schemas import DOCUMENT_SCHEMA
from tryline.sources.tables import read_named


def rows(df):
    return sorted(map(str, df.collect()))


def test_streams_read_a_file_and_a_folder_of_parts_alike(spark, scratch_dir):
    root = data_dir("sf0.001")
    for table in ("fixture_docs", "stat_docs", "stat_lines"):
        read_named(spark, root, table).repartition(3).write.parquet(os.path.join(scratch_dir, f"{table}.parquet"))
    for job in (catalog.stream_fixture_documents, catalog.stream_stat_documents):
        single, parts = rows(job(spark, root)), rows(job(spark, scratch_dir))
        assert single and single == parts


def test_landing_one_newer_page_keeps_the_others(spark, scratch_dir):
    root = data_dir("sf0.001")
    fixtures, stats = (read_named(spark, root, t) for t in ("fixture_docs", "stat_docs"))
    lake = flows.Lakehouse(scratch_dir)
    before = {(r.kind, r.path): r for r in flows.land_documents(fixtures, stats, lake).collect()}
    page = fixtures.select(*DOCUMENT_SCHEMA.fieldNames()).first()
    newer = spark.createDataFrame([{**page.asDict(), "content": "[<p>new</p>]", "captured_at": dt.datetime(2030, 1, 1)}], DOCUMENT_SCHEMA)
    after = {(r.kind, r.path): r for r in flows.land_documents(newer, stats.limit(0), lake).collect()}
    assert after.keys() == before.keys()
    assert {k for k in after if after[k].content != before[k].content} == {("fixtures", page.path)}


def test_stat_comparison_puts_team_averages_side_by_side(spark):
    root = data_dir("sf0.01")
    got = {r.stat: r for r in catalog.stat_comparison(spark, root).collect()}
    games = refine.silver_games(read_named(spark, root, "listed_games"))
    other = analysis.most_frequent_opponent(games, "Kestrel Bay")
    view = catalog.team_match_view(spark, root).where(analysis.pair_filter("Kestrel Bay", other))
    means = {r.team: r for r in analysis.team_averages(view).collect()}
    assert len(got) == 24
    for stat, row in got.items():
        for column, team in (("team_a", "Kestrel Bay"), ("team_b", other)):
            want = means[team][stat] if team in means else None
            assert (row[column] is None) == (want is None) and (want is None or abs(row[column] - want) < 1e-9)


def test_opponent_profile_of_a_year_with_stats(spark):
    view = catalog.team_match_view(spark, data_dir("sf0.01"))
    got = {r.team: r.mean_tackles_made for r in catalog.opponent_profile(spark, data_dir("sf0.01"), year=2023).collect()}
    sums = {}
    for r in view.collect():
        if r.date and r.date.year == 2023 and "Kestrel Bay" in (r.home_team, r.away_team) and r.team not in (None, "Kestrel Bay"):
            sums.setdefault(r.team, []).append(r.tackles_made)
    want = {t: sum(v) / len(v) for t, v in ((t, [x for x in v if x is not None]) for t, v in sums.items()) if v}
    assert want and {t: m for t, m in got.items() if m is not None} == {t: m for t, m in want.items() if t in got}
