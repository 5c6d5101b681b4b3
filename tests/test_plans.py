"""Plan shape: filters reach the scan, Python runs only in page reading,
and per-team statistics aggregate map-side instead of windowing a hot key."""

from __future__ import annotations

import contextlib
import io

from conftest import data_dir

from tryline.operators import analysis, refine
from tryline.plans import catalog
from tryline.sources.tables import read_named


def _explain(df, mode: str) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def plan_text(df) -> str:
    """The physical plan as printed by ``explain``."""
    text = _explain(df, "simple")
    return text


def optimized_text(df) -> str:
    """The optimized logical plan as printed by ``explain``."""
    text = _explain(df, "extended")
    return text.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]


def test_pair_filter_reaches_the_bronze_scan(spark):
    # Print scan metadata in full: pushed filters are otherwise cut at 100 characters.
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    root = data_dir("sf0.001")
    games = refine.silver_games(read_named(spark, root, "listed_games"))
    view = analysis.team_match_view(games.where(analysis.pair_filter("Kestrel Bay", "Gorvath")),
                                    refine.silver_game_stats(read_named(spark, root, "stat_lines"),
                                                             read_named(spark, root, "team_aliases")))
    text = plan_text(view)
    scan = [line for line in text.splitlines() if "FileScan parquet" in line and "listed_games" in line][0]
    assert "PushedFilters" in scan and "Kestrel Bay" in scan


def test_only_page_reading_runs_python(spark):
    root = data_dir("sf0.001")
    for name in ["silver_games", "silver_game_stats", "team_match_view", "quality_report",
                 "load_status", "artifact_coverage", "correlation_by_team"]:
        text = plan_text(getattr(catalog, name)(spark, root))
        assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text and "MapInArrow" not in text, name
    text = plan_text(catalog.bronze_games(spark, root))
    assert "MapInArrow" in text or "PythonMapInArrow" in text


def test_per_team_statistics_do_not_window_by_team(spark):
    root = data_dir("sf0.001")
    for name in ["team_averages", "opponent_profiles_by_year", "correlation_by_team",
                 "team_season_records", "kicks_territory_fit_by_team", "head_to_head_all_opponents"]:
        text = optimized_text(getattr(catalog, name)(spark, root))
        assert "Window" not in text, name


def test_latest_landing_is_an_aggregate_with_partial_combining(spark):
    root = data_dir("sf0.001")
    text = plan_text(catalog.land_raw_documents(spark, root))
    assert "Window" not in text
    assert "partial_max" in text


def test_scan_reads_only_needed_columns(spark):
    root = data_dir("sf0.001")
    text = plan_text(catalog.team_dimension(spark, root))
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<path:string>" in scan


def test_pair_questions_restrict_stats_before_the_pivot(spark):
    root = data_dir("sf0.001")
    text = plan_text(catalog.head_to_head_comparison(spark, root, "Kestrel Bay", "Gorvath"))
    lines = text.splitlines()
    semi = [i for i, line in enumerate(lines) if "LeftSemi" in line]
    pivot = [i for i, line in enumerate(lines) if "first_load" in line]
    assert semi and pivot
    # The semi-join sits below (later in the printed tree than) the pivot aggregation.
    assert max(semi) > min(pivot)


def test_the_band_reads_its_view_once(spark):
    view = spark.read.parquet(f"{data_dir('sf0.001')}/listed_games.parquet").selectExpr(
        "source_team AS team", "ordinal AS total_kicks", "season AS territory_percent")
    assert plan_text(analysis.fit_band(view)).count("FileScan parquet") == 1


def test_the_stat_pivot_keeps_few_sums_for_each_row(spark):
    text = plan_text(catalog.silver_game_stats(spark, data_dir("sf0.001")))
    assert text.count("partial_min(") < 10
