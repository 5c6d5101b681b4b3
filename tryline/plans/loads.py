"""Jobs that store what they compute in a lakehouse and return it as stored.

Each takes (spark, root) and a ``lakehouse`` folder, or makes a fresh one
under the session's checkpoint folder. Running a job again on the same
lakehouse changes nothing. ``catalog`` has the same tables as lazy DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tryline.operators import form, ingest, players, styles
from tryline.plans import catalog, flows
from tryline.schemas import BRONZE_GAME_SCHEMA, BRONZE_STAT_SCHEMA
from tryline.sources.sinks import fresh_folder, materialize, write_snapshot
from tryline.sources.tables import read_named


def _lake(spark: SparkSession, lakehouse: str | None) -> flows.Lakehouse:
    return flows.Lakehouse(lakehouse or fresh_folder(spark, "lakehouse"))


def land_raw_documents(spark: SparkSession, root: str, lakehouse: str | None = None) -> DataFrame:
    """Merges all landed pages into the raw store, partitioned by kind and season."""
    return flows.land_documents(read_named(spark, root, "fixture_docs"), read_named(spark, root, "stat_docs"),
                                _lake(spark, lakehouse))


def team_dimension(spark: SparkSession, root: str, lakehouse: str | None = None) -> DataFrame:
    """Stores the teams whose fixture pages are held."""
    return flows.write_team_table(catalog.team_dimension(spark, root), _lake(spark, lakehouse))


def bronze_games(spark: SparkSession, root: str, lakehouse: str | None = None) -> DataFrame:
    """Parses the held fixture pages and replaces their (season, source_team) slices of bronze games."""
    stored = flows.write_bronze_games(catalog.bronze_games(spark, root), _lake(spark, lakehouse))
    held = read_named(spark, root, "fixture_docs").select(F.col("path").alias("source_path")).distinct()
    return stored.join(held, "source_path", "left_semi").select(*BRONZE_GAME_SCHEMA.fieldNames())


def load_status(spark: SparkSession, root: str, lakehouse: str | None = None) -> DataFrame:
    """Labels raw stat pages loaded or missing against stored bronze, which starts from ``stat_lines``."""
    lake = _lake(spark, lakehouse)
    flows.start_bronze_stats(read_named(spark, root, "stat_lines"), lake)
    return flows.write_load_status(
        ingest.load_status(read_named(spark, root, "stat_docs"), flows.read_bronze_stats(spark, lake)), lake)


def bronze_game_stats(spark: SparkSession, root: str, lakehouse: str | None = None) -> DataFrame:
    """Loads the pending stat pages into bronze, which starts from ``stat_lines``; returns the rows added."""
    lake = _lake(spark, lakehouse)
    flows.start_bronze_stats(read_named(spark, root, "stat_lines"), lake)
    added = flows.run_stat_load(spark, read_named(spark, root, "stat_docs"), lake)
    return added.select(*BRONZE_STAT_SCHEMA.fieldNames())


def fetch_worklist(spark: SparkSession, root: str, lakehouse: str | None = None) -> DataFrame:
    """Stores the match pages still to fetch."""
    return flows.run_worklist(spark, read_named(spark, root, "fixture_docs"), read_named(spark, root, "capture_files"),
                              _lake(spark, lakehouse))


def silver_games(spark: SparkSession, root: str, lakehouse: str | None = None) -> DataFrame:
    """Stores silver games, sorted by kick-off."""
    return flows.write_silver_games(catalog.silver_games(spark, root), _lake(spark, lakehouse))


def silver_game_stats(spark: SparkSession, root: str, lakehouse: str | None = None) -> DataFrame:
    """Adds the match sides that silver stats lack."""
    return flows.append_silver_stats(catalog.silver_game_stats(spark, root), _lake(spark, lakehouse))


def quality_report(spark: SparkSession, root: str, lakehouse: str | None = None) -> DataFrame:
    """Stores the five-line report on silver games."""
    return flows.write_quality_report(catalog.quality_report(spark, root), _lake(spark, lakehouse))


def player_stats_to_silver(spark: SparkSession, root: str, lakehouse: str | None = None) -> DataFrame:
    """Player-stat pages to bronze listings, then to one silver row per player and match."""
    lake = _lake(spark, lakehouse)
    write_snapshot(players.player_stat_listings(read_named(spark, root, "team_sheets")), lake.player_listings)
    write_snapshot(players.silver_player_stats(spark.read.parquet(lake.player_listings)), lake.player_stats)
    return spark.read.parquet(lake.player_stats)


def team_sheets_to_silver(spark: SparkSession, root: str, lakehouse: str | None = None) -> DataFrame:
    """Team sheets to bronze listings, then to one silver row per player and match."""
    lake = _lake(spark, lakehouse)
    write_snapshot(players.team_sheet_listings(read_named(spark, root, "team_sheets")), lake.sheet_listings)
    write_snapshot(players.silver_team_sheets(spark.read.parquet(lake.sheet_listings)), lake.team_sheets)
    return spark.read.parquet(lake.team_sheets)


def match_identities(spark: SparkSession, root: str, lakehouse: str | None = None) -> DataFrame:
    """Stores the id of every listed match."""
    return _stored(catalog.match_identities(spark, root), _lake(spark, lakehouse).match_ids)


def listing_history(spark: SparkSession, root: str, lakehouse: str | None = None) -> DataFrame:
    """Stores the history of all listings, from all landings held; new landings extend it and may split periods."""
    return _stored(catalog.listing_history(spark, root), _lake(spark, lakehouse).listing_history)


def match_forecasts(spark: SparkSession, root: str, lakehouse: str | None = None, season: int = 2024) -> DataFrame:
    """Forecasts of a season's matches; also stores the learned weights and how well the forecasts held."""
    lake = _lake(spark, lakehouse)
    forecasts, weights = form.match_forecasts(catalog.refreshed_games(spark, root), season)
    write_snapshot(spark.createDataFrame([(season, *weights)], "season int, a double, b double, c double"), lake.forecast_weights)
    write_snapshot(form.calibration(forecasts), lake.forecast_calibration)
    return forecasts


def playing_styles(spark: SparkSession, root: str, lakehouse: str | None = None) -> DataFrame:
    """Places of all teams on three playing styles; also stores the weights of the stats in each style."""
    averages = materialize(catalog.team_averages(spark, root))
    places, weights = styles.playing_styles(averages)
    write_snapshot(styles.style_weights(spark, weights), _lake(spark, lakehouse).style_weights)
    return places


def unusual_stat_lines(spark: SparkSession, root: str, lakehouse: str | None = None) -> DataFrame:
    """How unusual every team's stats of every match are, after the held stat pages have been loaded."""
    return styles.unusual_stat_lines(catalog.stats_to_silver(spark, root, lakehouse))


def _stored(table: DataFrame, path: str) -> DataFrame:
    write_snapshot(table, path)
    return table.sparkSession.read.parquet(path)
