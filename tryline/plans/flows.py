"""The ingestion flows that write the lakehouse.

A lakehouse is a folder with these tables (Parquet):

- ``bronze/game``       bronze game rows, partitioned by season and source_team
- ``bronze/earlier_game``  game rows of earlier loads; those of slices in ``bronze/game`` no longer count
- ``bronze/game_stat``  bronze stat rows, partitioned by season
- ``silver/game``       silver games, a snapshot sorted by kick-off
- ``silver/game_stat``  silver per-side stats, appended by key
- ``bronze/player_stat``, ``bronze/team_sheet``  players as the pages list them
- ``silver/player_stat``, ``silver/team_sheet``  one row per player and match
- ``data_quality/bts_game``       the five-line silver-game report
- ``data_quality/rtb_game_stat``  the raw-to-bronze load status

Both flows are safe to rerun and to restart after a stop. The fixture flow
only parses pages whose latest landing is not yet applied (the applied
landings are kept in a table that the fixture stream shares), and
replaces just their slices; the stat flow only parses match pages absent from bronze,
and appends to silver only the keys silver lacks, recomputed from all of
bronze so a run stopped between its two appends is completed by the next.
Inputs that read a table about to be written are checkpointed first.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tryline.operators import analysis, ingest, quality, refine
from tryline.functions.columns import fixture_season, fixture_team, game_key
from tryline.operators.refine import game_order
from tryline.schemas import BRONZE_GAME_SCHEMA, BRONZE_STAT_SCHEMA, RAW_STORE_SCHEMA, SILVER_STAT_SCHEMA
from tryline.sources.sinks import append_rows, materialize, write_slices, write_snapshot
from tryline.sources.tables import latest_landing, read_table, scan_documents


def bronze_game_table_schema() -> T.StructType:
    """Stored bronze game rows: the parsed fields plus landing and load times."""
    return T.StructType(
        BRONZE_GAME_SCHEMA.fields
        + [T.StructField("captured_at", T.TimestampNTZType()), T.StructField("loaded_at", T.TimestampNTZType())]
    )


def bronze_stat_table_schema() -> T.StructType:
    """Stored bronze stat rows: the parsed fields plus the load time."""
    return T.StructType(BRONZE_STAT_SCHEMA.fields + [T.StructField("loaded_at", T.TimestampNTZType())])


@dataclass(frozen=True)
class Lakehouse:
    """Locations of the lakehouse tables under one root folder."""

    root: str

    def _p(self, rel: str) -> str:
        return f"{self.root.rstrip('/')}/{rel}"

    @property
    def bronze_games(self) -> str:
        return self._p("bronze/game")

    @property
    def earlier_games(self) -> str:
        return self._p("bronze/earlier_game")

    @property
    def bronze_stats(self) -> str:
        return self._p("bronze/game_stat")

    @property
    def silver_games(self) -> str:
        return self._p("silver/game")

    @property
    def silver_stats(self) -> str:
        return self._p("silver/game_stat")

    @property
    def game_report(self) -> str:
        return self._p("data_quality/bts_game")

    @property
    def load_status(self) -> str:
        return self._p("data_quality/rtb_game_stat")

    @property
    def applied_fixtures(self) -> str:
        return self._p("raw/applied_fixture_pages")

    @property
    def streamed_stats(self) -> str:
        return self._p("raw/streamed_stat_pages")

    @property
    def teams(self) -> str:
        return self._p("bronze/team")

    @property
    def worklist(self) -> str:
        return self._p("raw/fetch_worklist")

    @property
    def player_listings(self) -> str:
        return self._p("bronze/player_stat")

    @property
    def sheet_listings(self) -> str:
        return self._p("bronze/team_sheet")

    @property
    def player_stats(self) -> str:
        return self._p("silver/player_stat")

    @property
    def team_sheets(self) -> str:
        return self._p("silver/team_sheet")

    @property
    def stat_watch(self) -> str:
        return self._p("_streams/overdue_stat_pages")

    @property
    def match_ids(self) -> str:
        return self._p("silver/match_id")

    @property
    def listing_history(self) -> str:
        return self._p("silver/listing_history")

    @property
    def forecast_weights(self) -> str:
        return self._p("models/forecast_weights")

    @property
    def forecast_calibration(self) -> str:
        return self._p("models/forecast_calibration")

    @property
    def style_weights(self) -> str:
        return self._p("models/style_weights")

    @property
    def raw_store(self) -> str:
        return self._p("raw/documents")


def _now() -> _dt.datetime:
    return _dt.datetime.now().replace(tzinfo=None)


def read_bronze_games(spark: SparkSession, lake: Lakehouse) -> DataFrame:
    """Bronze game rows: the written slices, and the rows of earlier loads in all other slices."""
    schema = bronze_game_table_schema()
    written, earlier = read_table(spark, lake.bronze_games, schema), read_table(spark, lake.earlier_games, schema)
    if not earlier.inputFiles():
        return written
    slices = written.select(F.col("season").alias("_season"), F.col("source_team").alias("_team")).distinct()
    replaced = F.col("season").eqNullSafe(F.col("_season")) & F.col("source_team").eqNullSafe(F.col("_team"))
    return written.select(*schema.fieldNames()).unionByName(
        earlier.join(slices, replaced, "left_anti").select(*schema.fieldNames()))


def read_bronze_stats(spark: SparkSession, lake: Lakehouse) -> DataFrame:
    """Bronze stat rows, without the rows that stand for emptied seasons."""
    return read_table(spark, lake.bronze_stats, bronze_stat_table_schema()).where("match_id IS NOT NULL")


def read_silver_stats(spark: SparkSession, lake: Lakehouse) -> DataFrame:
    return read_table(spark, lake.silver_stats, SILVER_STAT_SCHEMA)


def seed_bronze_games(listed_games: DataFrame, lake: Lakehouse) -> None:
    """Starts a lakehouse from bronze game rows loaded by earlier runs.

    They are stored as one table: a folder for each of their slices would take
    far longer to write than the rows, and most slices are never replaced.
    """
    rows = listed_games.select(
        *[F.col(f.name).cast(f.dataType) for f in BRONZE_GAME_SCHEMA.fields],
        F.lit(None).cast("timestamp_ntz").alias("captured_at"),
        F.col("loaded_at").cast("timestamp_ntz"),
    )
    write_snapshot(rows, lake.earlier_games)


def start_bronze_stats(stat_lines: DataFrame, lake: Lakehouse) -> None:
    """Gives a lakehouse without bronze stat rows those loaded by earlier runs."""
    if read_bronze_stats(stat_lines.sparkSession, lake).isEmpty():
        rows = stat_lines.select(*[F.col(f.name).cast(f.dataType) for f in bronze_stat_table_schema().fields])
        rows.write.mode("overwrite").partitionBy("season").parquet(lake.bronze_stats)


def seed_bronze_stats(stat_lines: DataFrame, aliases: DataFrame, lake: Lakehouse) -> None:
    """Starts a lakehouse from bronze stat rows loaded by earlier runs, and
    the silver stats they give."""
    start_bronze_stats(stat_lines, lake)
    silver = refine.silver_game_stats(read_bronze_stats(stat_lines.sparkSession, lake), aliases)
    silver.write.mode("overwrite").parquet(lake.silver_stats)


def latest_fixture_pages(fixture_docs: DataFrame) -> DataFrame:
    """Latest landing of every tracked fixture page, with its slice and a content hash."""
    docs = fixture_docs.select("path", "content", "captured_at").where(ingest.tracked_team().isNotNull())
    return latest_landing(docs).select(
        "path", "content", "captured_at", F.md5("content").alias("content_md5"),
        fixture_season("path").alias("season"), fixture_team("path").alias("source_team"))


def fixture_pages_to_parse(latest: DataFrame, applied: DataFrame) -> DataFrame:
    """The latest landings of every page in a slice that has a changed page.

    A page has changed when its latest landing (capture time and content
    hash) differs from the one recorded as applied. Every page of a changed
    (season, source_team) slice is parsed again, so rewriting the slice
    gives what a full parse of all held pages would.
    """
    changed = latest.join(applied, ["path", "captured_at", "content_md5"], "left_anti").select(
        "season", "source_team").distinct()
    cond = latest["season"].eqNullSafe(changed["season"]) & (latest["source_team"] == changed["source_team"])
    return latest.join(changed, cond, "left_semi").select("path", "content", "captured_at")


#: Landings whose rows bronze has held; the latest of a path is the one it holds now.
APPLIED_PAGES_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("captured_at", T.TimestampNTZType()),
    T.StructField("content", T.StringType()),
])


def run_fixture_flow(spark: SparkSession, fixture_docs: DataFrame, lake: Lakehouse,
                     loaded_at: _dt.datetime | None = None) -> DataFrame:
    """Fixture pages -> bronze slices -> silver games -> quality report.

    Landings that were applied before count besides ``fixture_docs``, so an
    older landing never replaces a newer one. Returns silver games as stored.
    """
    columns = APPLIED_PAGES_SCHEMA.fieldNames()
    applied = read_table(spark, lake.applied_fixtures, APPLIED_PAGES_SCHEMA)
    latest = materialize(latest_fixture_pages(fixture_docs.select(*columns).unionByName(applied)))
    hashed = applied.select("path", "captured_at", F.md5("content").alias("content_md5"))
    pages = materialize(fixture_pages_to_parse(latest, hashed))
    if not pages.isEmpty():
        parsed = ingest.bronze_games(pages).join(
            pages.select(F.col("path").alias("source_path"), "captured_at"), "source_path")
        stamped = parsed.withColumn("loaded_at", F.lit(loaded_at or _now()).cast("timestamp_ntz"))
        write_slices(stamped.select(*bronze_game_table_schema().fieldNames()),
                     lake.bronze_games, ["season", "source_team"])
        new = latest.join(hashed, ["path", "captured_at", "content_md5"], "left_anti").select(*columns)
        append_rows(materialize(new), lake.applied_fixtures)
    silver = refine.silver_games(read_bronze_games(spark, lake))
    write_snapshot(silver, lake.silver_games, sort_by=game_order())
    stored = spark.read.parquet(lake.silver_games)
    write_snapshot(quality.quality_report(stored), lake.game_report)
    return stored


def run_stat_flow(spark: SparkSession, stat_docs: DataFrame, aliases: DataFrame, lake: Lakehouse,
                  loaded_at: _dt.datetime | None = None) -> DataFrame:
    """Reconcile -> load pending stat pages -> reconcile -> add silver keys.

    Returns silver stats as stored.
    """
    bronze = read_bronze_stats(spark, lake)
    write_snapshot(ingest.load_status(stat_docs, bronze), lake.load_status)
    new_rows = materialize(ingest.with_load_time(ingest.bronze_game_stats(stat_docs, bronze),
                                                 loaded_at or _now()))
    if not new_rows.isEmpty():
        append_rows(new_rows, lake.bronze_stats, ["season"])
    bronze = read_bronze_stats(spark, lake)
    write_snapshot(ingest.load_status(stat_docs, bronze), lake.load_status)
    missing = materialize(silver_stats_to_add(bronze, aliases, read_silver_stats(spark, lake)))
    if not missing.isEmpty():
        append_rows(missing, lake.silver_stats)
    return read_silver_stats(spark, lake)


def build_from_folder(spark: SparkSession, folder: str, aliases: DataFrame, lake: Lakehouse) -> DataFrame:
    """First full load: from a folder of raw page files to the joined team-match view.

    Reads the fixture pages under ``raw/game`` and the match-stat pages under
    ``raw/game_stat``, writes every table of both flows and the team table,
    and returns the view over the stored silver tables. Of several stat files
    of one match the greatest content counts, not the time of the file. The
    same folder again changes nothing.
    """
    # Opening many small files is slow, so each is read once for all steps.
    fixtures = materialize(scan_documents(spark, folder, under="raw/game"))
    stats = materialize(scan_documents(spark, folder, "*_game_stats.txt", under="raw/game_stat").withColumn(
        "captured_at", F.lit(None).cast("timestamp_ntz")))
    write_team_table(ingest.team_dimension(fixtures), lake)
    games = run_fixture_flow(spark, fixtures, lake)
    return analysis.team_match_view(games, run_stat_flow(spark, stats, aliases, lake))


def silver_stats_to_add(bronze: DataFrame, aliases: DataFrame, silver: DataFrame) -> DataFrame:
    """Silver stat rows for the (game_key, team) keys ``silver`` lacks.

    A match id's key is read from the id itself (names and day), so only the
    ids whose key misses a side in silver are pivoted, together with every
    other id of the same key (the least id of a key wins). The work grows
    with the new matches, not with all of bronze; the result equals pivoting
    all of bronze and keeping the missing keys.
    """
    ids = refine.match_names(bronze.where(F.col("stat").isNotNull()).select("match_id").distinct(), aliases)
    keyed = ids.where(F.col("_day").isNotNull()).select(
        "match_id", game_key(F.col("_home"), F.col("_away"), F.col("_day")).alias("game_key"))
    sides = keyed.select("game_key").distinct().select(
        "game_key", F.explode(F.array(F.lit("Home"), F.lit("Away"))).alias("team"))
    lacking = sides.join(silver.select("game_key", "team"), ["game_key", "team"], "left_anti").select(
        "game_key").distinct()
    wanted = keyed.join(lacking, "game_key", "left_semi").select("match_id")
    candidates = refine.silver_game_stats(bronze.join(wanted, "match_id", "left_semi"), aliases)
    return candidates.join(silver.select("game_key", "team"), ["game_key", "team"], "left_anti").select(
        *SILVER_STAT_SCHEMA.fieldNames())


def land_documents(fixture_docs: DataFrame, stat_docs: DataFrame, lake: Lakehouse) -> DataFrame:
    """Merges landings into the raw document store, partitioned by kind and season.

    A later landing of a page replaces the stored one; pages that the input
    does not mention stay. Only the (kind, season) partitions in the input
    are rewritten. ``landings`` is the greatest number of landings that one
    input held, so the same input again changes nothing. Returns the store as
    written.
    """
    from tryline.sources.tables import land_raw_documents

    columns = RAW_STORE_SCHEMA.fieldNames()
    landed = land_raw_documents(fixture_docs, stat_docs).select(*columns)
    store = read_table(landed.sparkSession, lake.raw_store, RAW_STORE_SCHEMA).select(*columns)
    slices = landed.select(F.col("kind").alias("_kind"), F.col("season").alias("_season")).distinct()
    stored = store.join(slices, (F.col("kind") == F.col("_kind")) & F.col("season").eqNullSafe(F.col("_season")), "left_semi")
    merged = landed.unionByName(stored).groupBy("kind", "path", "season").agg(
        F.max(F.struct("captured_at", "content")).alias("latest"), F.max("landings").alias("landings"))
    merged = materialize(merged.select("kind", "path", "season", "latest.*", "landings").select(*columns))
    write_slices(merged, lake.raw_store, ["kind", "season"])
    return read_table(landed.sparkSession, lake.raw_store, RAW_STORE_SCHEMA).select(*columns)


def run_worklist(spark: SparkSession, fixture_docs: DataFrame, capture_files: DataFrame,
                 lake: Lakehouse) -> DataFrame:
    """Writes the fetch work list as a snapshot and returns it as stored."""
    links = ingest.extract_match_links(fixture_docs)
    write_snapshot(ingest.fetch_worklist(links, capture_files), lake.worklist)
    return spark.read.parquet(lake.worklist)


def write_team_table(teams: DataFrame, lake: Lakehouse) -> DataFrame:
    """Replaces the bronze team table; returns it as stored."""
    write_snapshot(teams, lake.teams)
    return teams.sparkSession.read.parquet(lake.teams)


def write_bronze_games(rows: DataFrame, lake: Lakehouse, loaded_at: _dt.datetime | None = None) -> DataFrame:
    """Replaces the bronze slices present in ``rows``; returns bronze as stored."""
    stamped = rows.withColumn("captured_at", F.lit(None).cast("timestamp_ntz")) if "captured_at" not in rows.columns \
        else rows
    stamped = stamped.withColumn("loaded_at", F.lit(loaded_at or _now()).cast("timestamp_ntz"))
    write_slices(stamped.select(*bronze_game_table_schema().fieldNames()), lake.bronze_games,
                 ["season", "source_team"])
    return read_bronze_games(rows.sparkSession, lake)


def write_load_status(status: DataFrame, lake: Lakehouse) -> DataFrame:
    """Replaces the load status table; returns it as stored."""
    status = materialize(status)
    write_snapshot(status, lake.load_status)
    return status.sparkSession.read.parquet(lake.load_status)


def run_stat_load(spark: SparkSession, stat_docs: DataFrame, lake: Lakehouse,
                  loaded_at: _dt.datetime | None = None) -> DataFrame:
    """Reconcile, append the pending pages' rows to bronze, reconcile again.

    Returns the rows this run appended.
    """
    write_load_status(ingest.load_status(stat_docs, read_bronze_stats(spark, lake)), lake)
    new_rows = materialize(ingest.with_load_time(
        ingest.bronze_game_stats(stat_docs, read_bronze_stats(spark, lake)), loaded_at or _now()))
    if not new_rows.isEmpty():
        append_rows(new_rows, lake.bronze_stats, ["season"])
    write_load_status(ingest.load_status(stat_docs, read_bronze_stats(spark, lake)), lake)
    return new_rows


def write_silver_games(games: DataFrame, lake: Lakehouse) -> DataFrame:
    """Replaces silver games with a snapshot sorted by kick-off; returns it as stored."""
    write_snapshot(games, lake.silver_games, sort_by=game_order())
    return games.sparkSession.read.parquet(lake.silver_games)


def append_silver_stats(stats: DataFrame, lake: Lakehouse) -> DataFrame:
    """Appends the (game_key, team) keys silver stats lack; returns silver as stored."""
    spark = stats.sparkSession
    current = read_silver_stats(spark, lake)
    missing = materialize(stats.join(current.select("game_key", "team"), ["game_key", "team"], "left_anti")
                          .select(*SILVER_STAT_SCHEMA.fieldNames()))
    if not missing.isEmpty():
        append_rows(missing, lake.silver_stats)
    return read_silver_stats(spark, lake)


def write_quality_report(report: DataFrame, lake: Lakehouse) -> DataFrame:
    """Replaces the silver-game quality report; returns it as stored."""
    write_snapshot(report, lake.game_report)
    return report.sparkSession.read.parquet(lake.game_report)
