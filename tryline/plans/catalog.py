"""Table-level entry points: each job reads its tables from a lakehouse folder.

``root`` is a folder holding one ``{name}.parquet`` per table: the landed
pages (``fixture_docs``, ``stat_docs``, ``team_sheets``), the capture-folder listing
(``capture_files``), the bronze rows of earlier runs (``listed_games``,
``stat_lines``) and the slug-to-name map (``team_aliases``). Every function
returns a lazy DataFrame over the whole tables; only the few noted ones run
a small job to resolve a default parameter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tryline.functions.columns import fixture_season, fixture_team
from tryline.operators import analysis, form, identity, ingest, players, quality, ratings, refine
from tryline.schemas import DEFAULT_TEAM
from tryline.sources.sinks import materialize
from tryline.sources.tables import land_raw_documents as _land, read_named


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_named(spark, root, name)


# --- raw and bronze -------------------------------------------------------


def land_raw_documents(spark: SparkSession, root: str) -> DataFrame:
    """Latest landing of every fixture and stat page, with its landing count."""
    return _land(_t(spark, root, "fixture_docs"), _t(spark, root, "stat_docs"))


def team_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Teams whose fixture pages are held."""
    return ingest.team_dimension(_t(spark, root, "fixture_docs"))


def bronze_games(spark: SparkSession, root: str) -> DataFrame:
    """Bronze game rows parsed from the latest landing of each fixture page."""
    return ingest.bronze_games(_t(spark, root, "fixture_docs"))


def load_status(spark: SparkSession, root: str) -> DataFrame:
    """Raw stat pages labelled loaded or missing against bronze."""
    return ingest.load_status(_t(spark, root, "stat_docs"), _t(spark, root, "stat_lines"))


def load_progress(spark: SparkSession, root: str) -> DataFrame:
    """Loaded and waiting stat pages per season."""
    return ingest.load_progress(load_status(spark, root))


def bronze_game_stats(spark: SparkSession, root: str) -> DataFrame:
    """New bronze stat rows from the stat pages not yet in bronze."""
    return ingest.bronze_game_stats(_t(spark, root, "stat_docs"), _t(spark, root, "stat_lines"))


def stat_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Loaded match stats that the site has corrected since."""
    return ingest.stat_corrections(_t(spark, root, "stat_docs"), _t(spark, root, "stat_lines"))


def extract_fragments(spark: SparkSession, root: str) -> DataFrame:
    """Fixture-list and match-stat sections of every held page."""
    return ingest.document_fragments(_t(spark, root, "fixture_docs"), _t(spark, root, "stat_docs"))


def extract_match_links(spark: SparkSession, root: str) -> DataFrame:
    """Date key and detail link of every listed match."""
    return ingest.extract_match_links(_t(spark, root, "fixture_docs"))


def detect_season(spark: SparkSession, root: str) -> DataFrame:
    """Season of each held fixture page from the dates it lists."""
    return ingest.detect_season(_t(spark, root, "fixture_docs"))


def fetch_worklist(spark: SparkSession, root: str) -> DataFrame:
    """Match pages still to fetch, per capture and artifact kind."""
    links = ingest.extract_match_links(_t(spark, root, "fixture_docs"))
    return ingest.fetch_worklist(links, _t(spark, root, "capture_files"))


def stat_capture_lag(spark: SparkSession, root: str) -> DataFrame:
    """Days from match day to the first capture of its stat page, per season."""
    return ingest.stat_capture_lag(_t(spark, root, "stat_docs"))


def artifact_count_audit(spark: SparkSession, root: str, n: int = 24) -> DataFrame:
    """Captures holding exactly ``n`` distinct artifact kinds."""
    return ingest.artifact_count_audit(_t(spark, root, "capture_files"), n)


def matches_with_artifact(spark: SparkSession, root: str, kind: str = "carries") -> DataFrame:
    """Captures holding one kind of artifact."""
    return ingest.matches_with_artifact(_t(spark, root, "capture_files"), kind)


def artifact_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Captures per artifact kind, and in all."""
    return ingest.artifact_coverage(_t(spark, root, "capture_files"))


# --- silver ---------------------------------------------------------------


def silver_games(spark: SparkSession, root: str) -> DataFrame:
    """Typed, keyed, deduplicated games from the stored bronze rows."""
    return refine.silver_games(_t(spark, root, "listed_games"))


def silver_game_stats(spark: SparkSession, root: str) -> DataFrame:
    """Typed per-side stats from the stored bronze stat rows."""
    return refine.silver_game_stats(_t(spark, root, "stat_lines"), _t(spark, root, "team_aliases"))


def silver_player_stats(spark: SparkSession, root: str) -> DataFrame:
    """All player stats of every player and match, from the player-stat pages."""
    return players.silver_player_stats(players.player_stat_listings(_t(spark, root, "team_sheets")))


def silver_team_sheets(spark: SparkSession, root: str) -> DataFrame:
    """Shirt, substitutions, tries and yellow cards of every player and match, from the team sheets."""
    return players.silver_team_sheets(players.team_sheet_listings(_t(spark, root, "team_sheets")))


def team_match_view(spark: SparkSession, root: str, team: str | None = None) -> DataFrame:
    """Silver games joined with silver stats, one row per match and team."""
    return analysis.team_match_view(silver_games(spark, root), silver_game_stats(spark, root), team)


def preview_games(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """First silver games in kick-off order."""
    return refine.preview_games(silver_games(spark, root), n)


# --- quality ---------------------------------------------------------------


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Five-line quality report on silver games."""
    return quality.quality_report(silver_games(spark, root))


def check_empty_venue(spark: SparkSession, root: str) -> DataFrame:
    """Silver games whose venue is exactly the empty string."""
    return quality.check_empty_venue(silver_games(spark, root))


def check_same_teams(spark: SparkSession, root: str) -> DataFrame:
    """Silver games in which a team is recorded as playing itself."""
    return quality.check_same_teams(silver_games(spark, root))


def check_invalid_draws(spark: SparkSession, root: str) -> DataFrame:
    """Silver games with level scores whose result is not 'draw'."""
    return quality.check_invalid_draws(silver_games(spark, root))


def check_duplicates(spark: SparkSession, root: str, keys: list[str] | None = None) -> DataFrame:
    """Match keys (or other ``keys``) held by more than one silver game row."""
    return quality.check_duplicates(silver_games(spark, root), keys)


def check_missing_values(spark: SparkSession, root: str) -> DataFrame:
    """Missing values per column of silver games."""
    return quality.check_missing_values(silver_games(spark, root))


def stat_missing_values(spark: SparkSession, root: str) -> DataFrame:
    """Missing values per column of silver stats: which labels the pages lack."""
    return quality.check_missing_values(silver_game_stats(spark, root))


def quality_by_season(spark: SparkSession, root: str) -> DataFrame:
    """The silver-game checks counted per season."""
    return quality.quality_by_season(silver_games(spark, root))


# --- analyses --------------------------------------------------------------


def _pair(spark: SparkSession, root: str, team_a: str, team_b: str | None):
    games = silver_games(spark, root)
    if team_b is None:
        team_b = analysis.most_frequent_opponent(games, team_a)
    return games, team_b


def _pair_view(spark: SparkSession, root: str, team_a: str, team_b: str | None):
    """The view restricted to one pair's matches, with the opponent resolved.

    The pair filter is applied to games before the join, where it reaches
    the bronze scan, and stats are restricted to the pair's team names
    before their pivot.
    """
    games, team_b = _pair(spark, root, team_a, team_b)
    games = games.where(analysis.pair_filter(team_a, team_b))
    stats = refine.silver_game_stats(_t(spark, root, "stat_lines"), _t(spark, root, "team_aliases"),
                                     teams=[t for t in (team_a, team_b) if t is not None])
    return analysis.team_match_view(games, stats), team_b


def _team_view(spark: SparkSession, root: str, team: str):
    """The view restricted to one team's matches, filtered before the stat pivot."""
    stats = refine.silver_game_stats(_t(spark, root, "stat_lines"), _t(spark, root, "team_aliases"),
                                     teams=[team], either_side=True)
    return analysis.team_match_view(silver_games(spark, root), stats, team)


def head_to_head_comparison(spark: SparkSession, root: str, team_a: str = DEFAULT_TEAM,
                            team_b: str | None = None, since=analysis.DEFAULT_SINCE) -> DataFrame:
    """How two teams compare, stat by stat, in their matches since a day.

    ``team_b`` defaults to the name that most often faces ``team_a``.
    """
    view, team_b = _pair_view(spark, root, team_a, team_b)
    return analysis.head_to_head_comparison(view, team_a, team_b, since)


def stat_comparison(spark: SparkSession, root: str, team_a: str = DEFAULT_TEAM, team_b: str | None = None) -> DataFrame:
    """Average match stats of two teams side by side, over all their matches against each other."""
    view, team_b = _pair_view(spark, root, team_a, team_b)
    return analysis.stat_comparison(view, team_a, team_b)


def head_to_head_all_opponents(spark: SparkSession, root: str, team: str = DEFAULT_TEAM,
                               since=None) -> DataFrame:
    """The head-to-head comparison of one team against every opponent."""
    return analysis.head_to_head_all_opponents(_team_view(spark, root, team), team, since)


def result_counts(spark: SparkSession, root: str, team_a: str = DEFAULT_TEAM,
                  team_b: str | None = None, since=None) -> DataFrame:
    """How often each result occurred between two teams, most frequent first."""
    view, team_b = _pair_view(spark, root, team_a, team_b)
    return analysis.result_counts(view, team_a, team_b, since)


def win_counts(spark: SparkSession, root: str, team_a: str = DEFAULT_TEAM, team_b: str | None = None,
               teams: list[str] | None = None, since=None) -> DataFrame:
    """Wins of each named team in the matches between two teams."""
    view, team_b = _pair_view(spark, root, team_a, team_b)
    return analysis.win_counts(view, team_a, team_b, teams, since)


def correlation_matrix(spark: SparkSession, root: str, team_a: str = DEFAULT_TEAM,
                       team_b: str | None = None) -> DataFrame:
    """Pearson matrix of twelve stats of team_b's rows against team_a."""
    view, team_b = _pair_view(spark, root, team_a, team_b)
    return analysis.correlation_matrix(view, team_a, team_b)


def team_averages(spark: SparkSession, root: str) -> DataFrame:
    """Mean of every integer stat per team."""
    return analysis.team_averages(team_match_view(spark, root))


def team_season_averages(spark: SparkSession, root: str) -> DataFrame:
    """Mean of every integer stat per team and season."""
    return analysis.team_season_averages(team_match_view(spark, root))


def opponent_profile(spark: SparkSession, root: str, team: str = DEFAULT_TEAM, year: int = 2023) -> DataFrame:
    """Each opponent's tackling against one team in one calendar year."""
    return analysis.opponent_profile(_team_view(spark, root, team), team, year)


def opponent_profiles_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Opponent tackling profiles for every team and year."""
    return analysis.opponent_profiles_by_year(team_match_view(spark, root))


def linear_fit(spark: SparkSession, root: str, team: str = DEFAULT_TEAM) -> DataFrame:
    """Least-squares line of territory on total kicks for one team."""
    return analysis.linear_fit(_team_view(spark, root, team), team)


def fit_band(spark: SparkSession, root: str, team: str = DEFAULT_TEAM, level: float = 0.95, resamples: int = 1000) -> DataFrame:
    """Confidence band around one team's kicks-territory line at each observed kick count.

    It comes from lines through resampled matches; with ``resamples`` 0, from the t distribution.
    """
    view = _team_view(spark, root, team)
    return analysis.bootstrap_band(view, team, level, resamples) if resamples else analysis.fit_band(view, team, level)


def kicks_territory_fit_by_team(spark: SparkSession, root: str) -> DataFrame:
    """The kicks-territory line for every team."""
    return analysis.kicks_territory_fit_by_team(team_match_view(spark, root))


def correlation_by_team(spark: SparkSession, root: str) -> DataFrame:
    """The twelve-stat Pearson matrix for every team."""
    return analysis.correlation_by_team(team_match_view(spark, root))


def all_pairs_head_to_head(spark: SparkSession, root: str, since=None) -> DataFrame:
    """Matches, wins and draws of every pair of teams that met."""
    return analysis.all_pairs_head_to_head(silver_games(spark, root), since)


def team_season_records(spark: SparkSession, root: str) -> DataFrame:
    """Played, won, drawn and lost per team and season."""
    return analysis.team_season_records(silver_games(spark, root))


def team_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Ratings of all teams of each season by results and strength of opponents; runs jobs until they settle."""
    return ratings.team_ratings(silver_games(spark, root))


def player_season_totals(spark: SparkSession, root: str) -> DataFrame:
    """Season record of every player: appearances, starts, minutes, tries, carries, metres and tackles."""
    return players.player_season_totals(silver_team_sheets(spark, root), silver_player_stats(spark, root),
                                        _t(spark, root, "team_aliases"))


# --- matches across pages and time ----------------------------------------


def refreshed_games(spark: SparkSession, root: str) -> DataFrame:
    """Silver games after the held fixture pages have replaced their slices of the stored bronze rows; runs a job to read the pages."""
    # Next to the stored rows, pages look small to Spark, which would leave their slow reading to one task.
    parsed = materialize(ingest.bronze_games(_t(spark, root, "fixture_docs")))
    owners = _t(spark, root, "fixture_docs").select("path").distinct().where(ingest.tracked_team().isNotNull())
    slices = owners.select(fixture_season("path").alias("_season"), fixture_team("path").alias("_team")).distinct()
    listed = _t(spark, root, "listed_games")
    kept = listed.join(slices, F.col("season").eqNullSafe(F.col("_season")) & (F.col("source_team") == F.col("_team")), "left_anti")
    return refine.silver_games(kept.select(*parsed.columns).unionByName(parsed))


def team_form(spark: SparkSession, root: str) -> DataFrame:
    """How each team did in its last five matches before every match it played."""
    return form.team_form(refreshed_games(spark, root))


def _listings(spark: SparkSession, root: str) -> DataFrame:
    listed = _t(spark, root, "listed_games").select("date", "home_team", "away_team")
    return listed.unionByName(identity.latest_listings(_t(spark, root, "latest_docs")))


def team_name_matches(spark: SparkSession, root: str) -> DataFrame:
    """The team meant by each name on the pages, misspelt ones included; runs jobs to search the names."""
    names = _listings(spark, root).select(F.explode(F.array("home_team", "away_team")).alias("name"))
    return identity.team_name_matches(names, identity.known_teams(_t(spark, root, "listed_games"), _t(spark, root, "team_aliases")))


def match_identities(spark: SparkSession, root: str) -> DataFrame:
    """One id for each real match, however its listings spell, date or order it; runs jobs to search the names."""
    return identity.match_identities(_listings(spark, root), team_name_matches(spark, root))


def listing_history(spark: SparkSession, root: str) -> DataFrame:
    """What every listed match showed, and from when to when."""
    return identity.listing_history(_t(spark, root, "fixture_docs").unionByName(_t(spark, root, "latest_docs")))


# --- flows ------------------------------------------------------------------


def fixtures_to_silver(spark: SparkSession, root: str, lakehouse: str | None = None) -> DataFrame:
    """The fixture flow on a lakehouse started from the stored bronze rows.

    With no ``lakehouse`` folder a fresh one is made under the session's
    checkpoint folder and seeded from ``listed_games``; then the held
    fixture pages are parsed into bronze slices, silver games rebuilt and
    the quality report written. Returns silver games as stored.
    """
    from tryline.plans import flows
    from tryline.sources.sinks import fresh_folder

    lake = flows.Lakehouse(lakehouse or fresh_folder(spark, "lakehouse"))
    if lakehouse is None:
        flows.seed_bronze_games(_t(spark, root, "listed_games"), lake)
    return flows.run_fixture_flow(spark, _t(spark, root, "fixture_docs"), lake)


def stats_to_silver(spark: SparkSession, root: str, lakehouse: str | None = None) -> DataFrame:
    """The stat flow on a lakehouse started from the stored bronze stat rows.

    With no ``lakehouse`` folder a fresh one is made under the session's
    checkpoint folder and seeded from ``stat_lines`` and the silver stats
    they give; then pending stat pages are loaded and silver completed.
    Returns silver stats as stored.
    """
    from tryline.plans import flows
    from tryline.sources.sinks import fresh_folder

    aliases = _t(spark, root, "team_aliases")
    lake = flows.Lakehouse(lakehouse or fresh_folder(spark, "lakehouse"))
    if lakehouse is None:
        flows.seed_bronze_stats(_t(spark, root, "stat_lines"), aliases, lake)
    return flows.run_stat_flow(spark, _t(spark, root, "stat_docs"), aliases, lake)


# --- streams ----------------------------------------------------------------


def overdue_stat_pages(spark: SparkSession, root: str, days: int = 7, lakehouse: str | None = None) -> DataFrame:
    """Runs the watch for missing stat pages over all landings until caught up; returns the matches overdue then."""
    from tryline.plans import flows
    from tryline.sources.sinks import fresh_folder
    from tryline.streaming import documents, overdue

    watch = overdue.Watch(flows.Lakehouse(lakehouse or fresh_folder(spark, "lakehouse")).stat_watch, days)
    sheets, pages = (documents.landing_stream(spark, f"{root}/{t}.parquet*") for t in ("team_sheets", "stat_docs"))
    overdue.start_watch(sheets, pages, watch).awaitTermination()
    return watch.overdue(spark)


def stream_fixture_documents(spark: SparkSession, root: str, lakehouse: str | None = None) -> DataFrame:
    """Runs the fixture-page stream over the landed pages until caught up.

    Landings are read as a stream from ``fixture_docs``; the stream's
    checkpoint lives in the lakehouse folder. Returns bronze game rows.
    """
    from tryline.plans import flows
    from tryline.schemas import BRONZE_GAME_SCHEMA
    from tryline.sources.sinks import fresh_folder
    from tryline.streaming import documents

    lake = flows.Lakehouse(lakehouse or fresh_folder(spark, "lakehouse"))
    landings = documents.landing_stream(spark, f"{root}/fixture_docs.parquet*")
    query = documents.start_fixture_stream(landings, lake, f"{lake.root}/_streams/fixtures")
    query.awaitTermination()
    return flows.read_bronze_games(spark, lake).select(*BRONZE_GAME_SCHEMA.fieldNames())


def stream_stat_documents(spark: SparkSession, root: str, lakehouse: str | None = None) -> DataFrame:
    """Runs the stat-page stream over the landed pages until caught up.

    Bronze starts from ``stat_lines``; returns the rows the stream appended.
    """
    from tryline.plans import flows
    from tryline.schemas import BRONZE_STAT_SCHEMA
    from tryline.sources.sinks import fresh_folder
    from tryline.streaming import documents

    stat_lines = _t(spark, root, "stat_lines")
    lake = flows.Lakehouse(lakehouse or fresh_folder(spark, "lakehouse"))
    flows.start_bronze_stats(stat_lines, lake)
    landings = documents.landing_stream(spark, f"{root}/stat_docs.parquet*")
    query = documents.start_stat_stream(landings, lake, f"{lake.root}/_streams/stats")
    query.awaitTermination()
    loaded = flows.read_bronze_stats(spark, lake).join(stat_lines.select("match_id").distinct(), "match_id", "left_anti")
    return loaded.select(*BRONZE_STAT_SCHEMA.fieldNames())
