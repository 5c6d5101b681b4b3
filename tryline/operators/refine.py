"""Bronze to silver: typed, keyed and deduplicated games and per-side stats.

Both silver tables share one match key: the MD5 of the two team names in
binary order and the match day, so a match keys the same whichever team
hosted it and whichever page listed it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tryline.functions.columns import (
    compact_date,
    date_from_parts,
    date_parts,
    game_key,
    kickoff_from_parts,
    parse_int_text,
    point_difference,
    slug_to_name,
    split_match_id,
    stat_column_for_label,
    strip_chars,
    time_parts,
)
from tryline.schemas import SILVER_GAME_COLUMNS, SILVER_STAT_COLUMNS, STAT_COLUMNS, STAT_RULES


def silver_games(bronze: DataFrame) -> DataFrame:
    """Types, keys and deduplicates bronze fixture rows.

    Marker rows of empty pages are dropped, the date and kick-off are parsed
    zone-free, scores become ints, and identical rows collapse to one, which
    merges a match listed on both teams' pages. Lineage columns are dropped
    before the deduplication so they cannot keep copies apart.
    """
    rows = bronze.where(F.col("parse_error").isNull() | (F.col("parse_error") != "no_records"))
    split = rows.select(
        date_parts("date").alias("_dp"), time_parts("time").alias("_tp"), "venue", "home_team", "away_team",
        parse_int_text("home_score").alias("home_score"),
        parse_int_text("away_score").alias("away_score"), "result",
    )
    typed = split.select(date_from_parts("_dp").alias("date"), "*")
    out = typed.select(
        "date", "venue", "home_team", "away_team", "home_score", "away_score", "result",
        kickoff_from_parts("date", "_tp").alias("datetime"),
        point_difference("home_score", "away_score").alias("point_difference"),
        game_key("home_team", "away_team", "date").alias("game_key"),
    )
    return out.select(*SILVER_GAME_COLUMNS).distinct()


def game_order() -> list:
    """Kick-off order: datetime, game_key, then the other columns in table order; NULLs first.

    The other columns also let a sort spread the games without a readable date over many tasks.
    """
    rest = [c for c in SILVER_GAME_COLUMNS if c not in ("datetime", "game_key")]
    return [F.col(c).asc_nulls_first() for c in ["datetime", "game_key", *rest]]


def order_games(games: DataFrame) -> DataFrame:
    """Games in kick-off order (NULL kick-offs first), ties by key."""
    return games.orderBy(*game_order())


def preview_games(games: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` games in kick-off order, numbered from 1.

    The limit is a top-k (each partition keeps its best n).
    """
    order = game_order()
    top = games.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *SILVER_GAME_COLUMNS)


def team_names(aliases: DataFrame) -> DataFrame:
    """Slug-to-name map: the least non-NULL name of each slug."""
    return aliases.where(F.col("name").isNotNull()).groupBy("slug").agg(F.min("name").alias("name"))


def _clean(col: F.Column, rule: str) -> F.Column:
    if rule == "text":
        return col
    if rule == "percent":
        col = strip_chars(col, "%")
    elif rule == "metres":
        col = strip_chars(col, "m")
    return parse_int_text(col)


def unpivot_sides(bronze_stats: DataFrame) -> DataFrame:
    """Home and away values as rows tagged 'Home' and 'Away' (NULL values kept)."""
    return bronze_stats.unpivot(
        ["match_id", "ordinal", "stat"], ["home_team_stat", "away_team_stat"], "side", "value"
    ).select("match_id", "ordinal", "stat",
             F.when(F.col("side") == "home_team_stat", F.lit("Home")).otherwise(F.lit("Away")).alias("team"),
             "value")


def match_names(rows: DataFrame, aliases: DataFrame) -> DataFrame:
    """Adds the match day and the two team names read from ``match_id``.

    Names come from the alias map (the least non-NULL name of a slug), else
    from the slug itself. The alias map is a small fixed table, which
    Spark's size-checked planning broadcasts.
    """
    home_slug, away_slug, day_text = split_match_id("match_id")
    day = compact_date(day_text)
    names = team_names(aliases)
    hn = names.select(F.col("slug").alias("_hs"), F.col("name").alias("_hn"))
    an = names.select(F.col("slug").alias("_as"), F.col("name").alias("_an"))
    keyed = (
        rows.select("*", home_slug.alias("_hs"), away_slug.alias("_as"), day.alias("_day"))
        .join(hn, "_hs", "left")
        .join(an, "_as", "left")
    )
    return keyed.select(
        *rows.columns, "_day",
        F.coalesce(F.col("_hn"), slug_to_name("_hs")).alias("_home"),
        F.coalesce(F.col("_an"), slug_to_name("_as")).alias("_away"),
    )


def stack_sides(bronze_stats: DataFrame) -> DataFrame:
    """The home and the away projection of stat rows, stacked by position."""
    home = bronze_stats.select("match_id", "ordinal", "stat", F.lit("Home").alias("team"),
                               F.col("home_team_stat").alias("value"))
    away = bronze_stats.select("match_id", "ordinal", "stat", F.lit("Away").alias("team"),
                               F.col("away_team_stat").alias("value"))
    return home.union(away)


def silver_game_stats(bronze_stats: DataFrame, aliases: DataFrame, teams: list[str] | None = None,
                      either_side: bool = False) -> DataFrame:
    """Pivots bronze stat rows into typed per-side rows keyed like silver games.

    Per match id only the earliest load counts. One aggregation over match
    id and catalogue column computes, for each side, the least (load time,
    ordinal, value) among the rows whose label names that column, a non-NULL
    value ranking before NULL. It combines map-side, so it stays balanced
    when one match holds many copies. A second one gathers the columns of a
    match and its earliest load time; a value is kept only when it comes
    from that load. The two sides then become two rows, texts are
    cleaned and typed, and each (game_key, team) keeps the least match id.

    With ``teams`` only matches between those names are pivoted (or, with
    ``either_side``, matches with one of them on either side): the names
    are read from the match id before the aggregation, so a question about
    one pair or one team never pivots the whole table.
    """
    lines = bronze_stats.where(F.col("stat").isNotNull())
    if teams is not None:
        named = match_names(lines.select("match_id").distinct(), aliases)
        home_in, away_in = F.col("_home").isin(teams), F.col("_away").isin(teams)
        wanted = named.where((home_in | away_in) if either_side else (home_in & away_in)).select("match_id")
        lines = lines.join(wanted, "match_id", "left_semi")
    lines = lines.select(
        "match_id", "loaded_at", "ordinal",
        stat_column_for_label("stat").alias("column"),
        "home_team_stat", "away_team_stat",
    )
    def least(value: str) -> F.Column:
        return F.min(F.struct("loaded_at", "ordinal", F.col(value).isNull().alias("missing"), F.col(value).alias("value")))

    known = F.when(F.col("column").isin(STAT_COLUMNS), F.col("column"))
    per_stat = lines.withColumn("column", known).groupBy("match_id", "column").agg(
        F.min("loaded_at").alias("load"), least("home_team_stat").alias("h"), least("away_team_stat").alias("a"))
    named_stat = F.when(F.col("column").isNotNull(), F.struct("column", F.struct("h", "a")))
    per_match = per_stat.groupBy("match_id").agg(
        F.min("load").alias("first_load"), F.map_from_entries(F.collect_list(named_stat)).alias("stats"))

    def side_struct(side: str, label: str) -> F.Column:
        picked = [F.col("stats")[c][side] for c in STAT_COLUMNS]
        fields = [F.when(p["loaded_at"] == F.col("first_load"), p["value"]).alias(c) for c, p in zip(STAT_COLUMNS, picked)]
        return F.struct(F.lit(label).alias("team"), *fields)

    sides = per_match.select(
        "match_id",
        F.explode(F.array(side_struct("h", "Home"), side_struct("a", "Away"))).alias("s"),
    ).select("match_id", "s.*")
    keyed = match_names(sides, aliases).where(F.col("_day").isNotNull())
    typed = keyed.select(
        "match_id", "team",
        *[_clean(F.col(c), STAT_RULES[c]).alias(c) for c in STAT_COLUMNS],
        game_key(F.col("_home"), F.col("_away"), F.col("_day")).alias("game_key"),
    )
    best = typed.groupBy("game_key", "team").agg(
        F.min(F.struct("match_id", *STAT_COLUMNS)).alias("_b"))
    return best.select("team", *[F.col(f"_b.{c}").alias(c) for c in STAT_COLUMNS], "game_key").select(
        *SILVER_STAT_COLUMNS)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the silver tables hold; tests compare
# the DataFrame jobs above with it over the same tables.
# ---------------------------------------------------------------------------

_MONTH_CASE = "CASE lower({m}) " + " ".join(
    f"WHEN '{name}' THEN {i} WHEN '{name[:3]}' THEN {i}"
    for i, name in enumerate(
        ["january", "february", "march", "april", "may", "june", "july",
         "august", "september", "october", "november", "december"], start=1)
) + " END"

_DATE_RE = r"^\s*\S+\s+([0-9]{1,2})\s+([A-Za-z]+),\s*([0-9]{4})"
_TIME_RE = r"^\s*([0-9]{1,2}):([0-9]{2})\s*([AaPp][Mm])"
_INT_RE = r"^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$"


def _sql_int(expr: str) -> str:
    return f"try_cast(nullif(regexp_extract({expr}, '{_INT_RE}', 1), '') AS INTEGER)"


def _sql_date(expr: str) -> str:
    month = _MONTH_CASE.format(m=f"regexp_extract({expr}, '{_DATE_RE}', 2)")
    return (
        f"try_strptime(regexp_extract({expr}, '{_DATE_RE}', 3) || '-' || lpad(CAST({month} AS VARCHAR), 2, '0')"
        f" || '-' || lpad(regexp_extract({expr}, '{_DATE_RE}', 1), 2, '0'), '%Y-%m-%d')::DATE"
    )


def _sql_game_key(home: str, away: str, day: str) -> str:
    return (f"CASE WHEN {home} IS NOT NULL AND {away} IS NOT NULL THEN md5(least({home}, {away}) || '||' "
            f"|| greatest({home}, {away}) || '||' || strftime({day}, '%Y-%m-%d')) END")


SILVER_GAMES_SQL = f"""
SELECT DISTINCT date, venue, home_team, away_team, home_score, away_score, result,
       datetime, point_difference, game_key
FROM (
  SELECT date, venue, home_team, away_team, home_score, away_score, result,
         CASE WHEN date IS NOT NULL AND th BETWEEN 1 AND 12 AND tm BETWEEN 0 AND 59
              THEN CAST(date AS TIMESTAMP) + to_hours(th % 12 + CASE WHEN lower(tp) = 'pm' THEN 12 ELSE 0 END)
                   + to_minutes(tm) END AS datetime,
         CAST(abs(home_score - away_score) AS INTEGER) AS point_difference,
         {_sql_game_key('home_team', 'away_team', 'date')} AS game_key
  FROM (
    SELECT {_sql_date('date')} AS date, venue, home_team, away_team,
           {_sql_int('home_score')} AS home_score, {_sql_int('away_score')} AS away_score, result,
           try_cast(nullif(regexp_extract(time, '{_TIME_RE}', 1), '') AS INTEGER) AS th,
           try_cast(nullif(regexp_extract(time, '{_TIME_RE}', 2), '') AS INTEGER) AS tm,
           regexp_extract(time, '{_TIME_RE}', 3) AS tp
    FROM listed_games
    WHERE parse_error IS NULL OR parse_error <> 'no_records'
  )
)
"""


def _sql_label_column(expr: str) -> str:
    base = f"replace(replace(lower({expr}), ' %', '_percent'), ' ', '_')"
    cases = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in
                     {"lineout": "lineouts", "possession": "possession_percent",
                      "territory": "territory_percent", "scrum_win_percent": "scrums_win_percent"}.items())
    return f"CASE {base} {cases} ELSE {base} END"


def _sql_clean(col: str, rule: str) -> str:
    if rule == "text":
        return col
    if rule == "percent":
        col = f"replace({col}, '%', '')"
    elif rule == "metres":
        col = f"replace({col}, 'm', '')"
    return _sql_int(col)


def _sql_slug_name(expr: str) -> str:
    return f"array_to_string(list_transform(string_split({expr}, '-'), lambda x: upper(x[1:1]) || x[2:]), ' ')"


SILVER_GAME_STATS_SQL = f"""
WITH lines AS (
  SELECT match_id, loaded_at, ordinal, home_team_stat, away_team_stat,
         {_sql_label_column('stat')} AS col
  FROM stat_lines WHERE stat IS NOT NULL
), firsts AS (
  SELECT match_id, min(loaded_at) AS fl FROM lines GROUP BY match_id
), kept AS (
  SELECT l.* FROM lines l JOIN firsts f ON l.match_id = f.match_id AND l.loaded_at = f.fl
), sides AS (
  SELECT match_id, 'Home' AS team, col, ordinal, home_team_stat AS v FROM kept
  UNION ALL
  SELECT match_id, 'Away' AS team, col, ordinal, away_team_stat AS v FROM kept
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY match_id, team, col ORDER BY ordinal, v NULLS LAST) AS rn FROM sides
), wide AS (
  SELECT match_id, team,
         {', '.join(f"max(CASE WHEN col = '{c}' AND rn = 1 THEN v END) AS {c}" for c in STAT_COLUMNS)}
  FROM ranked GROUP BY match_id, team
), names AS (
  SELECT slug, min(name) AS name FROM team_aliases WHERE name IS NOT NULL GROUP BY slug
), keyed AS (
  SELECT w.*, coalesce(hn.name, {_sql_slug_name('split_part(w.match_id, \'_\', 1)')}) AS hname,
         coalesce(an.name, {_sql_slug_name('split_part(w.match_id, \'_\', 2)')}) AS aname,
         try_strptime(split_part(w.match_id, '_', 3), '%Y%m%d')::DATE AS day
  FROM wide w
  LEFT JOIN names hn ON hn.slug = split_part(w.match_id, '_', 1)
  LEFT JOIN names an ON an.slug = split_part(w.match_id, '_', 2)
), typed AS (
  SELECT match_id, team, {', '.join(f"{_sql_clean(c, STAT_RULES[c])} AS {c}" for c in STAT_COLUMNS)},
         {_sql_game_key('hname', 'aname', 'day')} AS game_key
  FROM keyed WHERE day IS NOT NULL
)
SELECT team, {', '.join(STAT_COLUMNS)}, game_key FROM (
  SELECT *, row_number() OVER (PARTITION BY game_key, team ORDER BY match_id) AS k FROM typed
) WHERE k = 1
"""

PREVIEW_GAMES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY datetime NULLS FIRST, game_key NULLS FIRST,
       date NULLS FIRST, venue NULLS FIRST, home_team NULLS FIRST, away_team NULLS FIRST,
       home_score NULLS FIRST, away_score NULLS FIRST, result NULLS FIRST,
       point_difference NULLS FIRST) AS INTEGER) AS rank, *
FROM ({SILVER_GAMES_SQL}) g
ORDER BY rank LIMIT 20
"""
