"""Raw documents to bronze, load reconciliation and capture-folder audits.

The jobs here decide which pages to parse, parse them with the extraction
jobs, and keep the raw and bronze zones in step. They all take and return
DataFrames and trigger no action; the flows in ``tryline.plans`` do the
writing.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tryline.functions.columns import (
    capture_name,
    compact_date,
    capture_parts,
    date_keys,
    detail_url,
    fixture_season,
    fixture_team,
    match_id_from_path,
    match_result,
    parse_int_text,
    split_match_id,
    stat_season,
    teams_from_url,
)
from tryline.operators.extract import (
    extract_date_texts,
    extract_fragments,
    extract_game_rows,
    extract_link_rows,
    extract_stat_rows,
    first_year,
)
from tryline.schemas import ARTIFACT_KINDS, BRONZE_GAME_SCHEMA, BRONZE_STAT_SCHEMA, RESERVED_TEAM_FOLDERS
from tryline.sources.tables import latest_landing

# ---------------------------------------------------------------------------
# Teams and fixture pages
# ---------------------------------------------------------------------------


def tracked_team(path_col: str = "path") -> F.Column:
    """The owner of a fixture page, or NULL for reserved folders and other paths."""
    team = fixture_team(path_col)
    return F.when((team != "") & ~team.isin(RESERVED_TEAM_FOLDERS), team)


def team_dimension(fixture_docs: DataFrame) -> DataFrame:
    """Teams whose fixture pages are held: the folder after 'raw/game/'.

    Reserved folder names are left out; names are compared exactly. Only the
    path column is read.
    """
    return fixture_docs.select(tracked_team().alias("team")).where(F.col("team").isNotNull()).distinct()


def tracked_documents(docs: DataFrame, teams: DataFrame) -> DataFrame:
    """Fixture documents of the teams in a stored team table.

    A semi-join on the page owner; adaptive execution broadcasts the team
    table when it measures small, and shuffles otherwise.
    """
    return docs.join(teams.select(F.col("team").alias("_team")),
                     fixture_team("path") == F.col("_team"), "left_semi")


def bronze_games(fixture_docs: DataFrame, teams: DataFrame | None = None) -> DataFrame:
    """Bronze game rows from the latest landing of each tracked fixture page.

    One row per listed match in document order, with the page's path, season
    and owner as lineage, the trimmed texts of its fields, the winner's name
    (or 'draw') computed from the integer scores, and ``parse_error``
    'bad_score' when a score is unusable. A page listing nothing gives one
    marker row with parse_error 'no_records'. Without ``teams`` the tracked
    teams are those of ``team_dimension`` over the same documents, which is
    a filter on the path rather than a join.
    """
    docs = fixture_docs.select("path", "content", "captured_at")
    if teams is None:
        docs = docs.where(tracked_team().isNotNull())
    else:
        docs = tracked_documents(docs, teams)
    latest = latest_landing(docs).select(
        "path", "content",
        fixture_season("path").alias("season"),
        fixture_team("path").alias("source_team"),
    )
    raw = extract_game_rows(latest, ["path", "season", "source_team"])
    h, a = parse_int_text("home_score"), parse_int_text("away_score")
    result = match_result("home_team", "away_team", h, a)
    error = (
        F.when(F.col("no_records"), F.lit("no_records"))
        .when(h.isNull() | a.isNull(), F.lit("bad_score"))
    )
    return raw.select(
        F.col("path").alias("source_path"), "season", "source_team", "ordinal",
        "date", "time", "venue", "home_team", "away_team", "home_score", "away_score",
        F.when(~F.col("no_records"), result).alias("result"),
        error.alias("parse_error"),
    ).select([F.col(f.name).cast(f.dataType) for f in BRONZE_GAME_SCHEMA.fields])


def detect_season(fixture_docs: DataFrame) -> DataFrame:
    """Season of each held fixture page from the dates it lists.

    The first date element whose trimmed text holds a whole-word year
    19xx/20xx gives the season; NULL when none does.
    """
    latest = latest_landing(fixture_docs.select("path", "content", "captured_at")).select("path", "content")
    return extract_date_texts(latest, ["path"]).select("path", first_year().alias("season"))


def extract_match_links(fixture_docs: DataFrame) -> DataFrame:
    """Date key, year and detail link of every match on held fixture pages."""
    latest = latest_landing(fixture_docs.select("path", "content", "captured_at")).select("path", "content")
    rows = extract_link_rows(latest, ["path"])
    game_date, game_year = date_keys("date_text")
    return rows.select("path", "ordinal", game_date.alias("game_date"),
                       game_year.alias("game_year"), "game_url")


def document_fragments(fixture_docs: DataFrame, stat_docs: DataFrame) -> DataFrame:
    """Fixture-list and match-stat sections of the latest landing of each page."""
    def cut(docs: DataFrame, kind: str) -> DataFrame:
        latest = latest_landing(docs.select("path", "content", "captured_at")).select("path", "content")
        return extract_fragments(latest, kind)

    return cut(fixture_docs, "fixtures").unionByName(cut(stat_docs, "game_stats"))


# ---------------------------------------------------------------------------
# Stat pages: reconciliation and incremental load
# ---------------------------------------------------------------------------


def load_status(stat_docs: DataFrame, stat_lines: DataFrame) -> DataFrame:
    """Labels each raw stat page's match id 'bronze_loaded' or 'bronze_missing'.

    One row per distinct raw id; ids only in bronze give no row. Both sides
    are tagged and unioned, then grouped once by id, so the job is a single
    shuffle with map-side combining of repeated ids.
    """
    raw = stat_docs.select(match_id_from_path("path").alias("id"), F.lit(True).alias("raw"),
                           F.lit(False).alias("loaded"))
    loaded = stat_lines.select(F.col("match_id").alias("id"), F.lit(False).alias("raw"),
                               F.lit(True).alias("loaded"))
    per_id = raw.unionByName(loaded).groupBy("id").agg(F.max("raw").alias("raw"), F.max("loaded").alias("loaded"))
    return per_id.where("raw").select(
        F.col("id").alias("raw_file"),
        F.when(F.col("loaded"), F.col("id")).alias("bronze_file"),
        F.when(F.col("loaded"), F.lit("bronze_loaded")).otherwise(F.lit("bronze_missing")).alias("file_status"),
    )


def file_status(files: DataFrame, stat_lines: DataFrame) -> DataFrame:
    """path, bytes, match_id and file_status of raw match-stat files, given by name and size alone.

    A file is 'bronze_loaded' if bronze holds its match, else 'bronze_missing'. A match filed twice gives two rows.
    """
    loaded = stat_lines.select("match_id", F.lit(True).alias("loaded")).distinct()
    return files.withColumn("match_id", match_id_from_path("path")).join(loaded, "match_id", "left").select(
        "path", "bytes", "match_id", F.when(F.col("loaded"), "bronze_loaded").otherwise("bronze_missing").alias("file_status"))


def pending_ids(status: DataFrame) -> DataFrame:
    """Match ids still to load, from a load status table."""
    return status.where(F.col("file_status") == "bronze_missing").select(F.col("raw_file").alias("match_id"))


def load_progress(status: DataFrame) -> DataFrame:
    """Per season, how many raw stat pages are loaded and how many wait."""
    date_part = F.substring(F.substring_index("raw_file", "_", -1), 1, 4)
    season = F.when(date_part.rlike("^[0-9]{4}$"), date_part.cast("int"))
    return (
        status.groupBy(season.alias("season"))
        .agg(
            F.count_if(F.col("file_status") == "bronze_loaded").alias("loaded"),
            F.count_if(F.col("file_status") == "bronze_missing").alias("missing"),
        )
        .withColumn("share_loaded", F.try_divide(F.col("loaded").cast("double"),
                                                 (F.col("loaded") + F.col("missing")).cast("double")))
    )


def stat_pages_to_load(stat_docs: DataFrame, stat_lines: DataFrame, earliest: bool = False) -> DataFrame:
    """One landing per pending match id, with the id and the page's season.

    A match id is pending when no bronze row has it. Of its landings (over
    all paths with that id) the latest is kept, or with ``earliest`` the
    first capture; ties go to the greatest (least) content, then path.
    """
    docs = stat_docs.select("path", "content", "captured_at", match_id_from_path("path").alias("match_id"))
    docs = docs.join(stat_lines.select("match_id").distinct(), "match_id", "left_anti")
    return one_page_per_match(docs, earliest)


def one_page_per_match(docs: DataFrame, earliest: bool = False) -> DataFrame:
    """The latest (or earliest) landing of each match id, with the page's season."""
    return latest_landing(docs, "match_id", earliest=earliest).select(
        "match_id", "path", "content", stat_season("path").alias("season"))


def parse_stat_pages(pages: DataFrame) -> DataFrame:
    """Bronze stat rows of (match_id, path, season, content) pages."""
    raw = extract_stat_rows(pages, ["match_id", "path", "season"])
    return raw.select(
        "match_id", F.col("path").alias("source_path"), "season", "ordinal",
        "stat", "home_team_stat", "away_team_stat",
        F.when(F.col("no_records"), F.lit("no_records")).alias("parse_error"),
    ).select([F.col(f.name).cast(f.dataType) for f in BRONZE_STAT_SCHEMA.fields])


def bronze_game_stats(stat_docs: DataFrame, stat_lines: DataFrame) -> DataFrame:
    """New bronze stat rows: the pending pages parsed, one row per stat block.

    Only ids absent from ``stat_lines`` are parsed, and the filter runs
    before the extraction so already-loaded pages are never parsed. A page
    with no stat block gives one marker row (parse_error 'no_records') so
    that it counts as loaded on the next run.
    """
    return parse_stat_pages(stat_pages_to_load(stat_docs, stat_lines))


def stat_corrections(stat_docs: DataFrame, stat_lines: DataFrame) -> DataFrame:
    """Loaded match stats that the latest captured page states otherwise.

    Compares, for every match with both a page and bronze rows, the earliest
    load with the latest landing. A label counts once on each side, by its
    first row. One row per label that was 'changed', 'added' or 'removed',
    with the texts of both sides; NULL texts equal each other.
    """
    def first_values(rows: DataFrame, name: str) -> DataFrame:
        values = F.struct("ordinal", F.col("home_team_stat").isNull().alias("no_home"), F.col("home_team_stat").alias("home"),
                          F.col("away_team_stat").isNull().alias("no_away"), F.col("away_team_stat").alias("away"))
        return rows.where(F.col("stat").isNotNull()).groupBy("match_id", "stat").agg(F.min(values).alias(name))

    docs = stat_docs.select("path", "content", "captured_at", match_id_from_path("path").alias("match_id"))
    loads = stat_lines.groupBy("match_id").agg(F.min("loaded_at").alias("loaded_at")).join(
        docs.select("match_id").distinct(), "match_id", "left_semi")
    held = first_values(stat_lines.join(loads, ["match_id", "loaded_at"]), "held")
    page = first_values(parse_stat_pages(one_page_per_match(docs.join(loads, "match_id", "left_semi"))), "page")
    change = (F.when(F.col("held").isNull(), "added").when(F.col("page").isNull(), "removed")
              .when(~F.col("held.home").eqNullSafe(F.col("page.home")) | ~F.col("held.away").eqNullSafe(F.col("page.away")), "changed"))
    return held.join(page, ["match_id", "stat"], "full").select(
        "match_id", "stat", change.alias("change"),
        F.col("held.home").alias("held_home"), F.col("held.away").alias("held_away"),
        F.col("page.home").alias("page_home"), F.col("page.away").alias("page_away"),
    ).where(F.col("change").isNotNull())


def with_load_time(rows: DataFrame, loaded_at: _dt.datetime | None = None) -> DataFrame:
    """Stamps rows with a load time (one literal per run, not per row)."""
    ts = loaded_at or _dt.datetime.now().replace(tzinfo=None)
    return rows.withColumn("loaded_at", F.lit(ts).cast("timestamp_ntz"))


def stat_capture_lag(stat_docs: DataFrame) -> DataFrame:
    """How long after the match its stat page was first captured, per season.

    Per match id, the first capture time and the match day read from the id
    give a lag in whole days; per season (the page's folder) the number of
    matches, the least, mean and greatest lag, and how many took over a week.
    One aggregation per id, then one per season, both combining map-side.
    """
    ids = stat_docs.select(match_id_from_path("path").alias("match_id"), stat_season("path").alias("season"),
                           "captured_at")
    first = ids.groupBy("match_id", "season").agg(F.min("captured_at").alias("first_capture"))
    day = compact_date(split_match_id("match_id")[2])
    lag = F.datediff(F.col("first_capture").cast("date"), day)
    lags = first.select("season", lag.alias("lag_days")).where(F.col("lag_days").isNotNull())
    return lags.groupBy("season").agg(
        F.count(F.lit(1)).alias("matches"),
        F.min("lag_days").alias("min_lag_days"),
        F.avg("lag_days").alias("mean_lag_days"),
        F.max("lag_days").alias("max_lag_days"),
        F.count_if(F.col("lag_days") > 7).alias("over_a_week"),
    )


# ---------------------------------------------------------------------------
# Capture folder audits and the fetch work list
# ---------------------------------------------------------------------------


def capture_artifacts(capture_files: DataFrame) -> DataFrame:
    """Distinct (capture, kind) pairs of the well-formed files of a capture folder.

    Zero-length files count; stray names and unknown kinds do not.
    """
    capture, kind = capture_parts("path")
    return (
        capture_files.select(capture.alias("capture"), kind.alias("kind"))
        .where(F.col("capture").isNotNull())
        .distinct()
    )


def artifact_count_audit(capture_files: DataFrame, n: int = len(ARTIFACT_KINDS)) -> DataFrame:
    """Captures holding exactly ``n`` distinct artifact kinds."""
    return (
        capture_artifacts(capture_files)
        .groupBy("capture").agg(F.count(F.lit(1)).cast("int").alias("n_kinds"))
        .where(F.col("n_kinds") == n)
    )


def matches_with_artifact(capture_files: DataFrame, kind: str = "carries") -> DataFrame:
    """Captures that hold one kind of artifact, matched exactly."""
    capture, k = capture_parts("path")
    return capture_files.select(capture.alias("capture"), k.alias("kind")).where(
        F.col("kind") == F.lit(kind)).select("capture").distinct()


def artifact_coverage(capture_files: DataFrame) -> DataFrame:
    """For every artifact kind, how many captures hold it, and all captures.

    Files are first folded per capture into one flag per kind (one shuffle
    on the capture), then summed in a single global aggregate, so kinds
    with no file still get a row with 0.
    """
    capture, kind = capture_parts("path")
    files = capture_files.select(capture.alias("capture"), kind.alias("kind")).where(F.col("capture").isNotNull())
    per_capture = files.groupBy("capture").agg(
        *[F.max(F.when(F.col("kind") == k, 1).otherwise(0)).alias(f"k{i}") for i, k in enumerate(ARTIFACT_KINDS)]
    )
    totals = per_capture.agg(
        F.count(F.lit(1)).alias("total_captures"),
        *[F.coalesce(F.sum(f"k{i}"), F.lit(0)).cast("bigint").alias(f"k{i}") for i in range(len(ARTIFACT_KINDS))],
    )
    pairs = ", ".join(f"'{k}', k{i}" for i, k in enumerate(ARTIFACT_KINDS))
    return totals.selectExpr(f"stack({len(ARTIFACT_KINDS)}, {pairs}) as (kind, captures)", "total_captures")


def linked_matches(match_links: DataFrame) -> DataFrame:
    """Listed matches that have both a date key and a detail link."""
    return match_links.where(F.col("game_date").isNotNull() & F.col("game_url").isNotNull())


def held_kinds(capture_files: DataFrame) -> DataFrame:
    """(capture, held): the artifact kinds a capture holds, as a bitmask.

    Bit i is set when the capture holds ``ARTIFACT_KINDS[i]``. A fixed-width
    ``bit_or`` aggregation, so it combines map-side and hashes.
    """
    capture, kind = capture_parts("path")
    kinds = F.array(*[F.lit(k) for k in ARTIFACT_KINDS])
    bit = F.pow(F.lit(2), F.array_position(kinds, F.col("kind")) - 1).cast("int")
    files = capture_files.select(capture.alias("capture"), kind.alias("kind")).where(F.col("capture").isNotNull())
    return files.groupBy("capture").agg(F.bit_or(bit).alias("held"))


def fetch_worklist(match_links: DataFrame, capture_files: DataFrame) -> DataFrame:
    """Match pages still to fetch: each linked match times each kind it lacks.

    Matches come from the listed links with a date and a link; the capture
    name is built from the slugs in the link and the date. Each capture is
    joined once with the bitmask of kinds its folder holds, and only then
    expanded to the kinds whose bit is clear (a fixed 24-way generator, not
    a join), so the shuffle carries one row per capture, not per kind. When
    a capture has several links the least is used; the link is pointed at
    the kind's tab.
    """
    home, away, _ = teams_from_url("game_url")
    captures = (
        linked_matches(match_links)
        .select(capture_name(home, away, F.col("game_date")).alias("capture"), "game_url")
        .where(F.col("capture").isNotNull())
        .groupBy("capture").agg(F.min("game_url").alias("game_url"))
    )
    with_held = captures.join(held_kinds(capture_files), "capture", "left")
    held = F.coalesce(F.col("held"), F.lit(0))
    missing = F.filter(
        F.array(*[F.struct(F.lit(k).alias("kind"), F.lit(1 << i).alias("bit")) for i, k in enumerate(ARTIFACT_KINDS)]),
        lambda e: held.bitwiseAND(e["bit"]) == 0,
    )
    return with_held.select("capture", "game_url", F.explode(missing).alias("m")).select(
        "capture", F.col("m.kind").alias("kind"), detail_url("game_url", F.col("m.kind")).alias("url"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the jobs that need no HTML reading; tests
# compare the jobs above with it over the same tables.
# ---------------------------------------------------------------------------

_SQL_ID = ("replace(CASE WHEN suffix(n, '_game_stats.txt') THEN n[:-16] ELSE n END, '-vs-', '_')")
_SQL_NAME = "CASE WHEN prefix(f, 'rpi_') THEN f[5:] ELSE f END"

LOAD_STATUS_SQL = f"""
WITH raw AS (
  SELECT DISTINCT {_SQL_ID} AS id FROM (
    SELECT {_SQL_NAME} AS n FROM (SELECT regexp_extract(path, '[^/]*$') AS f FROM stat_docs))
), loaded AS (SELECT DISTINCT match_id FROM stat_lines)
SELECT r.id AS raw_file, l.match_id AS bronze_file,
       CASE WHEN l.match_id IS NULL THEN 'bronze_missing' ELSE 'bronze_loaded' END AS file_status
FROM raw r LEFT JOIN loaded l ON l.match_id = r.id
"""

LOAD_PROGRESS_SQL = f"""
WITH st AS ({LOAD_STATUS_SQL})
SELECT CASE WHEN regexp_matches(substr(regexp_extract(raw_file, '[^_]*$'), 1, 4), '^[0-9]{{4}}$')
            THEN CAST(substr(regexp_extract(raw_file, '[^_]*$'), 1, 4) AS INTEGER) END AS season,
       count(*) FILTER (WHERE file_status = 'bronze_loaded') AS loaded,
       count(*) FILTER (WHERE file_status = 'bronze_missing') AS missing,
       count(*) FILTER (WHERE file_status = 'bronze_loaded') / count(*) AS share_loaded
FROM st GROUP BY 1
"""

TEAM_DIMENSION_SQL = """
SELECT DISTINCT t AS team FROM (SELECT regexp_extract(path, '^raw/game/([^/]*)/', 1) AS t FROM fixture_docs)
WHERE t <> '' AND t NOT IN ('rugby_pass', 'game_stats')
"""

LAND_RAW_DOCUMENTS_SQL = """
WITH d AS (
  SELECT 'fixtures' AS kind, path, content, captured_at FROM fixture_docs
  UNION ALL SELECT 'game_stats', path, content, captured_at FROM stat_docs
), ranked AS (
  SELECT *, count(*) OVER (PARTITION BY kind, path) AS landings,
         row_number() OVER (PARTITION BY kind, path ORDER BY captured_at DESC, content DESC) AS rn
  FROM d
)
SELECT kind, path,
       CASE WHEN kind = 'fixtures' THEN
              CASE WHEN regexp_matches(regexp_replace(regexp_extract(path, '[^/_]*$'), '\\.txt$', ''), '^[0-9]+$')
                   THEN try_cast(regexp_replace(regexp_extract(path, '[^/_]*$'), '\\.txt$', '') AS INTEGER) END
            ELSE CASE WHEN regexp_matches(regexp_extract(path, '^raw/game_stat/([^/]*)/', 1), '^[0-9]+$')
                   THEN try_cast(regexp_extract(path, '^raw/game_stat/([^/]*)/', 1) AS INTEGER) END
       END AS season,
       captured_at, content, landings
FROM ranked WHERE rn = 1
"""

_KINDS_SQL = ", ".join(f"('{k}')" for k in ARTIFACT_KINDS)
_SQL_CAPTURE_FILES = f"""
files AS (
  SELECT capture, kind FROM (
    SELECT regexp_extract(path, '^raw/game_stat/[0-9]+/(rpi_[^/]*)/([^/]*)\\.txt$', 1) AS capture,
           regexp_extract(path, '^raw/game_stat/[0-9]+/(rpi_[^/]*)/([^/]*)\\.txt$', 2) AS fname
    FROM capture_files
  ) f JOIN (VALUES {_KINDS_SQL}) k(kind) ON f.fname = f.capture || '_' || k.kind
  WHERE f.capture <> ''
)"""

ARTIFACT_COUNT_AUDIT_SQL = f"""
WITH {_SQL_CAPTURE_FILES}
SELECT capture, CAST(count(DISTINCT kind) AS INTEGER) AS n_kinds FROM files GROUP BY capture
HAVING count(DISTINCT kind) = 24
"""

MATCHES_WITH_ARTIFACT_SQL = f"WITH {_SQL_CAPTURE_FILES} SELECT DISTINCT capture FROM files WHERE kind = 'carries'"

ARTIFACT_COVERAGE_SQL = f"""
WITH {_SQL_CAPTURE_FILES}
SELECT k.kind, count(DISTINCT f.capture) AS captures,
       (SELECT count(DISTINCT capture) FROM files) AS total_captures
FROM (VALUES {_KINDS_SQL}) k(kind) LEFT JOIN files f ON f.kind = k.kind GROUP BY k.kind
"""

STAT_CAPTURE_LAG_SQL = f"""
WITH ids AS (
  SELECT {_SQL_ID} AS match_id,
         CASE WHEN regexp_matches(regexp_extract(path, '^raw/game_stat/([^/]*)/', 1), '^[0-9]+$')
              THEN try_cast(regexp_extract(path, '^raw/game_stat/([^/]*)/', 1) AS INTEGER) END AS season,
         captured_at
  FROM (SELECT path, captured_at, {_SQL_NAME} AS n FROM (
          SELECT path, captured_at, regexp_extract(path, '[^/]*$') AS f FROM stat_docs))
), firsts AS (
  SELECT match_id, season, min(captured_at) AS first_capture FROM ids GROUP BY match_id, season
), lags AS (
  SELECT season, date_diff('day', try_strptime(split_part(match_id, '_', 3), '%Y%m%d')::DATE,
                           CAST(first_capture AS DATE)) AS lag_days
  FROM firsts WHERE regexp_matches(split_part(match_id, '_', 3), '^[0-9]{{8}}$')
)
SELECT season, count(*) AS matches, CAST(min(lag_days) AS INTEGER) AS min_lag_days, avg(lag_days) AS mean_lag_days,
       CAST(max(lag_days) AS INTEGER) AS max_lag_days, count(*) FILTER (WHERE lag_days > 7) AS over_a_week
FROM lags WHERE lag_days IS NOT NULL GROUP BY season
"""
