"""Table schemas and the fixed catalogues the jobs are parameterised by.

Everything here is declared once and shared: the bronze, silver and report
schemas, the stat catalogue that drives the pivot into silver stats, and the
artifact kinds a complete match capture holds.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Silver stat columns in table order, with the cleaning rule of each:
# "count" and "percent" and "metres" become int, "text" stays a string.
STAT_RULES: dict[str, str] = {
    "carries": "count",
    "conversions": "count",
    "drop_goals": "count",
    "kick_to_pass_ratio": "text",
    "line_breaks": "count",
    "lineouts": "count",
    "lineout_win_percent": "percent",
    "passes": "count",
    "penalty_goals": "count",
    "possession_percent": "percent",
    "post_contact_metres": "metres",
    "red_cards": "count",
    "restarts_received": "count",
    "restarts_received_win_percent": "percent",
    "scrums": "count",
    "scrums_win_percent": "percent",
    "tackle_completion_percent": "percent",
    "tackles_made": "count",
    "tackles_missed": "count",
    "territory_percent": "percent",
    "total_kicks": "count",
    "tries": "count",
    "turnovers_lost": "count",
    "turnovers_won": "count",
    "yellow_cards": "count",
}
STAT_COLUMNS: list[str] = list(STAT_RULES)
INT_STAT_COLUMNS: list[str] = [c for c, r in STAT_RULES.items() if r != "text"]

# Page labels whose generic column name (lower case, " %" -> "_percent",
# spaces -> "_") is not the silver column name.
LABEL_NAME_EXCEPTIONS: dict[str, str] = {
    "lineout": "lineouts",
    "possession": "possession_percent",
    "territory": "territory_percent",
    "scrum_win_percent": "scrums_win_percent",
}

# The twelve stats of the correlation matrix, in display order.
CORRELATION_STATS: list[str] = [
    "carries", "line_breaks", "passes", "post_contact_metres",
    "restarts_received", "scrums", "tackles_made", "tackles_missed",
    "total_kicks", "tries", "turnovers_lost", "turnovers_won",
]

# Artifact kinds of a complete match capture: the match stats page, the team
# sheet, then the player-stat pages in crawl order.
ARTIFACT_KINDS: list[str] = [
    "game_stats", "teams", "carries", "clean_breaks", "completed_tackles",
    "turnovers_conceded", "turnovers_won", "total_kicks", "passes",
    "carries_metres", "offloads", "defenders_beaten", "try_assists", "tries",
    "carries_per_minute", "total_tackles", "missed_tackles",
    "dominant_tackles", "ruck_turnovers", "lineouts_won",
    "tackles_per_minute", "red_cards", "yellow_cards", "penalties_conceded",
]

# The player-stat pages among them; the rates keep their fraction.
PLAYER_STATS: list[str] = [k for k in ARTIFACT_KINDS if k not in ("game_stats", "teams")]
PLAYER_RATES: list[str] = ["carries_per_minute", "tackles_per_minute"]

# First-level folder names under the fixture root that are not teams.
RESERVED_TEAM_FOLDERS: list[str] = ["rugby_pass", "game_stats"]

DEFAULT_TEAM = "Kestrel Bay"


_TYPES = {
    "string": T.StringType(), "int": T.IntegerType(), "bigint": T.LongType(),
    "double": T.DoubleType(), "date": T.DateType(), "timestamp_ntz": T.TimestampNTZType(),
    "boolean": T.BooleanType(),
}


def _struct(spec: str) -> T.StructType:
    """'a string, b int' as a StructType of nullable fields."""
    fields = []
    for part in spec.split(","):
        name, kind = part.split()
        fields.append(T.StructField(name, _TYPES[kind]))
    return T.StructType(fields)


DOCUMENT_SCHEMA = _struct("path string, content string, captured_at timestamp_ntz")

RAW_STORE_SCHEMA = _struct(
    "kind string, path string, season int, captured_at timestamp_ntz, "
    "content string, landings bigint"
)

BRONZE_GAME_COLUMNS = [
    "date", "time", "venue", "home_team", "away_team",
    "home_score", "away_score", "result",
]
BRONZE_GAME_SCHEMA = _struct(
    "source_path string, season int, source_team string, ordinal int, "
    "date string, time string, venue string, home_team string, "
    "away_team string, home_score string, away_score string, result string, "
    "parse_error string"
)

BRONZE_STAT_SCHEMA = _struct(
    "match_id string, source_path string, season int, ordinal int, "
    "stat string, home_team_stat string, away_team_stat string, "
    "parse_error string"
)

SILVER_GAME_SCHEMA = _struct(
    "date date, venue string, home_team string, away_team string, "
    "home_score int, away_score int, result string, datetime timestamp_ntz, "
    "point_difference int, game_key string"
)
SILVER_GAME_COLUMNS = [f.name for f in SILVER_GAME_SCHEMA.fields]

SILVER_STAT_SCHEMA = T.StructType(
    [T.StructField("team", T.StringType())]
    + [
        T.StructField(c, T.StringType() if r == "text" else T.IntegerType())
        for c, r in STAT_RULES.items()
    ]
    + [T.StructField("game_key", T.StringType())]
)
SILVER_STAT_COLUMNS = [f.name for f in SILVER_STAT_SCHEMA.fields]

LOAD_STATUS_SCHEMA = _struct("raw_file string, bronze_file string, file_status string")

QUALITY_REPORT_SCHEMA = _struct("data_quality_check string, value bigint")

WORKLIST_SCHEMA = _struct("capture string, kind string, url string")
