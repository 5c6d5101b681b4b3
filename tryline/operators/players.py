"""Player pages to player records: team sheets, player stats and season totals.

A capture folder holds a team sheet and one page per player stat. Each page
lists players by side; the listings are bronze rows, and the silver tables
have one row per player and match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tryline.functions.columns import capture_parts, compact_date, parse_int_text, slug_to_name, strip_chars
from tryline.operators.extract import extract_player_stats, extract_team_sheets
from tryline.operators.refine import team_names
from tryline.schemas import PLAYER_RATES, PLAYER_STATS
from tryline.sources.tables import latest_landing

PLAYER_KEY = ["capture", "side", "player"]

#: Minutes of a match; a player who is not taken off plays until then.
FULL_TIME = 80


def _pages(team_sheets: DataFrame, wanted: F.Column) -> DataFrame:
    """The latest landing of each (capture, kind) among the wanted kinds."""
    capture, kind = capture_parts("path")
    docs = team_sheets.select("path", "content", "captured_at", capture.alias("capture"), kind.alias("kind"))
    return latest_landing(docs.where(wanted), ["capture", "kind"])


def player_stat_listings(team_sheets: DataFrame) -> DataFrame:
    """Bronze rows of the player-stat pages: one per listed player, with the text of the value."""
    return extract_player_stats(_pages(team_sheets, F.col("kind").isin(PLAYER_STATS)), ["capture", "kind", "path"])


def team_sheet_listings(team_sheets: DataFrame) -> DataFrame:
    """Bronze rows of the team sheets: one per listed player, with the texts of number and substitutions."""
    return extract_team_sheets(_pages(team_sheets, F.col("kind") == "teams"), ["capture", "path"])


def silver_player_stats(listings: DataFrame) -> DataFrame:
    """One row per player and match with a column for each player stat.

    A player counts once per page, by the first listing. A stat is NULL when
    its page does not list the player or the value is not a number. Values
    are typed before the aggregation, so it holds numbers only.
    """
    text = strip_chars("value", "m")
    number = parse_int_text(text)
    rate = F.when(number.isNotNull(), F.regexp_extract(text, r"[+-]?[0-9]+(\.[0-9]+)?", 0).try_cast("double"))
    typed = listings.select(*PLAYER_KEY, "kind", F.when(F.col("first"), number).alias("number"),
                            F.when(F.col("first"), rate).alias("rate"))
    return typed.groupBy(*PLAYER_KEY).agg(*[
        F.max(F.when(F.col("kind") == k, F.col("rate" if k in PLAYER_RATES else "number"))).alias(k) for k in PLAYER_STATS])


def silver_team_sheets(listings: DataFrame) -> DataFrame:
    """One row per player and match: shirt number, minutes on and off, tries and yellow cards.

    Of several listings of a player the first counts. ``minute_on`` is the
    earliest time on and ``minute_off`` the latest time off; unreadable ones
    are skipped.
    """
    def minutes(texts: str) -> F.Column:
        return F.transform(texts, lambda t: parse_int_text(F.regexp_replace(t, "'$", "")))

    return listings.where("first").select(
        *PLAYER_KEY, parse_int_text("number").alias("number"),
        F.array_min(minutes("times_on")).alias("minute_on"), F.array_max(minutes("times_off")).alias("minute_off"),
        "tries", "yellow_cards")


def player_season_totals(sheets: DataFrame, stats: DataFrame, aliases: DataFrame) -> DataFrame:
    """Season record of every player on a team sheet: appearances, minutes, tries and sums of four stats.

    ``sheets`` and ``stats`` are the silver tables. Shirts 1 to 15 start;
    others appear when they come on. Captures whose name has no two teams
    and real day are left out. Players who never appeared keep their row.
    """
    summed = ["carries", "carries_metres", "total_tackles", "missed_tackles"]
    body = F.substring("capture", len("rpi_") + 1, 1 << 30)
    day_text = F.substring_index(body, "_", -1)
    pair = F.substring(body, F.lit(1), F.length(body) - F.length(day_text) - 1)
    home = F.substring_index(pair, "-vs-", 1)
    away = F.substring(pair, F.length(home) + len("-vs-") + 1, F.length(pair))
    named = sheets.select("*", home.alias("_home"), away.alias("_away"), F.year(compact_date(day_text)).alias("season"))
    named = named.where("_home != '' AND _away != '' AND season IS NOT NULL").withColumn(
        "slug", F.when(F.col("side") == "home", F.col("_home")).otherwise(F.col("_away")))
    starts = F.coalesce(F.col("number").between(1, 15), F.lit(False))
    played = F.greatest(F.coalesce("minute_off", F.lit(FULL_TIME)) - F.when(starts, 0).otherwise(F.col("minute_on")), F.lit(0))
    appears = starts | F.col("minute_on").isNotNull()
    rows = named.join(stats.select(*PLAYER_KEY, *summed), PLAYER_KEY, "left").join(team_names(aliases), "slug", "left")
    return rows.groupBy(F.coalesce("name", slug_to_name("slug")).alias("team"), "season", "player").agg(
        F.count_if(appears).alias("appearances"), F.count_if(starts).alias("starts"),
        F.sum(F.when(appears, played).otherwise(0)).alias("minutes"), F.sum("tries").alias("tries"),
        *[F.sum(F.coalesce(c, F.lit(0))).alias(c) for c in summed])
