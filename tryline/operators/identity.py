"""Which team a listed name means, which listings show one match, and what a listing showed when.

Names are compared by their three-character pieces. Of two names that share
most of their pieces, each shares one of its few rarest pieces with the other,
so only those are joined, and no common piece brings many names together. The more two
names share, the fewer pieces suffice, so equal names are sought first and only what is left is sought more widely.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tryline.functions.columns import parse_match_date, slug_to_name
from tryline.operators.extract import extract_game_rows, extract_listings
from tryline.operators.refine import team_names
from tryline.sources.sinks import materialize
from tryline.sources.tables import latest_landing

#: Similarities that names are sought by, one after the other. Multiples of 1/8 keep the arithmetic exact.
STEPS = (1.0, 0.75, 0.625)
LISTED = ["date", "time", "venue", "home_team", "away_team", "home_score", "away_score"]


def latest_listings(latest_docs: DataFrame) -> DataFrame:
    """Date and team names of every match on the latest landing of each page."""
    pages = latest_landing(latest_docs.select("path", "content", "captured_at")).select("path", "content")
    return extract_game_rows(pages, ["path"]).select("date", "home_team", "away_team")


def plain_name(name: Column | str) -> Column:
    """Lower case, without outer white space, and with one space for inner runs of it."""
    return F.trim(F.regexp_replace(F.lower(name), r"(?U)\s+", " "))


def name_pieces(name: Column | str) -> Column:
    """The different strings of three successive characters of a name with a space at each end; NULL for a blank name."""
    padded = F.concat(F.lit(" "), name, F.lit(" "))
    pieces = F.transform(F.sequence(F.lit(1), F.length(padded) - 2), lambda i: F.substr(padded, i, F.lit(3)))
    return F.when(F.length(name) > 0, F.array_distinct(pieces))


def known_teams(listed_games: DataFrame, aliases: DataFrame) -> DataFrame:
    """slug and name of every page owner and every slug of the alias map."""
    slugs = listed_games.select(F.col("source_team").alias("slug")).union(aliases.select("slug")).distinct()
    return slugs.join(team_names(aliases), "slug", "left").select("slug", F.coalesce("name", slug_to_name("slug")).alias("name"))


def team_name_matches(names: DataFrame, teams: DataFrame, least: float = 0.5) -> DataFrame:
    """name, slug and similarity: the team of ``teams`` (slug, name) that each different name means.

    Similarity is the share of pieces that two names have in common. The most similar
    team counts, of equal ones that with the least slug. Names that are blank or less similar than ``least`` to
    all teams have neither slug nor similarity; NULL names are left out. Runs jobs, as each
    search leaves fewer names for the next.
    """
    # Stored first, or Spark would take the pieces of every row of ``names``.
    names = materialize(names.select("name").where(F.col("name").isNotNull()).distinct()).withColumn("plain", plain_name("name"))
    known = teams.select("slug", plain_name("name").alias("plain")).withColumn("pieces", name_pieces("plain"))
    # Of teams with the same pieces only the least slug can count.
    known = known.where("pieces IS NOT NULL").groupBy(F.sort_array("pieces").alias("own")).agg(F.min("slug").alias("slug"))
    common = known.select(F.explode("own").alias("piece")).groupBy("piece").count()

    def ordered(rows: DataFrame, pieces: str, keep: list[str]) -> DataFrame:
        """The pieces of each row as ``order``, those that the fewest teams have first."""
        listed = rows.select(*keep, F.explode(pieces).alias("piece")).join(common, "piece", "left")
        order = F.sort_array(F.collect_list(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "piece")))
        return materialize(listed.groupBy(*keep).agg(order.alias("order")).select(*keep, F.col("order.piece").alias("order")))

    def rarest(rows: DataFrame, share: float) -> DataFrame:
        """The pieces of which a name similar enough must hold one: all but as many as it could lack, rarest first."""
        n = F.size("order")
        return rows.select("*", F.explode(F.slice("order", F.lit(1), (n - F.ceil(n * share) + 1).cast("int"))).alias("piece"))

    known = ordered(known, "own", ["slug", "own"]).select("slug", "order")
    left = ordered(names.select("plain").distinct().withColumn("pieces", name_pieces("plain")), "pieces", ["plain"])
    found = []
    for share in [*[s for s in STEPS if s > least], least]:
        near = rarest(left, share).join(rarest(known, share).withColumnRenamed("order", "own"), "piece")
        both = F.size(F.array_intersect("order", "own"))
        near = near.where(F.least(F.size("order"), F.size("own")) >= share * F.greatest(F.size("order"), F.size("own"))).select(
            "plain", "slug", (both / (F.size("order") + F.size("own") - both)).alias("similarity")).where(F.col("similarity") >= share)
        found.append(materialize(near.groupBy("plain").agg(F.min(F.struct((-F.col("similarity")).alias("apart"), "slug")).alias("best"))))
        left = left.join(found[-1], "plain", "left_anti")
    best = functools.reduce(DataFrame.union, found)
    return names.join(best, "plain", "left").select("name", "best.slug", (-F.col("best.apart")).alias("similarity"))


def match_identities(listings: DataFrame, slugs: DataFrame) -> DataFrame:
    """One id for all listings of a match: date, home_team, away_team, match_id and how many rows listed it so.

    ``listings`` has date (as text), home_team and away_team, ``slugs`` the team meant by each name
    (name, slug). Listings show one match if they name the same two teams, either at home, and
    their dates form a chain without a gap of more than a day. Rows without a readable date, without a name or with one team
    on both sides are left out. A pair of teams has no more rows here than there are days and ways to spell its names.
    """
    rows = listings.select(parse_match_date("date").alias("date"), "home_team", "away_team").groupBy(
        "date", "home_team", "away_team").agg(F.count(F.lit(1)).alias("listings")).where(
        "date IS NOT NULL AND home_team IS NOT NULL AND away_team IS NOT NULL")
    for side in ("home", "away"):
        named = slugs.select(F.col("name").alias(f"{side}_team"), F.col("slug").alias(side))
        rows = rows.join(named, f"{side}_team", "left").withColumn(side, F.coalesce(side, f"{side}_team"))
    rows = rows.where("home != away").select(
        "date", "home_team", "away_team", "listings", F.least("home", "away").alias("a"), F.greatest("home", "away").alias("b"))
    pair = Window.partitionBy("a", "b").orderBy("date")
    before = F.lag("date").over(pair)
    rows = rows.withColumn("begins", F.when(before.isNull() | (F.date_diff("date", before) > 1), F.col("date")))
    match_id = F.concat_ws("||", "a", "b", F.date_format(F.max("begins").over(pair), "yyyy-MM-dd"))
    return rows.select("date", "home_team", "away_team", match_id.alias("match_id"), "listings")


def next_landings(landings: DataFrame) -> DataFrame:
    """path, captured_at, and the page's landings before and after as ``before`` and ``after``.

    Months are ordered on their own and then linked by their first and last
    landings, so a page with very many landings is not one task's work.
    """
    landings = landings.select("path", "captured_at", F.date_trunc("month", "captured_at").alias("month"))
    ends = landings.groupBy("path", "month").agg(F.min("captured_at").alias("first"), F.max("captured_at").alias("last"))
    months = Window.partitionBy("path").orderBy("month")
    ends = ends.select("path", "month", F.lag("last").over(months).alias("earlier"), F.lead("first").over(months).alias("later"))
    own = Window.partitionBy("path", "month").orderBy("captured_at")
    near = landings.select("*", F.lag("captured_at").over(own).alias("before"), F.lead("captured_at").over(own).alias("after"))
    return near.join(ends, ["path", "month"]).select(
        "path", "captured_at", F.coalesce("before", "earlier").alias("before"), F.coalesce("after", "later").alias("after"))


def listing_history(docs: DataFrame) -> DataFrame:
    """What each listed match showed, and from when to when: path, game_url, valid_from, valid_to and seven texts.

    ``docs`` holds all landings of all pages. Of landings of a page at the same time, that with the greatest content
    counts. A listing is known by its link; those without one are left out, and
    of several with one link on a page the first counts. A period lasts from the first landing that shows
    these texts to the next that doesn't; valid_to is NULL while they last.
    """
    landings = docs.groupBy("path", "captured_at").agg(F.max("content").alias("content"))
    shown = extract_listings(landings, ["path", "captured_at"]).where("game_url IS NOT NULL").groupBy("path", "captured_at", "game_url").agg(
        F.min(F.struct("ordinal", *LISTED)).alias("listing")).select("path", "captured_at", "game_url", F.struct(*[f"listing.{c}" for c in LISTED]).alias("texts"))
    shown = shown.join(next_landings(docs.select("path", "captured_at").distinct()), ["path", "captured_at"])
    listing = Window.partitionBy("path", "game_url").orderBy("captured_at")
    same = lambda near, at: F.coalesce((near("captured_at").over(listing) == F.col(at)) & near("texts").over(listing).eqNullSafe(F.col("texts")), F.lit(False))
    edges = shown.select("*", (~same(F.lag, "before")).alias("begins"), (~same(F.lead, "after")).alias("ends")).where("begins OR ends")
    until = F.when(F.col("ends"), F.col("after")).otherwise(F.lead("after").over(listing))
    return edges.withColumn("valid_to", until).where("begins").select(
        "path", "game_url", F.col("captured_at").alias("valid_from"), "valid_to", *[F.col(f"texts.{c}").alias(c) for c in LISTED])
