"""Season ratings: results weighed by the strength of the opponents.

The ratings r of a season solve, for every team,

    (2 + games) * r - sum of the opponents' r = 1 + (wins - losses) / 2

which puts teams that never met on one scale around 0.5. The system is
symmetric and positive definite, so conjugate gradients solve all seasons at
once. Each step is one join and one aggregation over the pairs that met; only
four sums reach the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tryline.sources.sinks import materialize


def counted_games(games: DataFrame) -> DataFrame:
    """One row per match with an undisputed result: season, teams a and b, and the outcome for a (1, 0 or -1).

    A match counts when all its rows that have a result agree on a draw or
    on one of the two teams. A team recorded as playing itself is left out.
    """
    a, b = F.least("home_team", "away_team"), F.greatest("home_team", "away_team")
    outcome = F.when(F.col("result") == "draw", 0).when(F.col("result") == a, 1).when(F.col("result") == b, -1)
    rows = games.where(F.col("game_key").isNotNull() & (F.col("home_team") != F.col("away_team"))).select(
        "game_key", F.year("date").alias("season"), a.alias("a"), b.alias("b"),
        F.when(F.col("result").isNotNull(), F.coalesce(outcome, F.lit(2))).alias("outcome"))
    per_game = rows.groupBy("game_key", "season", "a", "b").agg(F.min("outcome").alias("outcome"), F.max("outcome").alias("most"))
    return per_game.where("outcome = most AND outcome < 2").select("season", "a", "b", "outcome")


def team_ratings(games: DataFrame, tolerance: float = 1e-6, max_steps: int = 1000) -> DataFrame:
    """Games, wins, losses and rating of every team and season, from silver games.

    No rating is further than ``tolerance`` from the exact solution: in every
    equation the own coefficient exceeds the sum of the others by 2, so an
    error is at most half the greatest residual. Runs jobs until that holds.
    """
    side = F.explode(F.array(F.struct(F.col("a").alias("team"), F.col("b").alias("opponent"), F.col("outcome").alias("won")),
                             F.struct(F.col("b").alias("team"), F.col("a").alias("opponent"), (-F.col("outcome")).alias("won"))))
    pairs = materialize(counted_games(games).select("season", side.alias("s")).select("season", "s.*").groupBy(
        "season", "team", "opponent").agg(F.count(F.lit(1)).alias("games"), F.count_if(F.col("won") == 1).alias("wins"),
                                          F.count_if(F.col("won") == -1).alias("losses")))
    totals = materialize(pairs.groupBy("season", "team").agg(*[F.sum(c).alias(c) for c in ("games", "wins", "losses")]).select(
        F.monotonically_increasing_id().alias("id"), "*"))

    # Every step passes on a number for each pair that met, so teams are numbered and names stay behind.
    ids = totals.select("season", "team", "id")
    links = materialize(pairs.select("season", "team", "opponent", F.col("games").alias("met")).join(ids, ["season", "team"]).join(
        ids.select("season", F.col("team").alias("opponent"), F.col("id").alias("to")), ["season", "opponent"]).select("id", "to", "met"))

    # All ratings start at 0.5, which leaves half of wins - losses as residual.
    weight = F.col("games") + 2.0
    residual = (F.col("wins") - F.col("losses")) / 2.0
    state = totals.select("id", "games", F.lit(0.5).alias("rating"), residual.alias("residual"), (residual / weight).alias("direction"))
    for _ in range(max_steps):
        given = links.join(state.select("id", "direction"), "id").groupBy(F.col("to").alias("id")).agg(
            F.sum(F.col("met") * F.col("direction")).alias("given"))
        step = materialize(state.join(given, "id").withColumn("image", weight * F.col("direction") - F.col("given")).drop("given"))
        r, q = F.col("residual"), F.col("image")
        sums = step.agg(F.max(F.abs(r)).alias("worst"), F.sum(r * r / weight).alias("rr"), F.sum(r * q / weight).alias("rq"),
                        F.sum(q * q / weight).alias("qq"), F.sum(F.col("direction") * q).alias("dq")).first()
        if sums.worst is None or sums.worst <= 2 * tolerance:
            return totals.join(step.select("id", "rating"), "id").select("season", "team", "games", "wins", "losses", "rating")
        length = sums.rr / sums.dq
        turn = (sums.rr - 2 * length * sums.rq + length ** 2 * sums.qq) / sums.rr
        left = r - length * q
        state = step.select("id", "games", (F.col("rating") + length * F.col("direction")).alias("rating"),
                            left.alias("residual"), (left / weight + turn * F.col("direction")).alias("direction"))
    raise RuntimeError(f"ratings are not within {tolerance} after {max_steps} steps")
