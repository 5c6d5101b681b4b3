"""Form of teams before their matches, and forecasts learned from it.

A team's timeline is first reduced to days, each with its last few matches,
so the ordered part of the work grows with the days of the calendar and not
with the matches of a team that plays in a large share of them all.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tryline.sources.sinks import materialize

RECENT = 5


def undisputed_matches(games: DataFrame) -> DataFrame:
    """One row per game_key whose rows agree on home team and both scores."""
    fields = ["home_team", "home_score", "away_score"]
    rows = games.where("game_key IS NOT NULL AND home_score IS NOT NULL AND away_score IS NOT NULL AND home_team != away_team")
    return rows.groupBy("game_key").agg(
        F.first("date").alias("date"), F.first("away_team").alias("away_team"), *[F.min(c).alias(c) for c in fields],
        *[F.max(c).alias(f"_{c}") for c in fields]).where(" AND ".join(f"{c} = _{c}" for c in fields)).select("game_key", "date", "away_team", *fields)


def team_form(games: DataFrame) -> DataFrame:
    """Per match and team: date, opponent, and how the team did in its last five matches on earlier days.

    form_matches is their number, points_for and points_against the means of
    the points scored and conceded, wins the matches won, and days_rest the days
    since the last match. Means and days_rest are NULL before a team's first match. Of matches on one
    day, those with the greatest game_key count first. Matches whose listings disagree are left out.
    """
    return form_before(undisputed_matches(games))


def form_before(matches: DataFrame) -> DataFrame:
    """``team_form`` of matches that have one row each."""
    side = lambda own, other: F.struct(*[F.col(f"{x}_{y}").alias(z) for x, y, z in (
        (own, "team", "team"), (other, "team", "opponent"), (own, "score", "scored"), (other, "score", "conceded"))])
    rows = matches.select("game_key", "date", F.inline(F.array(side("home", "away"), side("away", "home"))))
    newest = Window.partitionBy("team", "date").orderBy(F.desc("game_key"))
    last = rows.withColumn("nth", F.row_number().over(newest)).where(F.col("nth") <= RECENT)
    days = last.groupBy("team", "date").agg(F.sort_array(F.collect_list(F.struct("date", "game_key", "scored", "conceded")), asc=False).alias("matches"))
    earlier = Window.partitionBy("team").orderBy("date").rowsBetween(-RECENT, -1)
    recent = F.slice(F.sort_array(F.flatten(F.collect_list("matches").over(earlier)), asc=False), 1, RECENT)
    days = days.select("team", "date", recent.alias("recent"))
    mean = lambda field: F.when(F.size("recent") > 0, F.aggregate("recent", F.lit(0.0), lambda total, m: total + m[field]) / F.size("recent"))
    form = days.select(
        "team", "date", F.size("recent").alias("form_matches"), mean("scored").alias("points_for"), mean("conceded").alias("points_against"),
        F.size(F.filter("recent", lambda m: m["scored"] > m["conceded"])).alias("wins"),
        F.date_diff("date", F.get("recent", F.lit(0))["date"]).alias("days_rest"))
    return rows.join(form, ["team", "date"]).select(
        "game_key", "team", "date", "opponent", "form_matches", "points_for", "points_against", "wins", "days_rest")


def compared_form(games: DataFrame) -> DataFrame:
    """One row per match: by how much the home team's margin (x) and rate of wins (y) exceed the away team's, and the outcome."""
    # Stored, as ``games`` may have to be read from pages, and matches are needed on both sides of a join.
    matches = materialize(undisputed_matches(games))
    form = form_before(matches)
    margin = F.coalesce((F.col("points_for") - F.col("points_against")) / 10, F.lit(0.0))
    rate = F.coalesce(F.try_divide("wins", "form_matches"), F.lit(0.0))
    both = form.select("game_key", "team", margin.alias("margin"), rate.alias("rate"))
    home = matches.join(both, "game_key").groupBy("game_key").agg(*[
        F.sum(F.when(F.col("team") == F.col("home_team"), F.col(c)).otherwise(-F.col(c))).alias(x) for c, x in (("margin", "x"), ("rate", "y"))])
    outcome = F.when(F.col("home_score") > F.col("away_score"), "home").when(F.col("home_score") < F.col("away_score"), "away").otherwise("draw")
    return matches.join(home, "game_key").select("game_key", "date", "home_team", "away_team", "x", "y", outcome.alias("outcome"))


def logistic_fit(rows: DataFrame, inputs: list[str], won: str, penalty: float = 1.0, steps: int = 50) -> list[float]:
    """Weights of a logistic regression with a constant first, by Newton steps; each is one aggregation over the rows.

    Maximises the log-likelihood minus ``penalty`` times half the sum of squared weights, which has one solution.
    """
    terms = [F.lit(1.0), *map(F.col, inputs)]
    size = len(terms)

    def sums(w):
        at = sum((c * float(v) for c, v in zip(terms, w)), F.lit(0.0))
        p = 1 / (1 + F.exp(-at))
        # ln(p) or ln(1 - p), without a logarithm of 0
        loss = F.greatest(at, F.lit(0.0)) + F.log1p(F.exp(-F.abs(at))) - F.when(F.col(won), at).otherwise(0.0)
        row = rows.agg(F.sum(loss), *[F.sum(t * (F.col(won).cast("double") - p)) for t in terms],
                       *[F.sum(terms[i] * terms[j] * p * (1 - p)) for i in range(size) for j in range(i, size)]).first()
        values = np.array([v or 0.0 for v in row])
        curve = np.zeros((size, size))
        curve[np.triu_indices(size)] = values[1 + size:]
        curve = curve + np.triu(curve, 1).T + penalty * np.eye(size)
        return values[0] + penalty * w @ w / 2, values[1:1 + size] - penalty * w, curve

    w = np.zeros(size)
    loss, slope, curve = sums(w)
    for _ in range(steps):
        step = np.linalg.solve(curve, slope)
        if np.abs(step).max() < 1e-9:
            break
        new = sums(w + step)
        while new[0] > loss + 1e-9 * abs(loss) and np.abs(step).max() > 1e-12:
            step = step / 2
            new = sums(w + step)
        w, (loss, slope, curve) = w + step, new
    return w.tolist()


def match_forecasts(games: DataFrame, season: int) -> tuple[DataFrame, list[float]]:
    """The chance of a home win for every match of the calendar year ``season``, and the weights it follows from.

    The weights (constant, margin, rate of wins) are learned from all matches of earlier years; draws teach
    nothing. Runs jobs until they settle.
    """
    compared = materialize(compared_form(games).where(F.year("date") <= season))
    earlier = compared.where((F.year("date") < season) & (F.col("outcome") != "draw")).withColumn("won", F.col("outcome") == "home")
    w = logistic_fit(earlier, ["x", "y"], "won")
    chance = 1 / (1 + F.exp(-(F.lit(w[0]) + w[1] * F.col("x") + w[2] * F.col("y"))))
    return compared.where(F.year("date") == season).select(
        "game_key", "date", "home_team", "away_team", chance.alias("p_home_win"), "outcome"), w


def calibration(forecasts: DataFrame) -> DataFrame:
    """For each tenth of p_home_win: matches without draws, mean forecast and share of home wins."""
    tenth = F.least(F.floor(F.col("p_home_win") * 10), F.lit(9)).cast("int")
    return forecasts.where("outcome != 'draw'").groupBy(tenth.alias("tenth")).agg(
        F.count(F.lit(1)).alias("matches"), F.avg("p_home_win").alias("mean_forecast"),
        F.avg((F.col("outcome") == "home").cast("double")).alias("share_won"))
