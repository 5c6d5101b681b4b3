"""Analyses over the team-match view: comparisons, averages, fits, correlations.

Every analysis is one lazy plan that scans, filters, joins and aggregates.
Team filters are plain literal predicates on columns that silver games copy
unchanged from bronze, so Catalyst pushes them through the deduplication
down to the file scan. Aggregations group by team or pair and combine
map-side, which keeps a team that plays in a large share of all matches
from landing in one task. Where a result is "one row per stat" (or per pair
of stats), rows are first unpivoted to (stat, value) and then aggregated
narrowly per stat, which keeps generated code small; a fixed list of the
stats makes sure every stat gets its row even when no value is kept.
"""

from __future__ import annotations

import datetime as _dt
import math
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tryline.operators.refine import SILVER_GAME_STATS_SQL, SILVER_GAMES_SQL
from tryline.schemas import CORRELATION_STATS, INT_STAT_COLUMNS, STAT_COLUMNS

VIEW_GAME_COLUMNS = [
    "game_key", "date", "datetime", "venue", "home_team", "away_team",
    "home_score", "away_score", "result", "point_difference",
]

DEFAULT_SINCE = _dt.date(2021, 1, 1)

#: Up to so many equal rows are drawn one by one in a resample; more, by the normal approximation.
RARE = 30


def _lit_date(d) -> F.Column:
    if isinstance(d, str):
        d = _dt.date.fromisoformat(d)
    return F.lit(d)


def _stack(n: int, pairs: list[str], alias: str) -> str:
    return f"stack({n}, {', '.join(pairs)}) as ({alias})"


# ---------------------------------------------------------------------------
# The view every analysis starts from
# ---------------------------------------------------------------------------


def team_match_view(games: DataFrame, stats: DataFrame, team: str | None = None,
                    silver_inputs: bool = True) -> DataFrame:
    """Silver games joined with silver stats: one row per match and named team.

    A stat row's side 'Home' names the home team; any other value names the
    away team. Only games with a key join; games without stats and stats
    without games give no row. Identical rows collapse to one.

    With ``silver_inputs`` (games distinct as whole rows, one stat row per
    key and side, as the silver tables are built) two output rows can only
    be identical when a team is recorded as playing itself, so only those
    rare rows are deduplicated; the rest of the join needs no aggregation
    over its wide rows, and a hot match key can be split by adaptive skew
    handling. Pass ``silver_inputs=False`` for arbitrary inputs.
    """
    g = games.where(F.col("game_key").isNotNull())
    if team is not None:
        g = g.where((F.col("home_team") == team) | (F.col("away_team") == team))
    s = stats.withColumnRenamed("team", "_side")
    joined = g.join(s, "game_key", "inner")
    resolved = F.when(F.col("_side") == "Home", F.col("home_team")).otherwise(F.col("away_team"))
    rows = joined.select(*VIEW_GAME_COLUMNS, resolved.alias("team"), *STAT_COLUMNS)
    if not silver_inputs:
        return rows.distinct()
    self_match = F.col("home_team").eqNullSafe(F.col("away_team"))
    return rows.where(~self_match).unionByName(rows.where(self_match).distinct())


def pair_filter(team_a: str | None, team_b: str | None) -> F.Column:
    """Rows of matches between two teams, either way round, names exact."""
    h, a = F.col("home_team"), F.col("away_team")
    return ((h == F.lit(team_a)) & (a == F.lit(team_b))) | ((h == F.lit(team_b)) & (a == F.lit(team_a)))


def most_frequent_opponent(games: DataFrame, team: str) -> str | None:
    """The name that faces ``team`` in the most distinct matches; ties to the least name.

    Computed eagerly as a one-row aggregate, so later filters on the pair
    are literals that reach the scan.
    """
    h, a = F.col("home_team"), F.col("away_team")
    rows = games.where((h == team) | (a == team)).select(
        "game_key", F.explode(F.array(F.when(h == team, a), F.when(a == team, h))).alias("opponent"))
    counts = rows.where(F.col("opponent").isNotNull()).groupBy("opponent").agg(
        F.count_distinct("game_key").alias("n"))
    best = counts.agg(F.min(F.struct((-F.col("n")).alias("neg"), F.col("opponent"))).alias("b")).first()
    return None if best is None or best["b"] is None else best["b"]["opponent"]


def games_involving(games: DataFrame, team: str) -> DataFrame:
    """Matches a team played, home or away."""
    return games.where((F.col("home_team") == team) | (F.col("away_team") == team))


def games_since(df: DataFrame, start) -> DataFrame:
    """Matches on or after a day; matches without a day are dropped."""
    return df.where(F.col("date") >= _lit_date(start))


def games_in_year(df: DataFrame, year: int) -> DataFrame:
    """Matches in one calendar year, as a range on the day (prunable)."""
    return df.where((F.col("date") >= F.lit(_dt.date(year, 1, 1))) & (F.col("date") < F.lit(_dt.date(year + 1, 1, 1))))


def team_rows(view: DataFrame, team: str) -> DataFrame:
    """A team's own rows of the team-match view."""
    return view.where(F.col("team") == team)


def opponent_rows(view: DataFrame, team: str) -> DataFrame:
    """The opponents' rows in a team's matches."""
    return games_involving(view, team).where(F.col("team").isNotNull() & (F.col("team") != team))


# ---------------------------------------------------------------------------
# Head to head
# ---------------------------------------------------------------------------


def _stat_values(rows: DataFrame, keep: list[str], cols: list[str]) -> DataFrame:
    """One row per input row and stat: (keep..., stat, value as double)."""
    pairs = [F.struct(F.lit(c).alias("stat"), F.col(c).cast("double").alias("value")) for c in cols]
    return rows.select(*keep, F.inline(F.array(*pairs)))


def _every_stat(spark, cols: list[str], keep: dict[str, str]) -> DataFrame:
    """One empty row per stat, so a stat with no value still gets its row."""
    schema = ", ".join([f"{k} {t}" for k, t in keep.items()] + ["stat string", "value double"])
    return spark.createDataFrame([tuple([None] * len(keep)) + (c, None) for c in cols], schema)


def head_to_head_comparison(view: DataFrame, team_a: str, team_b: str | None,
                            since=DEFAULT_SINCE) -> DataFrame:
    """Stat-by-stat means of two teams in their matches against each other.

    One row per integer stat: the means over each team's rows (NULLs
    skipped) and the number of values used. With ``since``, only matches on
    or after that day count and matches without a day are dropped. The
    rows are unpivoted to (team, stat, value) and grouped by stat.
    """
    kept = view.where(pair_filter(team_a, team_b))
    if since is not None:
        kept = kept.where(F.col("date") >= _lit_date(since))
    long = _stat_values(kept, ["team"], INT_STAT_COLUMNS).unionByName(
        _every_stat(view.sparkSession, INT_STAT_COLUMNS, {"team": "string"}))
    is_a, is_b = F.col("team") == F.lit(team_a), F.col("team") == F.lit(team_b)
    return long.groupBy("stat").agg(
        F.avg(F.when(is_a, F.col("value"))).alias("mean_a"),
        F.avg(F.when(is_b, F.col("value"))).alias("mean_b"),
        F.count(F.when(is_a, F.col("value"))).alias("n_a"),
        F.count(F.when(is_b, F.col("value"))).alias("n_b"),
    )


def head_to_head_all_opponents(view: DataFrame, team: str, since=None) -> DataFrame:
    """The head-to-head comparison of one team against every opponent it met.

    Opponents are the names opposite ``team`` in any of its rows; with
    ``since`` the means use only matches on or after that day, so an
    opponent met only earlier keeps its rows with NULL means. Rows are
    unpivoted to (opponent, team, stat, value) and grouped by opponent and
    stat, combining map-side.
    """
    h, a = F.col("home_team"), F.col("away_team")
    rows = view.where((h == team) | (a == team)).withColumn(
        "opponent", F.when(h == team, a).otherwise(h))
    rows = rows.where(F.col("opponent").isNotNull() & (F.col("opponent") != team))
    keep = F.lit(True) if since is None else F.coalesce(F.col("date") >= _lit_date(since), F.lit(False))
    rows = rows.withColumn("team", F.when(keep, F.col("team")))
    long = _stat_values(rows, ["opponent", "team"], INT_STAT_COLUMNS)
    is_t = F.col("team") == F.lit(team)
    is_o = F.col("team") == F.col("opponent")
    return long.groupBy("opponent", "stat").agg(
        F.avg(F.when(is_t, F.col("value"))).alias("mean_team"),
        F.avg(F.when(is_o, F.col("value"))).alias("mean_opponent"),
        F.count(F.when(is_t, F.col("value"))).alias("n_team"),
        F.count(F.when(is_o, F.col("value"))).alias("n_opponent"),
    )


def _pair_rows(view: DataFrame, team_a: str, team_b: str | None, since=None) -> DataFrame:
    kept = view.where(pair_filter(team_a, team_b))
    if since is not None:
        kept = kept.where(F.col("date") >= _lit_date(since))
    return kept


def result_counts(view: DataFrame, team_a: str, team_b: str | None, since=None) -> DataFrame:
    """How often each result occurred between two teams, each match once.

    Ranked by count descending, then result; the ranking window runs over
    the handful of distinct results only.
    """
    kept = _pair_rows(view, team_a, team_b, since).where(F.col("result").isNotNull())
    counts = kept.groupBy("result").agg(F.count_distinct("game_key").alias("n"))
    order = Window.orderBy(F.col("n").desc(), F.col("result").asc())
    return counts.select(F.row_number().over(order).cast("int").alias("rank"), "result", "n")


def win_counts(view: DataFrame, team_a: str, team_b: str | None, teams: list[str] | None = None,
               since=None) -> DataFrame:
    """Wins of each named team in the matches between two teams, 0 when none."""
    names = list(dict.fromkeys(t for t in (teams if teams is not None else [team_a, team_b]) if t is not None))
    kept = _pair_rows(view, team_a, team_b, since).select("game_key", "result").distinct()
    wide = kept.agg(*[F.count_if(F.col("result") == F.lit(t)).alias(f"w{i}") for i, t in enumerate(names)])
    if not names:
        return wide.sparkSession.createDataFrame([], "team string, wins bigint")
    pairs = []
    for i, t in enumerate(names):
        quoted = t.replace("\\", "\\\\").replace("'", "\\'")
        pairs.append(f"'{quoted}', w{i}")
    return wide.selectExpr(_stack(len(pairs), pairs, "team, wins"))


def all_pairs_head_to_head(games: DataFrame, since=None) -> DataFrame:
    """Record of every pair of teams that has met: matches, wins and draws.

    A first aggregation per (pair, match) folds conflicting copies into
    flags; the second counts per pair. Both combine map-side.
    """
    g = games.where(F.col("game_key").isNotNull() & (F.col("home_team") != F.col("away_team")))
    if since is not None:
        g = g.where(F.col("date") >= _lit_date(since))
    t1 = F.least("home_team", "away_team")
    t2 = F.greatest("home_team", "away_team")
    per_match = g.groupBy(t1.alias("team_1"), t2.alias("team_2"), "game_key").agg(
        F.max(F.col("result") == t1).alias("w1"),
        F.max(F.col("result") == t2).alias("w2"),
        F.max(F.col("result") == "draw").alias("d"),
    )
    return per_match.groupBy("team_1", "team_2").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if("w1").alias("wins_1"),
        F.count_if("w2").alias("wins_2"),
        F.count_if("d").alias("draws"),
    )


def team_season_records(games: DataFrame) -> DataFrame:
    """Played, won, drawn and lost per team and calendar year."""
    g = games.where(
        F.col("game_key").isNotNull() & F.col("date").isNotNull()
        & (F.col("home_team") != F.col("away_team"))
    )
    sides = g.select(
        "game_key", F.year("date").alias("season"), "result",
        F.explode(F.array(
            F.struct(F.col("home_team").alias("team"), F.col("away_team").alias("opp")),
            F.struct(F.col("away_team").alias("team"), F.col("home_team").alias("opp")),
        )).alias("s"),
    ).select("game_key", "season", "result", "s.team", "s.opp")
    per_match = sides.groupBy("team", "season", "game_key").agg(
        F.max(F.col("result") == F.col("team")).alias("won"),
        F.max(F.col("result") == "draw").alias("drawn"),
        F.max(F.col("result") == F.col("opp")).alias("lost"),
    )
    return per_match.groupBy("team", "season").agg(
        F.count(F.lit(1)).alias("played"),
        F.count_if("won").alias("won"),
        F.count_if("drawn").alias("drawn"),
        F.count_if("lost").alias("lost"),
    )


# ---------------------------------------------------------------------------
# Averages and profiles
# ---------------------------------------------------------------------------


def team_averages(view: DataFrame) -> DataFrame:
    """Mean of every integer stat per team (a NULL team is its own group)."""
    return view.groupBy("team").agg(
        F.count(F.lit(1)).alias("n_rows"), *[F.avg(c).alias(c) for c in INT_STAT_COLUMNS])


def team_season_averages(view: DataFrame) -> DataFrame:
    """Mean of every integer stat per team and calendar year."""
    return view.where(F.col("date").isNotNull()).groupBy("team", F.year("date").alias("season")).agg(
        F.count(F.lit(1)).alias("n_rows"), *[F.avg(c).alias(c) for c in INT_STAT_COLUMNS])


def stat_comparison(view: DataFrame, team_a: str, team_b: str | None) -> DataFrame:
    """One row per stat, one column per team: the means over the pair's matches of every date.

    The columns are called team_a and team_b whatever the teams' names are;
    all stats appear, with NULL means if the teams never met.
    """
    means = head_to_head_comparison(view, team_a, team_b, since=None)
    return means.select("stat", F.col("mean_a").alias("team_a"), F.col("mean_b").alias("team_b"))


def _profile_aggs() -> list:
    return [
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("tackles_made").alias("mean_tackles_made"),
        F.avg("tackle_completion_percent").alias("mean_tackle_completion_percent"),
    ]


def opponent_profile(view: DataFrame, team: str, year: int) -> DataFrame:
    """Each opponent's mean tackling against ``team`` in one calendar year."""
    return games_in_year(opponent_rows(view, team), year).groupBy("team").agg(*_profile_aggs())


def opponent_profiles_by_year(view: DataFrame) -> DataFrame:
    """The opponent profile of every team in every year, in one aggregation.

    Each row counts for the focal team on the other side of its match.
    """
    rows = view.where(F.col("date").isNotNull()).select(
        "*", F.explode(F.array_distinct(F.array("home_team", "away_team"))).alias("focal"))
    rows = rows.where(F.col("focal").isNotNull() & F.col("team").isNotNull() & (F.col("team") != F.col("focal")))
    return rows.groupBy(
        F.col("focal").alias("team"), F.year("date").alias("year"), F.col("team").alias("opponent")
    ).agg(*_profile_aggs())


# ---------------------------------------------------------------------------
# Least squares and correlation
# ---------------------------------------------------------------------------


def _fit_aggs(x: str, y: str) -> list:
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    xp, yp = F.when(both, F.col(x).cast("double")), F.when(both, F.col(y).cast("double"))
    return [
        F.count(xp).alias("n"),
        F.avg(xp).alias("_mx"),
        F.avg(yp).alias("_my"),
        F.var_pop(xp).alias("_vx"),
        F.var_pop(yp).alias("_vy"),
        F.covar_pop(xp, yp).alias("_cxy"),
    ]


def _fit_columns() -> list:
    ok = (F.col("n") >= 2) & (F.col("_vx") > 0)
    slope = F.when(ok, F.col("_cxy") / F.col("_vx"))
    return [
        F.col("n"),
        slope.alias("slope"),
        F.when(ok, F.col("_my") - slope * F.col("_mx")).alias("intercept"),
    ]


def linear_fit(view: DataFrame, team: str, x: str = "total_kicks", y: str = "territory_percent") -> DataFrame:
    """Least-squares line y = intercept + slope * x over a team's complete pairs.

    One row; slope and intercept are NULL with fewer than two pairs or when
    every x is equal.
    """
    rows = view.where(F.col("team") == team)
    return rows.agg(*_fit_aggs(x, y)).select(*_fit_columns())


def kicks_territory_fit_by_team(view: DataFrame, x: str = "total_kicks",
                                y: str = "territory_percent") -> DataFrame:
    """The least-squares line for every team at once."""
    rows = view.where(F.col("team").isNotNull())
    return rows.groupBy("team").agg(*_fit_aggs(x, y)).select("team", *_fit_columns())


def t_quantile(level: float, dof: F.Column) -> F.Column:
    """Two-sided Student-t quantile for confidence ``level`` and ``dof`` degrees of freedom.

    Exact for 1 and 2 degrees of freedom; otherwise the Cornish-Fisher
    expansion of Abramowitz and Stegun 26.7.5 in the normal quantile z,
    within 0.2% from 3 degrees of freedom on.
    """
    q = 0.5 + level / 2.0
    z = NormalDist().inv_cdf(q)
    g1 = (z ** 3 + z) / 4
    g2 = (5 * z ** 5 + 16 * z ** 3 + 3 * z) / 96
    g3 = (3 * z ** 7 + 19 * z ** 5 + 17 * z ** 3 - 15 * z) / 384
    g4 = (79 * z ** 9 + 776 * z ** 7 + 1482 * z ** 5 - 1920 * z ** 3 - 945 * z) / 92160
    v = dof.cast("double")
    expansion = F.lit(z) + g1 / v + g2 / (v * v) + g3 / (v * v * v) + g4 / (v * v * v * v)
    one = math.tan(math.pi * (q - 0.5))
    two = (2 * q - 1) / math.sqrt(2 * q * (1 - q))
    return F.when(dof == 1, F.lit(one)).when(dof == 2, F.lit(two)).when(dof >= 3, expansion)


def fit_band(view: DataFrame, team: str | None = None, level: float = 0.95,
             x: str = "total_kicks", y: str = "territory_percent") -> DataFrame:
    """Confidence band of the mean around the least-squares line at each observed x.

    Per team and distinct x: the number of pairs at x, the fitted value and
    ``fit ± t * s * sqrt(1/n + (x - mean_x)^2 / Sxx)``, where s is the
    residual standard error and t the Student quantile of ``level`` with
    n - 2 degrees of freedom. The band needs at least three pairs and two
    distinct x values. The view is read once: pairs are summed up per
    (team, x), and a team's line follows from those sums.
    """
    rows = view.where(F.col("team").isNotNull())
    if team is not None:
        rows = rows.where(F.col("team") == team)
    rows = rows.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    at_x = rows.groupBy("team", F.col(x).alias("x")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col(y).cast("double")).alias("y"), F.var_pop(F.col(y).cast("double")).alias("spread"))

    def total(term) -> Column:
        return F.aggregate("groups", F.lit(0.0), lambda t, g: t + g["n"] * term(g))

    n = F.col("n").cast("double")
    teams = at_x.groupBy("team").agg(F.sort_array(F.collect_list(F.struct("x", "n", "y", "spread"))).alias("groups"), F.sum("n").alias("n"))
    means = teams.select("*", (total(lambda g: g["x"]) / n).alias("mx"), (total(lambda g: g["y"]) / n).alias("my"))
    sums = means.select(
        "*", total(lambda g: (g["x"] - F.col("mx")) ** 2).alias("sxx"),
        total(lambda g: (g["x"] - F.col("mx")) * (g["y"] - F.col("my"))).alias("sxy"),
        total(lambda g: g["spread"] + (g["y"] - F.col("my")) ** 2).alias("syy"))
    slope = F.when(F.size("groups") > 1, F.try_divide("sxy", "sxx"))
    values = sums.select("team", "n", "mx", "my", "sxx", "sxy", "syy", slope.alias("slope"), F.explode("groups").alias("at"))
    ok = (F.col("n") > 2) & F.col("slope").isNotNull()
    s = F.sqrt(F.greatest(F.col("syy") - F.col("slope") * F.col("sxy"), F.lit(0.0)) / F.when(ok, n - 2))
    away = F.col("at.x") - F.col("mx")
    fit = F.col("my") + F.col("slope") * away
    half = t_quantile(level, F.col("n") - 2) * s * F.sqrt(1.0 / n + away ** 2 / F.when(ok, F.col("sxx")))
    return values.select(
        "team", F.col("at.x").alias(x), F.col("at.n").alias("n_at_x"), fit.alias("fit"),
        F.when(ok, fit - half).alias("lower"), F.when(ok, fit + half).alias("upper"))


def poisson_weight(n: Column, *draw: Column) -> Column:
    """How often a resample takes any of n equal rows: a Poisson number of mean n that depends on ``draw`` alone."""
    even = lambda *more: (F.shiftrightunsigned(F.xxhash64(*draw, *more), 11) + 0.5) / float(1 << 53)
    steps = [sum(math.exp(-1) / math.factorial(j) for j in range(k + 1)) for k in range(12)]
    one = lambda i: (lambda u: sum((u > c).cast("int") for c in steps))(even(i))
    few = F.aggregate(F.sequence(F.lit(1), F.least(n, F.lit(RARE)).cast("int")), F.lit(0), lambda total, i: total + one(i))
    normal = F.sqrt(-2 * F.log(even(F.lit("r")))) * F.cos(2 * math.pi * even(F.lit("t")))
    many = F.greatest(F.round(n + F.sqrt(n) * normal + (normal * normal - 1) / 6), F.lit(0.0))
    return F.when(n <= RARE, few).otherwise(many).cast("double")


def bootstrap_band(view: DataFrame, team: str | None = None, level: float = 0.95, resamples: int = 1000,
                   x: str = "total_kicks", y: str = "territory_percent") -> DataFrame:
    """Confidence band around the least-squares line at each observed x, from lines through resampled pairs.

    The same columns as ``fit_band``, without its assumption of normal
    errors. Pairs are counted per (x, y) first, so the resampling works on a team's
    different pairs and not on its matches, and the view is read once. Weights are hashed from
    team, pair and resample: a rerun gives the same band. lower and upper are
    NULL where fit_band's are.
    """
    rows = view.where(F.col("team").isNotNull() & F.col(x).isNotNull() & F.col(y).isNotNull())
    if team is not None:
        rows = rows.where(F.col("team") == team)
    pairs = rows.groupBy("team", F.col(x).alias("x"), F.col(y).alias("y")).agg(F.count(F.lit(1)).alias("n"))
    teams = pairs.groupBy("team").agg(F.sort_array(F.collect_list(F.struct("x", "y", "n"))).alias("pairs"), F.sum("n").alias("total"))

    def line(weight) -> Column:
        """intercept and slope through the weighted pairs; NULL if all x are equal."""
        zero = F.struct(*[F.lit(0.0).alias(c) for c in ("w", "x", "y", "xx", "xy")])

        def add(t, p):
            w = weight(p)
            return F.struct((t["w"] + w).alias("w"), (t["x"] + w * p["x"]).alias("x"), (t["y"] + w * p["y"]).alias("y"),
                            (t["xx"] + w * p["x"] * p["x"]).alias("xx"), (t["xy"] + w * p["x"] * p["y"]).alias("xy"))

        def solve(t):
            slope = F.try_divide(t["w"] * t["xy"] - t["x"] * t["y"], t["w"] * t["xx"] - t["x"] * t["x"])
            return F.struct((F.try_divide(t["y"] - slope * t["x"], t["w"])).alias("intercept"), slope.alias("slope"))

        return F.aggregate("pairs", zero, add, solve)

    fitted = teams.select("team", "pairs", "total", line(lambda p: p["n"].cast("double")).alias("fit"), F.explode(F.sequence(F.lit(1), F.lit(resamples))).alias("sample"))
    drawn = fitted.select("team", "pairs", "total", "fit", line(lambda p: poisson_weight(p["n"], F.col("team"), p["x"], p["y"], F.col("sample"))).alias("drawn"))
    at_x = F.array_distinct(F.transform("pairs", lambda p: p["x"]))
    values = drawn.select("team", "total", "fit", "drawn", "pairs", F.explode(at_x).alias("x"))
    at = lambda line: F.col(f"{line}.intercept") + F.col(f"{line}.slope") * F.col("x")
    n_at_x = F.aggregate(F.filter("pairs", lambda p: p["x"] == F.col("x")), F.lit(0).cast("long"), lambda t, p: t + p["n"])
    tail = (1 - level) / 2
    bands = values.select("team", "total", "x", n_at_x.alias("n_at_x"), at("fit").alias("fit"), at("drawn").alias("value")).groupBy("team", "x").agg(
        F.first("n_at_x").alias("n_at_x"), F.first("fit").alias("fit"), F.first("total").alias("total"),
        F.percentile("value", F.array(F.lit(tail), F.lit(1 - tail))).alias("band"))
    bound = lambda i: F.when((F.col("total") > 2) & F.col("fit").isNotNull(), F.get("band", F.lit(i)))
    return bands.select("team", F.col("x").alias(x), "n_at_x", "fit", bound(0).alias("lower"), bound(1).alias("upper"))


def pearson_cells(rows: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """Pearson cells of ``cols`` per group of ``keys``, all ordered pairs.

    Each row is unpivoted to one row per unordered pair of stats; a narrow
    aggregation per (keys, pair) then takes the population moments over the
    rows where both values are present (NULLs drop pair by pair), and each
    off-diagonal cell is mirrored. A cell is NULL with fewer than two pairs
    or a constant column; the diagonal is 1.
    """
    pairs = [
        F.struct(F.lit(x).alias("stat_x"), F.lit(y).alias("stat_y"),
                 F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"))
        for i, x in enumerate(cols) for y in cols[i:]
    ]
    long = rows.select(*keys, F.inline(F.array(*pairs)))
    if not keys:
        empty = [(x, y, None, None) for i, x in enumerate(cols) for y in cols[i:]]
        long = long.unionByName(rows.sparkSession.createDataFrame(
            empty, "stat_x string, stat_y string, x double, y double"))
    both = F.col("x").isNotNull() & F.col("y").isNotNull()
    xp, yp = F.when(both, F.col("x")), F.when(both, F.col("y"))
    moments = long.groupBy(*keys, "stat_x", "stat_y").agg(
        F.count(xp).alias("n"), F.var_pop(xp).alias("vx"), F.var_pop(yp).alias("vy"),
        F.covar_pop(xp, yp).alias("c"))
    ok = (F.col("n") >= 2) & (F.col("vx") > 0) & (F.col("vy") > 0)
    r = F.when(ok, F.when(F.col("stat_x") == F.col("stat_y"), F.lit(1.0))
               .otherwise(F.col("c") / F.sqrt(F.col("vx") * F.col("vy"))))
    cell = F.array_distinct(F.array(
        F.struct(F.col("stat_x"), F.col("stat_y"), r.alias("r")),
        F.struct(F.col("stat_y").alias("stat_x"), F.col("stat_x").alias("stat_y"), r.alias("r")),
    ))
    return moments.select(*keys, F.inline(cell))


def correlation_matrix(view: DataFrame, team_a: str, team_b: str | None,
                       cols: list[str] | None = None) -> DataFrame:
    """Pearson matrix of ``team_b``'s rows in its matches against ``team_a``.

    144 cells for the default twelve stats, even when no row is kept.
    """
    cols = cols or CORRELATION_STATS
    rows = view.where(pair_filter(team_a, team_b) & (F.col("team") == F.lit(team_b)))
    return pearson_cells(rows, [], cols)


def correlation_by_team(view: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """The Pearson matrix of every team over all its rows."""
    cols = cols or CORRELATION_STATS
    return pearson_cells(view.where(F.col("team").isNotNull()), ["team"], cols)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the analyses, over the tables listed_games,
# stat_lines and team_aliases; tests compare the jobs above with it.
# ---------------------------------------------------------------------------

_VIEW_COLS = ", ".join(f"g.{c}" for c in VIEW_GAME_COLUMNS)
_STAT_LIST = ", ".join(f"s.{c}" for c in STAT_COLUMNS)

TEAM_MATCH_VIEW_SQL = f"""
SELECT DISTINCT {_VIEW_COLS},
       CASE WHEN s.team = 'Home' THEN g.home_team ELSE g.away_team END AS team, {_STAT_LIST}
FROM ({SILVER_GAMES_SQL}) g JOIN ({SILVER_GAME_STATS_SQL}) s ON g.game_key = s.game_key
"""


def _with_view(body: str) -> str:
    return f"WITH silver_games AS ({SILVER_GAMES_SQL}), view AS ({TEAM_MATCH_VIEW_SQL}) {body}"


_OPPONENT_SQL = """
opp AS (
  SELECT name FROM (
    SELECT CASE WHEN home_team = '{a}' THEN away_team END AS name, game_key FROM silver_games WHERE home_team = '{a}'
    UNION ALL
    SELECT CASE WHEN away_team = '{a}' THEN home_team END AS name, game_key FROM silver_games WHERE away_team = '{a}'
  ) WHERE name IS NOT NULL
  GROUP BY name ORDER BY count(DISTINCT game_key) DESC, name LIMIT 1
), kept AS (
  SELECT v.* FROM view v, opp
  WHERE (v.home_team = '{a}' AND v.away_team = opp.name) OR (v.home_team = opp.name AND v.away_team = '{a}')
)"""

HEAD_TO_HEAD_COMPARISON_SQL = _with_view(
    "," + _OPPONENT_SQL.format(a="Kestrel Bay") + " SELECT * FROM ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS stat, avg(CASE WHEN k.team = 'Kestrel Bay' THEN {c} END) AS mean_a, "
        f"avg(CASE WHEN k.team = opp.name THEN {c} END) AS mean_b, "
        f"count(CASE WHEN k.team = 'Kestrel Bay' THEN {c} END) AS n_a, "
        f"count(CASE WHEN k.team = opp.name THEN {c} END) AS n_b "
        f"FROM opp LEFT JOIN (SELECT * FROM kept WHERE date >= DATE '2021-01-01') k ON true"
        for c in INT_STAT_COLUMNS
    ) + ")"
)

RESULT_COUNTS_SQL = _with_view(
    "," + _OPPONENT_SQL.format(a="Kestrel Bay") + """
    SELECT CAST(row_number() OVER (ORDER BY n DESC, result) AS INTEGER) AS rank, result, n FROM (
      SELECT result, count(DISTINCT game_key) AS n FROM kept WHERE result IS NOT NULL GROUP BY result)
    """
)

WIN_COUNTS_SQL = _with_view(
    "," + _OPPONENT_SQL.format(a="Kestrel Bay") + """
    , teams AS (SELECT 'Kestrel Bay' AS team UNION SELECT name FROM opp)
    SELECT t.team, count(DISTINCT k.game_key) AS wins
    FROM teams t LEFT JOIN kept k ON k.result = t.team GROUP BY t.team
    """
)

CORRELATION_MATRIX_SQL = _with_view(
    "," + _OPPONENT_SQL.format(a="Kestrel Bay") + """
    , rows AS (SELECT k.* FROM kept k, opp WHERE k.team = opp.name)
    """ + " SELECT * FROM (" + " UNION ALL ".join(
        f"SELECT '{x}' AS stat_x, '{y}' AS stat_y, "
        f"CASE WHEN count(*) FILTER (WHERE {x} IS NOT NULL AND {y} IS NOT NULL) >= 2 "
        f"AND var_pop({x}) FILTER (WHERE {y} IS NOT NULL) > 0 AND var_pop({y}) FILTER (WHERE {x} IS NOT NULL) > 0 "
        f"THEN {'1.0' if x == y else f'corr({x}, {y})'} END AS r FROM rows"
        for x in CORRELATION_STATS for y in CORRELATION_STATS
    ) + ")"
)

TEAM_AVERAGES_SQL = _with_view(
    "SELECT team, count(*) AS n_rows, "
    + ", ".join(f"avg({c}) AS {c}" for c in INT_STAT_COLUMNS) + " FROM view GROUP BY team"
)

TEAM_SEASON_AVERAGES_SQL = _with_view(
    "SELECT team, CAST(year(date) AS INTEGER) AS season, count(*) AS n_rows, "
    + ", ".join(f"avg({c}) AS {c}" for c in INT_STAT_COLUMNS)
    + " FROM view WHERE date IS NOT NULL GROUP BY team, year(date)"
)

OPPONENT_PROFILE_SQL = _with_view("""
SELECT team, count(*) AS n_rows, avg(tackles_made) AS mean_tackles_made,
       avg(tackle_completion_percent) AS mean_tackle_completion_percent
FROM view
WHERE (home_team = 'Kestrel Bay' OR away_team = 'Kestrel Bay') AND year(date) = 2023
  AND team IS NOT NULL AND team <> 'Kestrel Bay'
GROUP BY team
""")

OPPONENT_PROFILES_BY_YEAR_SQL = _with_view("""
SELECT focal AS team, CAST(year(date) AS INTEGER) AS year, team AS opponent, count(*) AS n_rows,
       avg(tackles_made) AS mean_tackles_made, avg(tackle_completion_percent) AS mean_tackle_completion_percent
FROM (
  SELECT v.*, f.focal FROM view v,
       (SELECT DISTINCT unnest([home_team, away_team]) AS focal) f
) WHERE date IS NOT NULL AND focal IS NOT NULL AND team IS NOT NULL AND team <> focal
  AND (home_team = focal OR away_team = focal)
GROUP BY focal, year(date), team
""".replace(
    "(SELECT DISTINCT unnest([home_team, away_team]) AS focal) f",
    "(SELECT DISTINCT home_team AS focal FROM view UNION SELECT DISTINCT away_team FROM view) f",
))

_FIT_SELECT = """count(*) FILTER (WHERE total_kicks IS NOT NULL AND territory_percent IS NOT NULL) AS n,
  CASE WHEN regr_count(territory_percent, total_kicks) >= 2 AND regr_sxx(territory_percent, total_kicks) > 0
       THEN regr_slope(territory_percent, total_kicks) END AS slope,
  CASE WHEN regr_count(territory_percent, total_kicks) >= 2 AND regr_sxx(territory_percent, total_kicks) > 0
       THEN regr_intercept(territory_percent, total_kicks) END AS intercept"""

LINEAR_FIT_SQL = _with_view(f"SELECT {_FIT_SELECT} FROM view WHERE team = 'Kestrel Bay'")

KICKS_TERRITORY_FIT_BY_TEAM_SQL = _with_view(
    f"SELECT team, {_FIT_SELECT} FROM view WHERE team IS NOT NULL GROUP BY team")

CORRELATION_BY_TEAM_SQL = _with_view(
    " SELECT * FROM (" + " UNION ALL ".join(
        f"SELECT team, '{x}' AS stat_x, '{y}' AS stat_y, "
        f"CASE WHEN count(*) FILTER (WHERE {x} IS NOT NULL AND {y} IS NOT NULL) >= 2 "
        f"AND var_pop({x}) FILTER (WHERE {y} IS NOT NULL) > 0 AND var_pop({y}) FILTER (WHERE {x} IS NOT NULL) > 0 "
        f"THEN {'1.0' if x == y else f'corr({x}, {y})'} END AS r FROM view WHERE team IS NOT NULL GROUP BY team"
        for x in CORRELATION_STATS for y in CORRELATION_STATS
    ) + ")"
)

HEAD_TO_HEAD_ALL_OPPONENTS_SQL = _with_view(
    """, rows AS (
      SELECT *, CASE WHEN home_team = 'Kestrel Bay' THEN away_team ELSE home_team END AS opponent
      FROM view WHERE home_team = 'Kestrel Bay' OR away_team = 'Kestrel Bay'
    ) SELECT * FROM (""" + " UNION ALL ".join(
        f"SELECT opponent, '{c}' AS stat, avg(CASE WHEN team = 'Kestrel Bay' THEN {c} END) AS mean_team, "
        f"avg(CASE WHEN team = opponent THEN {c} END) AS mean_opponent, "
        f"count(CASE WHEN team = 'Kestrel Bay' THEN {c} END) AS n_team, "
        f"count(CASE WHEN team = opponent THEN {c} END) AS n_opponent "
        f"FROM rows WHERE opponent IS NOT NULL AND opponent <> 'Kestrel Bay' GROUP BY opponent"
        for c in INT_STAT_COLUMNS
    ) + ")"
)

ALL_PAIRS_HEAD_TO_HEAD_SQL = f"""
WITH g AS (
  SELECT least(home_team, away_team) AS team_1, greatest(home_team, away_team) AS team_2, game_key, result
  FROM ({SILVER_GAMES_SQL}) WHERE game_key IS NOT NULL AND home_team <> away_team
)
SELECT team_1, team_2, count(DISTINCT game_key) AS games,
       count(DISTINCT CASE WHEN result = team_1 THEN game_key END) AS wins_1,
       count(DISTINCT CASE WHEN result = team_2 THEN game_key END) AS wins_2,
       count(DISTINCT CASE WHEN result = 'draw' THEN game_key END) AS draws
FROM g GROUP BY team_1, team_2
"""

TEAM_SEASON_RECORDS_SQL = f"""
WITH g AS (
  SELECT * FROM ({SILVER_GAMES_SQL})
  WHERE game_key IS NOT NULL AND date IS NOT NULL AND home_team IS NOT NULL AND away_team IS NOT NULL
    AND home_team <> away_team
), sides AS (
  SELECT home_team AS team, away_team AS opp, year(date) AS season, game_key, result FROM g
  UNION ALL
  SELECT away_team, home_team, year(date), game_key, result FROM g
)
SELECT team, CAST(season AS INTEGER) AS season, count(DISTINCT game_key) AS played,
       count(DISTINCT CASE WHEN result = team THEN game_key END) AS won,
       count(DISTINCT CASE WHEN result = 'draw' THEN game_key END) AS drawn,
       count(DISTINCT CASE WHEN result = opp THEN game_key END) AS lost
FROM sides GROUP BY team, season
"""
