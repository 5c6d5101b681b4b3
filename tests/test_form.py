"""Form, forecasts, styles, unusual stats and the resampled band against plain computations."""

from __future__ import annotations

import datetime
import math
from collections import defaultdict

import numpy as np
import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from tryline.operators import analysis, form, styles
from tryline.plans import catalog, loads
from tryline.schemas import CORRELATION_STATS


@pytest.fixture(scope="module")
def games(spark):
    return catalog.refreshed_games(spark, data_dir("odd")).cache()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_refreshed_games_are_those_of_the_fixture_flow(spark, folder):
    root = data_dir(folder)
    assert sorted(map(str, catalog.refreshed_games(spark, root).collect())) == sorted(map(str, catalog.fixtures_to_silver(spark, root).collect()))


def matches_of(games):
    rows = defaultdict(set)
    for r in games.where("game_key IS NOT NULL AND home_score IS NOT NULL AND away_score IS NOT NULL AND home_team != away_team").collect():
        rows[r.game_key].add((r.date, r.home_team, r.away_team, r.home_score, r.away_score))
    return {k: min(v) for k, v in rows.items() if len(v) == 1}


def form_of(matches):
    played = defaultdict(list)
    for key, (day, home, away, h, a) in matches.items():
        played[home].append((day, key, h, a))
        played[away].append((day, key, a, h))
    out = {}
    for key, (day, home, away, *_) in matches.items():
        for team, other in ((home, away), (away, home)):
            last = sorted((m for m in played[team] if m[0] < day), reverse=True)[:5]
            mean = lambda i: sum(m[i] for m in last) / len(last) if last else None
            out[key, team] = (day, other, len(last), mean(2), mean(3), sum(m[2] > m[3] for m in last), (day - last[0][0]).days if last else None)
    return out


def test_form_matches_a_loop_over_earlier_matches(games):
    want = form_of(matches_of(games))
    got = {(r.game_key, r.team): tuple(r)[2:] for r in form.team_form(games).collect()}
    assert got.keys() == want.keys() and len(got) > 1000
    assert all(got[k] == pytest.approx(want[k]) if None not in want[k] else got[k] == want[k] for k in want)


def test_form_counts_no_match_of_the_same_day(spark):
    rows = [("k1", "2024-01-01", "A", "B", 3, 1), ("k2", "2024-01-01", "A", "C", 0, 9), ("k3", "2024-01-04", "B", "A", 5, 5), ("k3", "2024-01-04", "B", "A", 5, 5),
            ("k4", "2024-01-04", "A", "C", 1, 0), ("k4", "2024-01-04", "A", "C", 2, 0), (None, "2024-01-02", "A", "C", 1, 0), ("k5", "2024-01-09", "A", "A", 1, 0)]
    table = spark.createDataFrame(rows, "game_key string, date string, home_team string, away_team string, home_score int, away_score int").withColumn("date", F.to_date("date"))
    got = {(r.game_key, r.team): (r.form_matches, r.points_for, r.points_against, r.wins, r.days_rest) for r in form.team_form(table).collect()}
    assert got == {("k1", "A"): (0, None, None, 0, None), ("k1", "B"): (0, None, None, 0, None), ("k2", "A"): (0, None, None, 0, None),
                   ("k2", "C"): (0, None, None, 0, None), ("k3", "A"): (2, 1.5, 5.0, 1, 3), ("k3", "B"): (1, 1.0, 3.0, 0, 3)}


def test_forecasts_match_a_dense_fit_and_hold_on_the_season(spark, games, scratch_dir):
    matches, before = matches_of(games), form_of(matches_of(games))

    def inputs(key, home, away):
        value = lambda t: (((t[3] or 0) - (t[4] or 0)) / 10, t[5] / t[2] if t[2] else 0)
        h, a = value(before[key, home]), value(before[key, away])
        return 1.0, h[0] - a[0], h[1] - a[1]

    taught = [(inputs(k, m[1], m[2]), m[3] > m[4]) for k, m in matches.items() if m[0].year < 2024 and m[3] != m[4]]
    x, won, w = np.array([t[0] for t in taught]), np.array([t[1] for t in taught], float), np.zeros(3)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ w))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(3), x.T @ (won - p) - w)
    got = loads.match_forecasts(spark, data_dir("odd"), scratch_dir).collect()
    assert {r.game_key for r in got} == {k for k, m in matches.items() if m[0].year == 2024}
    for r in got:
        assert r.p_home_win == pytest.approx(1 / (1 + math.exp(-np.dot(w, inputs(r.game_key, r.home_team, r.away_team)))), abs=1e-6)
        h, a = matches[r.game_key][3:]
        assert r.outcome == ("home" if h > a else "away" if a > h else "draw")
    tenths = spark.read.parquet(f"{scratch_dir}/models/forecast_calibration").collect()
    decided = sum(r.outcome != "draw" for r in got)
    assert sum(t.matches for t in tenths) == decided
    assert sum(t.matches * abs(t.mean_forecast - t.share_won) for t in tenths) / decided < 0.1


def test_weights_stay_finite_without_or_with_one_sided_results(spark):
    rows = spark.createDataFrame([(1.0, True), (2.0, True)], "x double, won boolean")
    assert form.logistic_fit(rows.limit(0), ["x"], "won") == [0.0, 0.0]
    assert all(0 < w < 3 for w in form.logistic_fit(rows, ["x"], "won"))


def made_up_stats(seed=3, n=60):
    rng = np.random.default_rng(seed)
    x = rng.normal(0, 1, (n, 12)) @ rng.normal(0, 1, (12, 12)) * np.arange(1, 13) + 50
    x[:, 4] = 7
    return x


def test_styles_match_a_dense_solution(spark):
    x = made_up_stats()
    rows = [(f"t{i}", *map(float, v)) for i, v in enumerate(x)] + [(None, *[1.0] * 12), ("gap", None, *[1.0] * 11)]
    places, weights = styles.playing_styles(spark.createDataFrame(rows, ["team", *CORRELATION_STATS]))
    got = np.array([[r.style_1, r.style_2, r.style_3] for r in sorted(places.collect(), key=lambda r: int(r.team[1:]))])
    z = (x - x.mean(axis=0)) / np.where(x.std(axis=0) > 1e-9, x.std(axis=0, ddof=1), 1)
    _, sizes, directions = np.linalg.svd(z, full_matrices=False)
    want = z @ directions[:3].T
    assert np.allclose(np.abs(got), np.abs(want), atol=1e-6)
    assert sorted({round(w[1], 9) for w in weights}, reverse=True) == pytest.approx(sizes[:3] ** 2 / 59 / 11)
    for k in (1, 2, 3):
        assert max((w[3] for w in weights if w[0] == k), key=abs) > 0


def test_unusual_lines_match_a_dense_distance(spark):
    x = made_up_stats()
    x[5] += x.std(axis=0) * np.array([9, -9] * 6)
    rows = [(f"g{i}", "Home", *map(float, v)) for i, v in enumerate(x)]
    rows[0] = (*rows[0][:2], None, *rows[0][3:])
    x[0, 0] = x[1:, 0].mean()
    schema = ["game_key", "team", *CORRELATION_STATS]
    got = {int(r.game_key[1:]): r for r in styles.unusual_stat_lines(spark.createDataFrame(rows, schema)).collect()}
    varied = np.delete(x, 4, axis=1)
    d = varied - varied.mean(axis=0)
    want = np.sqrt(np.einsum("ij,jk,ik->i", d, np.linalg.inv(np.cov(varied.T)), d))
    assert [got[i].distance for i in range(60)] == pytest.approx(want.tolist(), rel=1e-6)
    names = [c for i, c in enumerate(CORRELATION_STATS) if i != 4]
    assert [got[i].top_stat for i in range(60)] == [names[j] for j in np.abs(d / d.std(axis=0)).argmax(axis=1)]
    assert got[0].missing == 1 and max(got, key=lambda i: got[i].distance) == 5
    same = styles.unusual_stat_lines(spark.createDataFrame([("a", "Home", *[1.0] * 12)] * 2, schema)).first()
    assert (same.distance, same.top_stat, same.missing) == (None, None, 0)


def test_resampled_band_repeats_and_lies_near_the_t_band(spark):
    rng = np.random.default_rng(1)
    kicks = rng.integers(10, 30, 400)
    rows = [("A", int(k), int(round(30 + k + e))) for k, e in zip(kicks, rng.normal(0, 6, 400))] + [("A", None, 4), ("B", 5, 5), ("B", 5, 7), ("B", 5, 9)]
    view = spark.createDataFrame(rows, "team string, total_kicks int, territory_percent int")
    band = {r.total_kicks: r for r in analysis.bootstrap_band(view, "A").collect()}
    assert band == {r.total_kicks: r for r in analysis.bootstrap_band(view.repartition(5), "A").collect()}
    exact = {r.total_kicks: r for r in analysis.fit_band(view, "A").collect()}
    assert band.keys() == exact.keys()
    for x, r in exact.items():
        assert (band[x].n_at_x, band[x].fit) == (r.n_at_x, pytest.approx(r.fit))
        assert band[x].lower == pytest.approx(r.lower, abs=0.25 * (r.upper - r.lower)) and band[x].upper == pytest.approx(r.upper, abs=0.25 * (r.upper - r.lower))
    flat = analysis.bootstrap_band(view, "B").first()
    assert (flat.n_at_x, flat.fit, flat.lower, flat.upper) == (3, None, None, None)


@pytest.mark.parametrize("n", [1, 12, 400])
def test_resampling_weights_have_mean_and_variance_n(spark, n):
    row = spark.range(20000).select(analysis.poisson_weight(F.lit(n), F.col("id")).alias("w")).agg(F.avg("w"), F.var_samp("w")).first()
    assert row[0] == pytest.approx(n, rel=0.03) and row[1] == pytest.approx(n, rel=0.05)


def test_forecasts_take_each_listing_once(spark):
    read = spark.sparkContext.accumulator(0)

    def seen(score):
        read.add(1)
        return score

    rows = [(f"{y}-{i}", datetime.date(y, 1, 1 + i), "A" if i % 2 else "B", "B" if i % 2 else "A", i % 5, (i * y) % 7) for y in (2022, 2023) for i in range(20)]
    table = spark.createDataFrame(rows, "game_key string, date date, home_team string, away_team string, home_score int, away_score int")
    table = table.withColumn("home_score", F.udf(seen, "int").asNondeterministic()("home_score"))
    forecasts, _ = form.match_forecasts(table, 2023)
    assert forecasts.count() == 20
    assert read.value == len(rows)


def test_pages_are_read_before_they_meet_the_stored_rows(spark, capsys):
    catalog.refreshed_games(spark, data_dir("sf0.001")).explain()
    plan = capsys.readouterr().out
    assert "Union" in plan and "MapInArrow" not in plan
