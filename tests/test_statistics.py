"""Statistics against brute-force versions: Pearson cells, least squares and
its band, on small generated tables with NULLs and constant columns."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tryline.operators import analysis
from tryline.operators.analysis import pearson_cells
from tryline.schemas import CORRELATION_STATS, INT_STAT_COLUMNS, STAT_COLUMNS


def _brute_r(xs, ys):
    pairs = [(x, y) for x, y in zip(xs, ys) if x is not None and y is not None]
    if len(pairs) < 2:
        return None
    x = np.array([p[0] for p in pairs], float)
    y = np.array([p[1] for p in pairs], float)
    if x.var() == 0 or y.var() == 0:
        return None
    return float(((x - x.mean()) * (y - y.mean())).mean() / math.sqrt(x.var() * y.var()))


def test_worked_example(spark):
    df = spark.createDataFrame([(1, 1), (2, 5), (4, 6), (None, 9), (7, None)], "a int, b int")
    cells = {(r.stat_x, r.stat_y): r.r for r in pearson_cells(df, [], ["a", "b"]).collect()}
    assert round(cells[("a", "b")], 6) == 0.866025 and cells[("b", "a")] == cells[("a", "b")]
    assert cells[("a", "a")] == 1.0


values = st.lists(st.tuples(st.sampled_from(["p", "q"]), st.one_of(st.none(), st.integers(0, 4)),
                            st.one_of(st.none(), st.integers(0, 4)), st.one_of(st.none(), st.just(3))),
                  min_size=0, max_size=12)


@settings(max_examples=15, deadline=None)
@given(values)
def test_pearson_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "g string, a int, b int, c int")
    got = {(r.g, r.stat_x, r.stat_y): r.r for r in pearson_cells(df, ["g"], ["a", "b", "c"]).collect()}
    pdf = pd.DataFrame(rows, columns=["g", "a", "b", "c"])
    want = {}
    for g, part in pdf.groupby("g"):
        for x in "abc":
            for y in "abc":
                col = lambda n: [None if pd.isna(v) else v for v in part[n]]
                r = _brute_r(col(x), col(y))
                want[(g, x, y)] = (1.0 if r is not None else None) if x == y else r
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert (got[k] is None) == (v is None), k
        if v is not None:
            assert abs(got[k] - v) < 1e-9, k


def _view(spark, rows):
    schema = ", ".join(
        ["game_key string", "date date", "datetime timestamp_ntz", "venue string", "home_team string",
         "away_team string", "home_score int", "away_score int", "result string", "point_difference int",
         "team string"]
        + [f"{c} {'string' if c == 'kick_to_pass_ratio' else 'int'}" for c in STAT_COLUMNS])
    full = []
    for team, kicks, territory in rows:
        row = {c: None for c in STAT_COLUMNS}
        row.update(total_kicks=kicks, territory_percent=territory)
        full.append(tuple([None, None, None, None, "A", "B", None, None, None, None, team]
                          + [row[c] for c in STAT_COLUMNS]))
    return spark.createDataFrame(full, schema)


def test_linear_fit_and_band_match_numpy(spark):
    rows = [("A", 10, 40), ("A", 12, 45), ("A", 12, 47), ("A", 20, 60), ("A", None, 50), ("A", 15, None),
            ("B", 5, 5), ("B", 5, 9)]
    view = _view(spark, rows)
    fit = analysis.linear_fit(view, "A").first()
    x = np.array([10, 12, 12, 20], float)
    y = np.array([40, 45, 47, 60], float)
    slope, intercept = np.polyfit(x, y, 1)
    assert fit.n == 4 and abs(fit.slope - slope) < 1e-9 and abs(fit.intercept - intercept) < 1e-9
    constant = analysis.linear_fit(view, "B").first()
    assert constant.n == 2 and constant.slope is None and constant.intercept is None
    assert analysis.linear_fit(view, "nobody").first().n == 0

    band = {r.total_kicks: r for r in analysis.fit_band(view, "A").collect()}
    resid = y - (intercept + slope * x)
    s = math.sqrt((resid ** 2).sum() / (len(x) - 2))
    sxx = ((x - x.mean()) ** 2).sum()
    for xv in (10, 12, 20):
        fitted = intercept + slope * xv
        # Student t quantile for 97.5% and n - 2 = 2 degrees of freedom.
        half = 4.302652729911275 * s * math.sqrt(1 / len(x) + (xv - x.mean()) ** 2 / sxx)
        assert abs(band[xv].fit - fitted) < 1e-9
        assert abs(band[xv].upper - (fitted + half)) < 1e-6 and abs(band[xv].lower - (fitted - half)) < 1e-6
    assert band[12].n_at_x == 2


def test_empty_inputs_keep_their_rows(spark):
    view = _view(spark, [])
    assert analysis.correlation_matrix(view, "A", "B").count() == len(CORRELATION_STATS) ** 2
    h2h = analysis.head_to_head_comparison(view, "A", "B")
    rows = h2h.collect()
    assert len(rows) == len(INT_STAT_COLUMNS) and all(r.n_a == 0 and r.mean_a is None for r in rows)
    assert [tuple(r) for r in analysis.win_counts(view, "A", "B").orderBy("team").collect()] == [("A", 0), ("B", 0)]
    assert analysis.result_counts(view, "A", "B").count() == 0
    assert analysis.linear_fit(view, "A").where(F.col("n") == 0).count() == 1


@pytest.mark.parametrize("dof,expected", [(1, 12.7062047362), (2, 4.3026527299), (3, 3.1824463053),
                                          (5, 2.5705818366), (10, 2.2281388520), (30, 2.0422724563)])
def test_t_quantile_against_tables(spark, dof, expected):
    got = spark.range(1).select(analysis.t_quantile(0.95, F.lit(dof))).first()[0]
    assert abs(got - expected) / expected < 0.002
