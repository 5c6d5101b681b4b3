"""Season ratings against a direct solution of their equations."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from conftest import data_dir

from tryline.operators import ratings
from tryline.plans import catalog
from tryline.sources.sinks import materialize


def solved(rows):
    """(season, team) -> (games, wins, losses, rating) from silver game rows, one dense system a season."""
    results, games = defaultdict(set), {}
    for r in rows:
        if r.game_key is not None and r.home_team != r.away_team:
            games[r.game_key] = (r.date.year, r.home_team, r.away_team)
            results[r.game_key] |= {r.result} - {None}
    seasons = defaultdict(list)
    for key, (season, home, away) in games.items():
        if len(results[key]) == 1 and results[key] <= {"draw", home, away}:
            seasons[season].append((home, away, *results[key]))
    out = {}
    for season, played in seasons.items():
        index = {t: i for i, t in enumerate(sorted({t for home, away, _ in played for t in (home, away)}))}
        matrix, record = 2 * np.eye(len(index)), np.zeros((len(index), 3), int)
        for home, away, result in played:
            for team, other in ((home, away), (away, home)):
                i = index[team]
                matrix[i, i] += 1
                matrix[i, index[other]] -= 1
                record[i] += (1, result == team, result == other)
        rating = np.linalg.solve(matrix, 1 + (record[:, 1] - record[:, 2]) / 2)
        out |= {(season, t): (*record[i].tolist(), rating[i]) for t, i in index.items()}
    return out


def test_ratings_solve_the_equations(spark):
    games = catalog.silver_games(spark, data_dir("odd")).where("year(date) >= 2022")
    want = solved(games.collect())
    got = {(r.season, r.team): (r.games, r.wins, r.losses, r.rating) for r in ratings.team_ratings(games).collect()}
    assert set(got) == set(want) and len(got) > 50
    for key, row in want.items():
        assert got[key][:3] == row[:3] and got[key][3] == pytest.approx(row[3], abs=1e-6)


def test_disputed_results_and_no_games(spark):
    schema = "game_key string, date date, home_team string, away_team string, result string"
    rows = spark.sql("""SELECT * FROM VALUES ('1', DATE'2023-01-01', 'A', 'B', 'A'), ('1', DATE'2023-01-01', 'B', 'A', 'A'),
        ('1', DATE'2023-01-01', 'A', 'B', NULL), ('2', DATE'2023-02-01', 'A', 'B', 'A'), ('2', DATE'2023-02-01', 'A', 'B', 'B'),
        ('3', DATE'2023-03-01', 'A', 'C', 'Z'), ('4', DATE'2023-04-01', 'D', 'D', 'D'), (NULL, NULL, 'A', 'B', 'A')
        AS t(game_key, date, home_team, away_team, result)""")
    got = {r.team: (r.games, r.wins, r.losses, round(r.rating, 6)) for r in ratings.team_ratings(rows).collect()}
    assert got == {"A": (1, 1, 0, 0.625), "B": (1, 0, 1, 0.375)}
    assert ratings.team_ratings(spark.createDataFrame([], schema)).count() == 0


def test_steps_pass_on_numbers_not_names(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(ratings, "materialize", lambda df: stored.append(df.dtypes) or materialize(df))
    ratings.team_ratings(catalog.silver_games(spark, data_dir("sf0.001"))).collect()
    texts = [any(kind == "string" for _, kind in columns) for columns in stored]
    assert sum(texts) == 2 and texts[:2] == [True, True] and len(texts) > 4
