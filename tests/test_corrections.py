"""Corrected match stats, against a plain comparison of both sides' rows."""

from __future__ import annotations

import pytest
from conftest import data_dir

from tryline.operators import ingest
from tryline.plans import catalog
from tryline.sources.tables import read_named


def first_values(rows):
    """(match, label) -> (home, away) of the label's first row."""
    def order(r):
        return r.ordinal, r.home_team_stat is None, r.home_team_stat or "", r.away_team_stat is None, r.away_team_stat or ""

    found = {}
    for r in sorted((r for r in rows if r.stat is not None), key=order):
        found.setdefault((r.match_id, r.stat), (r.home_team_stat, r.away_team_stat))
    return found


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_corrections_equal_a_plain_comparison(spark, tables):
    root = data_dir(tables)
    docs, lines = read_named(spark, root, "stat_docs"), read_named(spark, root, "stat_lines")
    pages = ingest.bronze_game_stats(docs, lines.limit(0)).collect()
    held = lines.collect()
    both = {r.match_id for r in pages} & {r.match_id for r in held}
    first_load = {}
    for r in held:
        first_load[r.match_id] = min(r.loaded_at, first_load.get(r.match_id, r.loaded_at))
    old = first_values(r for r in held if r.match_id in both and r.loaded_at == first_load[r.match_id])
    new = first_values(r for r in pages if r.match_id in both)
    expected = set()
    for key in old.keys() | new.keys():
        if old.get(key) != new.get(key):
            change = "added" if key not in old else "removed" if key not in new else "changed"
            expected.add((*key, change, *old.get(key, (None, None)), *new.get(key, (None, None))))
    got = [tuple(r) for r in catalog.stat_corrections(spark, root).collect()]
    assert len(got) == len(set(got)) and set(got) == expected
    assert expected
