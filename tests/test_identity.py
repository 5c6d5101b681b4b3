"""Names, identities and histories of listed matches against plain loops over the same rows."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import Counter, defaultdict

import pytest
from conftest import data_dir

from tryline.operators import identity
from tryline.plans import catalog, loads


def pieces(name):
    padded = f" {' '.join(name.lower().split())} "
    return {padded[i:i + 3] for i in range(len(padded) - 2)} if padded.strip() else set()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_names_find_the_most_similar_team(spark, folder):
    root = data_dir(folder)
    known = {r.slug: pieces(r["name"]) for r in identity.known_teams(spark.read.parquet(f"{root}/listed_games.parquet"),
                                                                    spark.read.parquet(f"{root}/team_aliases.parquet")).collect()}
    got = catalog.team_name_matches(spark, root).collect()
    assert len({r["name"] for r in got}) == len(got)
    for r in got:
        own = pieces(r["name"])
        best = min(((-len(own & p) / len(own | p), slug) for slug, p in known.items() if own), default=(0, None))
        want = (best[1], -best[0]) if best[0] <= -0.5 else (None, None)
        assert (r.slug, r.similarity) == want, r


def test_misspelt_and_blank_names(spark):
    teams = spark.createDataFrame([("kestrel-bay", "Kestrel Bay"), ("kestrel-bar", "Kestrel Bar"), ("orsk", "Órsk")], "slug string, name string")
    names = [" KESTREL   bay", "Kestrl Bay", "Kestrel Ba", "orsk", "Órsk", " ", "", "é", None, "Somewhere Else"]
    got = identity.team_name_matches(spark.createDataFrame([(n,) for n in names], "name string"), teams).collect()
    assert {r["name"]: r.slug for r in got} == {
        " KESTREL   bay": "kestrel-bay", "Kestrl Bay": "kestrel-bay", "Kestrel Ba": "kestrel-bar", "orsk": None, "Órsk": "orsk",
        " ": None, "": None, "é": None, "Somewhere Else": None}


def test_names_are_searched_once(spark, capsys):
    teams = spark.createDataFrame([(f"t{i}", f"Team {i * 7919} United Rovers") for i in range(60)], "slug string, name string")
    listed = [f"Team {i * 7919} United Rovers" for i in range(60)] + ["Team 7919 Untied Rovers", "Rovers"]
    got = identity.team_name_matches(spark.createDataFrame([(n,) for n in listed], "name string"), teams)
    got.explain()
    assert "explode" not in capsys.readouterr().out  # later jobs read what was found and compare no names
    known = {f"t{i}": pieces(n) for i, n in enumerate(listed[:60])}
    for r in got.collect():
        own = pieces(r["name"])
        best = min((-len(own & p) / len(own | p), slug) for slug, p in known.items())
        assert (r.slug, r.similarity) == ((best[1], -best[0]) if best[0] <= -0.5 else (None, None)), r


def test_identities_do_not_search_names_for_each_side(spark, capsys):
    listed = spark.createDataFrame([("Mon 01 Jan, 2024", "Team One", "Team Two"), ("Tue 02 Jan, 2024", "Team Twoo", "Team One")],
                                   "date string, home_team string, away_team string")
    teams = spark.createDataFrame([("one", "Team One"), ("two", "Team Two")], "slug string, name string")
    names = listed.selectExpr("home_team AS name").union(listed.selectExpr("away_team"))
    got = identity.match_identities(listed, identity.team_name_matches(names, teams))
    assert {r.match_id for r in got.collect()} == {"one||two||2024-01-01"}
    got.explain()
    assert "explode" not in capsys.readouterr().out


def test_identities_read_the_listings_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def read(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    rows = [(f"{dt.date(2024, 3, day):%a %d %b, %Y}", "Ayr", "Bute") for day in (1, 2, 2, 9)]
    schema = "date string, home_team string, away_team string"
    listed = spark.createDataFrame(rows, schema).mapInArrow(read, schema)
    got = identity.match_identities(listed, spark.createDataFrame([], "name string, slug string")).collect()
    assert sorted((r.date.day, r.match_id[-2:], r.listings) for r in got) == [(1, "01", 1), (2, "01", 2), (9, "09", 1)]
    assert seen.value == len(rows)


def test_listings_of_one_match_share_an_id(spark):
    day = lambda n: f"{dt.date(2024, 1, n):%a %d %b, %Y}"
    rows = [(day(1), "A", "B"), (day(2), "B", "A"), (day(3), "A", "Bee"), (day(5), "A", "B"), (day(5), "A", "B"), (day(2), "A", "C"),
            ("soon", "A", "B"), (day(1), "Bee", "B"), (day(1), None, "B")]
    slugs = spark.createDataFrame([("A", "a"), ("B", "b"), ("Bee", "b"), ("C", None)], "name string, slug string")
    got = identity.match_identities(spark.createDataFrame(rows, "date string, home_team string, away_team string"), slugs).collect()
    assert {(r.date.day, r.home_team, r.away_team): (r.match_id, r.listings) for r in got} == {
        (1, "A", "B"): ("a||b||2024-01-01", 1), (2, "B", "A"): ("a||b||2024-01-01", 1), (3, "A", "Bee"): ("a||b||2024-01-01", 1),
        (5, "A", "B"): ("a||b||2024-01-05", 2), (2, "A", "C"): ("C||a||2024-01-02", 1)}


def test_identities_are_those_of_a_loop_over_all_listings(spark, scratch_dir):
    root = data_dir("odd")
    slugs = {r["name"]: r.slug or r["name"] for r in catalog.team_name_matches(spark, root).collect()}
    listed = Counter()
    for r in catalog._listings(spark, root).select(identity.parse_match_date("date").alias("d"), "home_team", "away_team").collect():
        if None not in tuple(r) and slugs[r.home_team] != slugs[r.away_team]:
            listed[tuple(r)] += 1
    days = defaultdict(set)
    for d, h, a in listed:
        days[tuple(sorted((slugs[h], slugs[a]), key=str.encode))].add(d)
    want = {}
    for (d, h, a), n in listed.items():
        pair = tuple(sorted((slugs[h], slugs[a]), key=str.encode))
        first = d
        while first - dt.timedelta(1) in days[pair]:
            first -= dt.timedelta(1)
        want[d, h, a] = ("||".join([*pair, str(first)]), n)
    got = loads.match_identities(spark, root, scratch_dir).collect()
    assert {(r.date, r.home_team, r.away_team): (r.match_id, r.listings) for r in got} == want and len(got) == len(want)


def listing(url, venue, home="A"):
    """A made-up listing of one match."""
    link = f'<a class="link-box" href="{url}"></a>' if url else ""
    return f'<div class="games-list-item"><div class="venue">{venue}</div><div class="team home">{home}</div>{link}</div>'


def test_history_matches_a_walk_over_landings(spark):
    rnd = random.Random(7)
    rows = []
    for page in range(4):
        for at in rnd.sample(range(400), 30):
            shown = [listing(u, rnd.choice(["X", "Y"])) for u in rnd.sample(["u1", "u2", "u3", None, "u1"], rnd.randint(0, 4))]
            rows.append((f"p{page}", "".join(shown), dt.datetime(2024, 1, 1) + dt.timedelta(days=at)))
    rows += rows[:20] + [(p, c + listing("u4", "Z"), t) for p, c, t in rows[20:25]]
    rnd.shuffle(rows)
    pages = defaultdict(dict)
    for path, content, at in rows:
        pages[path][at] = max(pages[path].get(at, ""), content)
    want = []
    for path, landed in pages.items():
        open_now = {}
        for at in sorted(landed):
            found = {}
            for item in landed[at].split('<div class="games-list-item">')[1:]:
                url = re.search('href="(.*?)"', item)
                if url:
                    found.setdefault(url[1], re.search('venue">(.*?)<', item)[1])
            for url, (since, venue) in [*open_now.items()]:
                if found.get(url) != venue:
                    want.append((path, url, since, at, venue))
                    del open_now[url]
            for url, venue in found.items():
                open_now.setdefault(url, (at, venue))
        want += [(path, url, since, None, venue) for url, (since, venue) in open_now.items()]
    got = identity.listing_history(spark.createDataFrame(rows, "path string, content string, captured_at timestamp_ntz").repartition(3))
    found = [(r.path, r.game_url, r.valid_from, r.valid_to, r.venue) for r in got.collect()]
    assert sorted(map(str, found)) == sorted(map(str, want)) and len(want) > 100
