"""Player pages: invented team sheets and player-stat pages, and an independent reading of the test tables."""

from __future__ import annotations

import datetime as dt
import html as htmllib
import re

from conftest import data_dir

from tryline.operators import html, players
from tryline.sources.tables import read_named

T0 = dt.datetime(2024, 10, 6)
DOC = "path string, content string, captured_at timestamp_ntz"


def page(capture: str, kind: str, body: str, day: int = 0) -> tuple:
    section = ('<section class="team-field component-box team-events">%s</section>' if kind == "teams"
               else '<div id="players-selector-result">%s</div>')
    return (f"raw/game_stat/2024/{capture}/{capture}_{kind}.txt", f"[{section % body}]", T0 + dt.timedelta(days=day))


def player(side: str, name: str, rest: str) -> str:
    return f'<div class="player {side}"><span class="name"> {name} </span>{rest}</div>'


def value(text: str) -> str:
    return f'<span class="value">{text}</span>'


# Invented captures: two matches, one of them with a hyphenated slug and one without a real day.
OAK, FIR = "rpi_oak-vs-elm-town_20241005", "rpi_fir-vs-oak_20240230"


def sheets(spark):
    events = '<span class="event on">46\'</span><span class="event on">x</span><span class="event off">70\'</span><span class="event try">50\'</span>'
    body = (player("home", "Ann O&#x27;Lee", '<span class="number">1</span><span class="event off">60\'</span><span class="event yellow"></span>')
            + player("home", "Ann O'Lee", '<span class="number">9</span>')
            + player("away", "Bo", '<span class="number">16</span>' + events)
            + player("away", "Cy", '<span class="number"></span>')
            + player("home away", "Both", "") + player("", "None", "") + player("home", "", "")
            + '<div class="players home"><span class="name">Not one</span></div>')
    return spark.createDataFrame([
        page(OAK, "teams", player("home", "Old", ""), day=-1), page(OAK, "teams", body), page(OAK, "teams", body),
        page(FIR, "teams", player("home", "Di", '<span class="number">2</span>')),
        page("rpi_a-vs-b_20241001", "teams", "<![ 5 malformed"), page("notes", "teams", player("home", "Stray", "")),
    ], DOC)


def stats(spark):
    return spark.createDataFrame([
        page(OAK, "carries", player("home", "Ann O'Lee", value("7")) + player("home", "Ann O'Lee", value("8"))),
        page(OAK, "carries_metres", player("home", "Ann O'Lee", value("35m")) + player("away", "Bo", value("-"))),
        page(OAK, "tackles_per_minute", player("away", "Bo", value(" 0.12 ")) + player("home", "Eve", value("5."))),
    ], DOC)


def test_team_sheets(spark):
    rows = players.silver_team_sheets(players.team_sheet_listings(sheets(spark))).collect()
    assert sorted(tuple(r) for r in rows if r.capture == OAK) == [
        (OAK, "away", "Bo", 16, 46, 70, 1, 0), (OAK, "away", "Cy", None, None, None, 0, 0), (OAK, "home", "Ann O'Lee", 1, None, 60, 0, 1)]
    assert {r.capture for r in rows} == {OAK, FIR}


def test_player_stats(spark):
    rows = {r.player: r for r in players.silver_player_stats(players.player_stat_listings(stats(spark))).collect()}
    assert set(rows) == {"Ann O'Lee", "Bo", "Eve"}
    assert (rows["Ann O'Lee"].carries, rows["Ann O'Lee"].carries_metres, rows["Ann O'Lee"].tries) == (7, 35, None)
    assert (rows["Bo"].carries_metres, rows["Bo"].tackles_per_minute, rows["Eve"].tackles_per_minute) == (None, 0.12, None)


def test_season_totals(spark):
    aliases = spark.createDataFrame([("oak", "The Oaks"), ("elm-town", None)], "slug string, name string")
    rows = players.player_season_totals(players.silver_team_sheets(players.team_sheet_listings(sheets(spark))),
                                        players.silver_player_stats(players.player_stat_listings(stats(spark))), aliases)
    assert sorted(tuple(r) for r in rows.collect()) == [
        ("Elm Town", 2024, "Bo", 1, 0, 24, 1, 0, 0, 0, 0), ("Elm Town", 2024, "Cy", 0, 0, 0, 0, 0, 0, 0, 0),
        ("The Oaks", 2024, "Ann O'Lee", 1, 1, 60, 0, 7, 35, 0, 0)]


def test_empty_table(spark):
    none = spark.createDataFrame([], DOC)
    assert players.silver_team_sheets(players.team_sheet_listings(none)).count() == 0
    assert players.silver_player_stats(players.player_stat_listings(none)).count() == 0


def test_carries_of_the_test_tables_match_a_plain_reading(spark):
    docs = read_named(spark, data_dir("odd"), "team_sheets")
    latest = {}
    for r in docs.where("path LIKE '%_carries.txt'").collect():
        m = re.fullmatch(r"raw/game_stat/\d+/(rpi_[^/]*)/\1_carries\.txt", r.path)
        if m:
            latest[m[1]] = max(latest.get(m[1], (dt.datetime.min, "")), (r.captured_at, r.content))
    want = {}
    listing = r'<div class="player (home|away)"><span class="name">([^<]*)</span><span class="value">([^<]*)</span></div>'
    for capture, (_, content) in latest.items():
        for side, name, text in re.findall(listing, content):
            number = int(text) if text.strip().isdigit() else None
            want.setdefault((capture, side, htmllib.unescape(name).strip()), number)
    silver = players.silver_player_stats(players.player_stat_listings(docs)).where("carries IS NOT NULL")
    got = {(r.capture, r.side, r.player): r.carries for r in silver.collect()}
    assert len(got) > 100 and got == {k: v for k, v in want.items() if v is not None}


def test_malformed_sections_never_stop_a_page():
    for text in ("<![>", "<![ 5 <div>", "<div>a</div><![foo[x", "<![CDATA[x]]><div>"):
        html.parse(text)
    assert html.read_game_stats('<![ 5><div class="stat"></div>') == [(0, None, None, None)]
