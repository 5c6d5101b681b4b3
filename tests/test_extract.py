"""HTML extraction: the per-page reader on made-up pages, and the Spark jobs
on the test tables against an independent regex reading of the same pages."""

from __future__ import annotations

import html as htmllib
import re

import pyarrow as pa
import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from tryline.operators import extract, html, ingest
from tryline.sources.tables import read_named

# A made-up fixture page in the landed format, with an `a` team fallback,
# padded venue, an entity, a comment and a wrongly ordered class.
FIXTURE_PAGE = """[<div class="fixtures-results"><div class="games-list-item">
  <div class="date">Sat 28 Oct, 2023</div>
  <div class="game-time">8:00pm</div>
  <div class="venue"> Harbour &amp; Park <!-- promo --></div>
  <div class="team home">South Africa</div><div class="score home">12</div>
  <a class="team away">New Zealand</a><div class="score away">9</div>
  <a class="link-box" href="https://scores.invalid/live/south-africa-vs-new-zealand/?g=1&amp;x=2"></a>
</div>
<div class="games-list-item">
  <div class="date">Sun 29 Oct, 2023</div>
  <div class="home team">Wrong Order</div><a class="team home">Fallback Home</a>
  <div class="team away">Away Side</div>
  <div class="score home"> </div><div class="score away">N/A</div>
</div></div>]"""

# A made-up stat page: a split value, a wide block, a 'stats' block that is
# not a stat, and a repeated label.
STAT_PAGE = """[<section class="poss-ter component-box">
  <div class="stat"><div>85</div><div class="mid smaller">Carries</div><div>140</div></div>
  <div class="stat wide"><div>40 <b>%</b></div><div class="mid smaller">Possession</div><div>60%</div></div>
  <div class="stats"><div>1</div><div class="mid smaller">Not A Stat</div><div>2</div></div>
  <div class="stat"><div class="x">skip</div><div class="mid  smaller">Carries</div><div>90</div></div>
</section>]"""


def test_read_games():
    rows = html.read_games(FIXTURE_PAGE)
    assert rows[0] == (0, "Sat 28 Oct, 2023", "8:00pm", "Harbour & Park", "South Africa", "New Zealand", "12", "9")
    assert rows[1] == (1, "Sun 29 Oct, 2023", None, None, "Fallback Home", "Away Side", "", "N/A")
    assert html.read_games("[]") == []


def test_read_match_links():
    rows = html.read_match_links(FIXTURE_PAGE)
    assert rows == [
        (0, "Sat 28 Oct, 2023", "https://scores.invalid/live/south-africa-vs-new-zealand/?g=1&x=2"),
        (1, "Sun 29 Oct, 2023", None),
    ]


def test_read_game_stats():
    rows = html.read_game_stats(STAT_PAGE)
    assert rows == [
        (0, "Carries", "85", "140"),
        (1, "Possession", "40%", "60%"),
        (2, "Carries", "90", None),
    ]
    assert html.read_game_stats("[]") == []


def test_read_fragments_nested_and_exact():
    page = ('<p>x</p><div class="a fixtures-results">one<div class="fixtures-results">two</div>'
            '</div><section class="poss-ter  component-box">s</section>')
    assert html.read_fragments(page, "fixtures") == [
        (0, '<div class="a fixtures-results">one<div class="fixtures-results">two</div></div>'),
        (1, '<div class="fixtures-results">two</div>'),
    ]
    assert html.read_fragments(page, "game_stats") == [(0, '<section class="poss-ter  component-box">s</section>')]


def test_unclosed_and_void_tags():
    # The label element is never closed, so the value after it is inside it.
    page = '<div class="stat"><div>1<br></div><div class="mid smaller">Tries<div>2</div>'
    assert html.read_game_stats(page) == [(0, "Tries2", "1", "2")]
    assert html.read_fragments('<div class="fixtures-results"><p>open', "fixtures") == [
        (0, '<div class="fixtures-results"><p>open')]


def test_date_texts_and_first_year(spark):
    page = ('<div class="date">TBC</div><div class="date">Match Date: 2023-04-21</div>'
            '<div class="date">Sat 1 Jan, 2024</div>')
    assert html.read_date_texts(page) == ["TBC", "Match Date: 2023-04-21", "Sat 1 Jan, 2024"]
    from tryline.operators.extract import first_year
    df = spark.createDataFrame(
        [(["TBC", "Match Date: 2023-04-21"],), (["x2023", "2023a", "1999"],), ([],), (["18 Jan 2150"],)],
        "date_texts array<string>")
    assert [r[0] for r in df.select(first_year()).collect()] == [2023, 1999, None, None]


# --- independent reading of the landed pages with regular expressions ------

_ITEM = re.compile(r'<div class="games-list-item">(.*?)\n  </div>', re.S)


def _field(block: str, tag_class: str) -> str | None:
    m = re.search(r'<(?:div|a) class="' + tag_class + r'"[^>]*>(.*?)</(?:div|a)>', block, re.S)
    if not m:
        return None
    return htmllib.unescape(re.sub(r"<[^>]+>", "", m.group(1))).strip()


def _regex_games(content: str) -> list[tuple]:
    content = re.sub(r"<!--.*?-->", "", content, flags=re.S)
    out = []
    for i, m in enumerate(_ITEM.finditer(content)):
        b = m.group(1)
        out.append((i, _field(b, "date"), _field(b, "game-time"), _field(b, "venue"),
                    _field(b, "team home"), _field(b, "team away"),
                    _field(b, "score home"), _field(b, "score away")))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_bronze_games_match_regex_reading(spark, folder):
    docs = read_named(spark, data_dir(folder), "fixture_docs")
    got = ingest.bronze_games(docs).where(F.col("parse_error").isNull() | (F.col("parse_error") != "no_records"))
    got = {(r.source_path, r.ordinal): (r.ordinal, r.date, r.time, r.venue, r.home_team, r.away_team,
                                        r.home_score, r.away_score) for r in got.collect()}
    latest = {}
    for r in docs.collect():
        key = (r.captured_at, r.content)
        if r.path not in latest or key > latest[r.path]:
            latest[r.path] = key
    want = {}
    for path, (_, content) in latest.items():
        for rec in _regex_games(content):
            want[(path, rec[0])] = rec
    assert got == want


def _regex_stats(content: str) -> list[tuple]:
    out = []
    blocks = re.findall(r'<div class="stat(?: wide)?">(.*?)</div>\n', content, re.S)
    for i, b in enumerate(blocks):
        label = re.search(r'<div class="mid smaller">(.*?)</div>', b)
        vals = re.findall(r"<div>(.*?)</div>", b)
        squeeze = [re.sub(r"<[^>]+>", "", v).replace(" ", "") for v in vals]
        out.append((i, label.group(1) if label else None, squeeze[0] if squeeze else None,
                    squeeze[1] if len(squeeze) > 1 else None))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_bronze_game_stats_match_regex_reading(spark, folder):
    root = data_dir(folder)
    docs, lines = read_named(spark, root, "stat_docs"), read_named(spark, root, "stat_lines")
    got = ingest.bronze_game_stats(docs, lines).collect()
    loaded = {r.match_id for r in lines.select("match_id").distinct().collect()}
    best = {}
    for r in docs.collect():
        mid = re.sub("-vs-", "_", r.path.rsplit("/", 1)[-1].removeprefix("rpi_").removesuffix("_game_stats.txt"))
        if mid in loaded:
            continue
        key = (r.captured_at, r.content, r.path)
        if mid not in best or key > best[mid]:
            best[mid] = key
    want = set()
    for mid, (_, content, path) in best.items():
        recs = _regex_stats(content) or [(0, None, None, None)]
        for rec in recs:
            want.add((mid, path, *rec))
    assert {(r.match_id, r.source_path, r.ordinal, r.stat, r.home_team_stat, r.away_team_stat) for r in got} == want
    markers = [r for r in got if r.parse_error == "no_records"]
    assert all(r.stat is None and r.ordinal == 0 for r in markers)


def test_a_task_holds_the_records_of_few_pages_at_once():
    batch = pa.RecordBatch.from_pydict({"path": [str(i) for i in range(2 * extract.PAGES + 5)]})
    cut = list(extract.few_pages(iter([batch, batch.slice(0, 3), batch.slice(0, 0)])))
    assert [b.num_rows for b in cut] == [extract.PAGES, extract.PAGES, 5, 3]
    assert [p for b in cut[:3] for p in b.column("path").to_pylist()] == batch.column("path").to_pylist()


def test_plain_tags_do_not_take_the_standard_readers_way(monkeypatch):
    def slow(self, i):
        raise AssertionError("plain tag")

    want = html.read_games(FIXTURE_PAGE)
    monkeypatch.setattr(html.HTMLParser, "parse_starttag", slow)
    monkeypatch.setattr(html.HTMLParser, "parse_endtag", slow)
    assert html.read_games(FIXTURE_PAGE.replace("&amp;x=2", "")) == want


def test_plain_and_other_tags_give_the_same_elements():
    plain = '<div class="a b"><a href="x">1</a><span>2</span>\n</div><section>3'
    other = "<DIV class='a b' ><A href=x>1</A ><span\t>2</span\n>\n</div ><Section >3"
    read = lambda text: [(e.tag, e.attrs, e.trimmed_text(), len(e.elements())) for e in html.parse(text).elements()]
    assert read(plain) == read(other) == [
        ("div", {"class": "a b"}, "12", 2), ("a", {"href": "x"}, "1", 0), ("span", {}, "2", 0), ("section", {}, "3", 0)]
