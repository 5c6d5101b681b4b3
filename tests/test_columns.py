"""Column parsers, keys and names on hand-picked values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tryline.functions import columns as C


def _one(spark, col, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(col(F.col("v")).alias("out")).first()["out"]


@pytest.mark.parametrize("text,expected", [
    ("54", 54), ("54.7", 54), ("-3.9", -3), ("+4", 4), ("5.", None), ("  7  ", 7), ("007", 7),
    ("", None), ("-", None), ("N/A", None), ("1,234", None), ("1e2", None),
    ("99999999999", None), (".5", None), (None, None),
])
def test_parse_int_text(spark, text, expected):
    assert _one(spark, C.parse_int_text, text) == expected


@pytest.mark.parametrize("text,expected", [
    ("Sat 28 Oct, 2023", dt.date(2023, 10, 28)),
    ("Friday 21 April, 2023", dt.date(2023, 4, 21)),
    ("Mon 21 Apr, 2023", dt.date(2023, 4, 21)),
    ("sat 7 JAN, 2023 (postponed)", dt.date(2023, 1, 7)),
    ("Fri 31 Apr, 2023", None),
    ("Sat 29 Feb, 2023", None),
    ("Thu 29 Feb, 2024", dt.date(2024, 2, 29)),
    ("Sat 28 Octob, 2023", None),
    ("28 Oct, 2023", None),
    ("", None),
])
def test_parse_match_date(spark, text, expected):
    assert _one(spark, C.parse_match_date, text) == expected


@pytest.mark.parametrize("time,expected", [
    ("3:05pm", dt.datetime(2023, 4, 21, 15, 5)),
    ("03:05PM", dt.datetime(2023, 4, 21, 15, 5)),
    ("3:05 pm", dt.datetime(2023, 4, 21, 15, 5)),
    ("3:05pm BST", dt.datetime(2023, 4, 21, 15, 5)),
    ("12:00am", dt.datetime(2023, 4, 21, 0, 0)),
    ("12:30pm", dt.datetime(2023, 4, 21, 12, 30)),
    ("15:05", None), ("FT", None), ("", None), ("13:05pm", None), ("0:30am", None),
])
def test_parse_kickoff(spark, time, expected):
    df = spark.createDataFrame([(dt.date(2023, 4, 21), time)], "d date, t string")
    got = df.select(C.parse_kickoff("d", "t").alias("x")).first()["x"]
    assert got == expected


def test_kickoff_needs_a_date(spark):
    df = spark.createDataFrame([(None, "3:05pm")], "d date, t string")
    assert df.select(C.parse_kickoff("d", "t").alias("x")).first()["x"] is None


def test_game_key_ignores_home_and_away_order(spark):
    df = spark.createDataFrame(
        [("South Africa", "New Zealand", dt.date(2023, 10, 28))], "h string, a string, d date")
    row = df.select(C.game_key("h", "a", "d").alias("k1"), C.game_key("a", "h", "d").alias("k2"),
                    C.game_key("h", F.lit(None).cast("string"), "d").alias("k3")).first()
    assert row["k1"] == row["k2"] == "64b8c27daaceca6bbc1e19ee5eabce56"
    assert row["k3"] is None


@pytest.mark.parametrize("slug,expected", [
    ("south-africa", "South Africa"), ("france-XV", "France XV"), ("usa", "Usa"), ("", ""),
])
def test_slug_to_name(spark, slug, expected):
    assert _one(spark, C.slug_to_name, slug) == expected


def test_date_keys(spark):
    df = spark.createDataFrame([("Fri 21 Apr, 2023",), ("",), ("Fri 21 Apr, 2023 late",)], "t string")
    rows = df.select(*[c.alias(n) for c, n in zip(C.date_keys("t"), ["d", "y"])]).collect()
    assert [tuple(r) for r in rows] == [("20230421", "2023"), (None, None), (None, None)]


@pytest.mark.parametrize("path,expected", [
    ("raw/game_stat/2023/rpi_a-vs-b_20230102/rpi_a-vs-b_20230102_game_stats.txt", "a_b_20230102"),
    ("rpi_south-africa-vs-new-zealand_20231028_game_stats.txt", "south-africa_new-zealand_20231028"),
    ("x/notes.txt", "notes.txt"),
])
def test_match_id_from_path(spark, path, expected):
    assert _one(spark, C.match_id_from_path, path) == expected


@pytest.mark.parametrize("label,expected", [
    ("Carries", "carries"), ("Lineout", "lineouts"), ("Lineout Win %", "lineout_win_percent"),
    ("Possession", "possession_percent"), ("Territory", "territory_percent"),
    ("Scrum Win %", "scrums_win_percent"), ("Post Contact Metres", "post_contact_metres"),
    ("Penalties Conceded", "penalties_conceded"),
])
def test_stat_column_for_label(spark, label, expected):
    assert _one(spark, C.stat_column_for_label, label) == expected


def test_capture_parts(spark):
    rows = [
        ("raw/game_stat/2023/rpi_a-vs-b_20230102/rpi_a-vs-b_20230102_carries.txt", "rpi_a-vs-b_20230102", "carries"),
        ("raw/game_stat/2023/rpi_a-vs-b_20230102/rpi_a-vs-b_20230102_carries_metres.txt",
         "rpi_a-vs-b_20230102", "carries_metres"),
        ("raw/game_stat/2023/rpi_a-vs-b_20230102/rpi_a-vs-b_20230102_mauls.txt", None, None),
        ("raw/game_stat/2023/rpi_a-vs-b_20230102/rpi_c-vs-d_20230102_carries.txt", None, None),
        ("raw/game_stat/x23/rpi_a-vs-b_20230102/rpi_a-vs-b_20230102_carries.txt", None, None),
        ("raw/game_stat/2023/rpi_a-vs-b_20230102/_tmp_1.txt", None, None),
    ]
    df = spark.createDataFrame([(r[0],) for r in rows], "p string")
    capture, kind = C.capture_parts("p")
    got = [tuple(r) for r in df.select(capture, kind).collect()]
    assert got == [(r[1], r[2]) for r in rows]


def test_teams_from_url_and_detail_url(spark):
    df = spark.createDataFrame(
        [("https://scores.invalid/live/a-b-vs-c-vs-d/?g=1",), ("https://scores.invalid/news/x/?g=2",)], "u string")
    home, away, pair = C.teams_from_url("u")
    rows = df.select(home, away, pair, C.detail_url("u", F.lit("teams")), C.detail_url("u", F.lit("carries"))).collect()
    assert tuple(rows[0]) == ("a-b", "c-vs-d", "a-b-vs-c-vs-d",
                              "https://scores.invalid/live/a-b-vs-c-vs-d/teams/?g=1",
                              "https://scores.invalid/live/a-b-vs-c-vs-d/stats/?g=1")
    assert tuple(rows[1])[:3] == (None, None, None)


@pytest.mark.parametrize("text,expected", [
    ("20230102", dt.date(2023, 1, 2)), ("20240229", dt.date(2024, 2, 29)), ("20230229", None),
    ("2023012", None), ("2023-01-02", None), ("", None),
])
def test_compact_date(spark, text, expected):
    assert _one(spark, C.compact_date, text) == expected
