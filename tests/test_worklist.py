"""The fetch work list against a plain per-kind anti-join, on the test tables."""

from __future__ import annotations

from collections import Counter

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from tryline.functions.columns import capture_name, detail_url, teams_from_url
from tryline.operators import ingest
from tryline.schemas import ARTIFACT_KINDS
from tryline.sources.tables import read_named


def _plain(links, files):
    home, away, _ = teams_from_url("game_url")
    caps = (links.where(F.col("game_date").isNotNull() & F.col("game_url").isNotNull())
            .select(capture_name(home, away, F.col("game_date")).alias("capture"), "game_url")
            .where(F.col("capture").isNotNull()).groupBy("capture").agg(F.min("game_url").alias("game_url")))
    wanted = caps.select("capture", "game_url", F.explode(F.array(*[F.lit(k) for k in ARTIFACT_KINDS])).alias("kind"))
    held = ingest.capture_artifacts(files)
    return wanted.join(held, ["capture", "kind"], "left_anti").select(
        "capture", "kind", detail_url("game_url", "kind").alias("url"))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_worklist_matches_plain_anti_join(spark, folder):
    root = data_dir(folder)
    links = ingest.extract_match_links(read_named(spark, root, "fixture_docs"))
    files = read_named(spark, root, "capture_files")
    got = Counter(tuple(r) for r in ingest.fetch_worklist(links, files).collect())
    want = Counter(tuple(r) for r in _plain(links, files).collect())
    assert got == want and len(got) > 0
    assert max(got.values()) == 1


def test_complete_capture_gives_no_row(spark):
    # A made-up capture folder holding every kind for one match and one kind for another.
    links = spark.createDataFrame(
        [("p", 0, "20230102", "2023", "https://scores.invalid/live/a-vs-b/?g=1"),
         ("p", 1, "20230103", "2023", "https://scores.invalid/live/c-vs-d/?g=2")],
        "path string, ordinal int, game_date string, game_year string, game_url string")
    paths = [f"raw/game_stat/2023/rpi_a-vs-b_20230102/rpi_a-vs-b_20230102_{k}.txt" for k in ARTIFACT_KINDS]
    paths.append("raw/game_stat/2023/rpi_c-vs-d_20230103/rpi_c-vs-d_20230103_carries_metres.txt")
    files = spark.createDataFrame([(p, 1, None) for p in paths], "path string, length bigint, modified_at timestamp_ntz")
    rows = ingest.fetch_worklist(links, files).collect()
    assert {r.capture for r in rows} == {"rpi_c-vs-d_20230103"}
    assert len(rows) == len(ARTIFACT_KINDS) - 1
    teams = [r.url for r in rows if r.kind == "teams"]
    assert teams == ["https://scores.invalid/live/c-vs-d/teams/?g=2"]
