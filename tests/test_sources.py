"""Document scans, file listings, landing paths and small table helpers."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tryline.functions.columns import landing_path
from tryline.sources.tables import conform_schema, raw_manifest, scan_documents, union_slices


def _write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_scan_documents_and_manifest(spark, scratch_dir):
    # Made-up landed files in the raw folder layout.
    root = os.path.join(scratch_dir, "lake")
    _write(f"{root}/raw/game/felland/fixtures_felland_2023.txt", '[<div class="fixtures-results"></div>]')
    _write(f"{root}/raw/game_stat/2023/rpi_a-vs-b_20230102/rpi_a-vs-b_20230102_game_stats.txt", "[]")
    _write(f"{root}/raw/game_stat/2023/rpi_a-vs-b_20230102/rpi_a-vs-b_20230102_carries.txt", "Ünïcode")
    docs = {r.path: r.content for r in scan_documents(spark, root).collect()}
    assert docs["raw/game/felland/fixtures_felland_2023.txt"].startswith("[<div")
    assert docs["raw/game_stat/2023/rpi_a-vs-b_20230102/rpi_a-vs-b_20230102_carries.txt"] == "Ünïcode"
    names = sorted(r.file_name for r in raw_manifest(spark, root).collect())
    assert names == ["rpi_a-vs-b_20230102_game_stats.txt"]


def test_landing_path(spark):
    df = spark.createDataFrame([("South Africa", "2023", "match", None), ("x", "2023", "rpi_a", "tries")],
                               "team string, year string, prefix string, stat string")
    got = [r[0] for r in df.select(landing_path("test_root", F.col("team"), F.col("year"), F.col("prefix"),
                                                F.col("stat"))).collect()]
    assert got == ["test_root/games/match_South Africa_2023.txt", "test_root/game_stats/2023/rpi_a/rpi_a_tries.txt"]


def test_union_slices_and_conform_schema(spark):
    a = spark.createDataFrame([(1, "x")], "id int, s string")
    b = spark.createDataFrame([(2,)], "id int")
    both = union_slices(a, b)
    assert sorted((r.id, r.s) for r in both.collect()) == [(1, "x"), (2, None)]
    out = conform_schema(both, spark.createDataFrame([], "s string, id bigint, extra double").schema)
    assert out.columns == ["s", "id", "extra"] and dict(out.dtypes)["id"] == "bigint"


def test_read_slices_prunes_folders(spark, scratch_dir):
    from tryline.sources.sinks import write_slices
    from tryline.sources.tables import read_slices

    df = spark.createDataFrame([(2023, "a", 1), (2023, "b", 2), (2024, "a", 3)], "season int, team string, v int")
    path = os.path.join(scratch_dir, "t")
    write_slices(df, path, ["season", "team"])
    got = read_slices(spark, path, season=2023, team=["a", "b"])
    assert sorted(r.v for r in got.collect()) == [1, 2]
    import contextlib
    import io
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        got.explain()
    assert "PartitionFilters: [isnotnull(season" in out.getvalue()


def test_side_helpers_agree(spark):
    from tryline.operators.refine import stack_sides, unpivot_sides

    rows = spark.createDataFrame([("m", 0, "Carries", "1", None), ("m", 1, "Tries", None, "2")],
                                 "match_id string, ordinal int, stat string, home_team_stat string, away_team_stat string")
    a = sorted(tuple(r) for r in stack_sides(rows).collect())
    b = sorted(tuple(r) for r in unpivot_sides(rows).collect())
    assert a == b and len(a) == 4


def test_split_match_id_and_unsorted_key(spark):
    from tryline.functions.columns import game_key, split_match_id

    df = spark.createDataFrame([("south-africa_new-zealand_20231028",)], "m string")
    assert tuple(df.select(*split_match_id("m")).first()) == ("south-africa", "new-zealand", "20231028")
    keys = spark.createDataFrame([("South Africa", "New Zealand")], "h string, a string").select(
        game_key("h", "a", F.lit("2023-10-28").cast("date"), canonical=False)).first()[0]
    assert keys == "1db1e04f10121a7bcf63df215bceefc4"


def test_many_folders_are_listed_by_few_tasks(spark, scratch_dir):
    from tryline.sources.sinks import write_slices
    from tryline.sources.tables import read_table

    write_slices(spark.range(40).selectExpr("id AS team", "id AS v"), f"{scratch_dir}/t", ["team"])
    sc, key = spark.sparkContext, "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(key)
    sc.setJobGroup("listing", "lists the folders")
    try:
        rows = read_table(spark, f"{scratch_dir}/t")
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    jobs = [sc.statusTracker().getJobInfo(j) for j in sc.statusTracker().getJobIdsForGroup("listing")]
    tasks = [sc.statusTracker().getStageInfo(s).numTasks for j in jobs for s in j.stageIds]
    assert tasks and max(tasks) <= 4 * sc.defaultParallelism < 40
    assert spark.conf.get(key) == before and rows.count() == 40
