"""Shared fixtures: one local Spark session, the test-table folders and a
DuckDB connection with the tables registered as views."""

from __future__ import annotations

import math
import os
import sys
import tempfile
from collections import Counter
from decimal import Decimal
from pathlib import Path

import duckdb
import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

TABLES = ["team_aliases", "fixture_docs", "stat_docs", "capture_files", "listed_games", "stat_lines"]


def data_dir(name: str) -> str:
    """A folder of test tables (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR."""
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, name)


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    scratch = tempfile.mkdtemp(prefix="tryline-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("tryline-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session


@pytest.fixture()
def scratch_dir():
    """A fresh folder for one test's written tables."""
    return tempfile.mkdtemp(prefix="tryline-run-")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _canon(v, places: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float, Decimal)):
        f = float(v)
        if math.isnan(f):
            return None
        return round(f, places) + 0.0
    return v


def _bag(rows, places: int) -> Counter:
    return Counter(tuple(_canon(v, places) for v in r) for r in rows)


def assert_same_rows(spark_rows, duck_rows, columns_spark, columns_duck):
    """Multiset equality of two row lists, floats compared to 6 (then 4) places."""
    assert list(columns_spark) == list(columns_duck), (columns_spark, columns_duck)
    spark_rows = [tuple(r) for r in spark_rows]
    duck_rows = [tuple(r) for r in duck_rows]
    assert len(spark_rows) == len(duck_rows), (len(spark_rows), len(duck_rows))
    for places in (6, 4):
        a, b = _bag(spark_rows, places), _bag(duck_rows, places)
        if a == b:
            return
    only_a = list((a - b).elements())[:5]
    only_b = list((b - a).elements())[:5]
    raise AssertionError(f"rows differ\nspark only: {only_a}\nduckdb only: {only_b}")
