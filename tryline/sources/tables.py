"""Reading stored tables and raw documents.

Tables are Parquet (or any Spark file format) at rest. A table that has not
been written yet reads as an empty, typed DataFrame, so a lakehouse can be
built up from nothing.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tryline.functions.columns import fixture_season, stat_season


def table_path(root: str, name: str) -> str:
    """Location of a named table file under a lakehouse root."""
    return f"{root.rstrip('/')}/{name}.parquet"


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """While it lasts, folders are listed by at most four tasks per core.

    Spark starts a task for every folder, up to 10,000 for each parent folder,
    and starting one takes far longer than listing a folder.
    """
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(key, None)
    spark.conf.set(key, str(min(int(before or 10000), 4 * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None,
               fmt: str = "parquet") -> DataFrame:
    """Reads one stored table; a missing table with a schema reads as empty."""
    try:
        reader = spark.read.format(fmt)
        if schema is not None:
            reader = reader.schema(schema)
        with few_listing_tasks(spark):
            return reader.load(path)
    except Exception as err:  # Spark raises AnalysisException for a missing path
        if schema is not None and "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], schema)
        raise


def read_slices(spark: SparkSession, path: str, schema: T.StructType | None = None, **partitions) -> DataFrame:
    """Reads a partitioned table as one table, keeping only the given slices.

    ``partitions`` maps partition columns to a value or a list of values;
    the predicates prune whole folders before any file is opened.
    """
    df = read_table(spark, path, schema)
    for col, value in partitions.items():
        values = value if isinstance(value, (list, tuple, set)) else [value]
        df = df.where(F.col(col).isin(list(values)))
    return df


def read_named(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Reads the table ``name`` from a folder of ``{name}.parquet`` tables."""
    return spark.read.parquet(table_path(root, name))


def list_files(spark: SparkSession, folder: str, glob: str) -> DataFrame:
    """Files at any depth below ``folder`` whose name matches ``glob``, read when their content is used."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", glob)
    with few_listing_tasks(spark):
        return reader.load(folder)


def scan_documents(spark: SparkSession, root: str, glob: str = "*.txt", under: str = "") -> DataFrame:
    """Every file under ``root`` whose name matches ``glob`` as (path, content, captured_at).

    Files are read on the executors by Spark's binary file source; the bytes
    are decoded as UTF-8, with a replacement character for malformed ones.
    Paths are returned relative to ``root``, also when only its subfolder
    ``under`` is read.
    """
    base = root.rstrip("/")
    df = list_files(spark, f"{base}/{under}", glob)
    return df.select(
        relative_path(F.col("path"), base).alias("path"),
        F.make_valid_utf8(F.col("content").cast("string")).alias("content"),
        F.col("modificationTime").cast("timestamp_ntz").alias("captured_at"),
    )


def relative_path(path: F.Column, root: str) -> F.Column:
    """A file URI made relative to ``root`` (given with or without a scheme)."""
    bare = re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "", root.rstrip("/"))
    pattern = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://[^/]*)?\Q" + bare + r"\E/(.*)$"
    rel = F.regexp_extract(path, pattern, 1)
    return F.when(rel != "", rel).otherwise(path)


def latest_landing(docs: DataFrame, key: str | list[str] = "path",
                   earliest: bool = False) -> DataFrame:
    """One landing per key: the greatest captured_at, ties to the greatest content.

    With ``earliest`` the least captured_at wins instead, ties to the least
    content. Also returns ``landings``, the number of input rows of the key.
    This is an aggregation, not a window, so repeated landings of a hot path
    are combined map-side before the shuffle.
    """
    keys = [key] if isinstance(key, str) else list(key)
    pick = F.min if earliest else F.max
    best = pick(F.struct("captured_at", "content", *[c for c in ("path",) if c not in keys])).alias("_best")
    out = docs.groupBy(*keys).agg(best, F.count(F.lit(1)).alias("landings"))
    cols = [*keys, "_best.captured_at", "_best.content"]
    if "path" not in keys:
        cols.append("_best.path")
    return out.select(*cols, "landings")


def land_raw_documents(fixture_docs: DataFrame, stat_docs: DataFrame) -> DataFrame:
    """The raw document store: the latest landing of every fixture and stat page.

    One row per (kind, path) with kind 'fixtures' or 'game_stats', the season
    read from the path, the kept landing's captured_at and content, and the
    number of landings seen. Landing the same input twice gives the same store.
    """
    tagged = fixture_docs.select("path", "content", "captured_at", F.lit("fixtures").alias("kind")).unionByName(
        stat_docs.select("path", "content", "captured_at", F.lit("game_stats").alias("kind"))
    )
    latest = latest_landing(tagged, ["kind", "path"])
    season = F.when(F.col("kind") == "fixtures", fixture_season("path")).otherwise(stat_season("path"))
    return latest.select(
        "kind", "path", season.alias("season"), "captured_at", "content",
        F.col("landings").cast("bigint").alias("landings"),
    )


def raw_manifest(spark: SparkSession, root: str, glob: str = "*game_stat*") -> DataFrame:
    """Path below ``root``, file name and size in bytes of the raw match-stat files.

    Only the listing is read: the binary file source skips file contents
    when the content column is not selected. Player-stat and team-sheet
    files do not match the default name pattern.
    """
    df = list_files(spark, root.rstrip("/"), glob)
    return df.select(relative_path(F.col("path"), root).alias("path"), F.substring_index("path", "/", -1).alias("file_name"),
                     F.col("length").alias("bytes"))


def loaded_manifest(bronze_stats: DataFrame) -> DataFrame:
    """The match ids already in bronze, one row each."""
    return bronze_stats.select(F.col("match_id").alias("bronze_file")).distinct()


def union_slices(*dfs: DataFrame) -> DataFrame:
    """Bag union by column name; a column missing from a frame becomes NULL."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """The declared columns in order with their types; a missing one is a typed NULL."""
    have = set(df.columns)
    return df.select(*[
        (F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ])
