"""Writing tables: snapshots, slice replacement and keyed appends.

Parquet has no transactions, so every writer here assumes it is the only
writer of its table and never overwrites a path that the same plan reads;
callers materialise such inputs first (see ``materialize``).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """Shared folder for intermediate tables: the session's checkpoint folder.

    It is read from ``spark.checkpoint.dir`` (or the SparkContext's
    checkpoint folder), which a cluster points at shared storage; the
    SparkContext is given that folder if it has none yet, so reliable
    checkpoints land there too. A session on one machine that has neither
    gets a fresh temporary folder; on a cluster that is an error, as other
    machines could not read it.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if current is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if current is not None:
        return current.rstrip("/")
    if not sc.master.startswith("local[") and sc.master != "local":
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    import tempfile

    root = tempfile.mkdtemp(prefix="tryline-")
    sc.setCheckpointDir(root)
    return root


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder name under the work root for one run."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Cuts lineage with a reliable checkpoint in the session's checkpoint folder."""
    spark = df.sparkSession
    work_root(spark)
    return df.checkpoint(eager=True)


def write_snapshot(df: DataFrame, path: str, fmt: str = "parquet",
                   sort_by: list | None = None) -> None:
    """Replaces a whole table, optionally globally sorted."""
    if sort_by:
        df = df.orderBy(*sort_by)
    df.write.format(fmt).mode("overwrite").save(path)


def write_slices(df: DataFrame, path: str, partition_cols: list[str], fmt: str = "parquet") -> None:
    """Replaces only the partitions present in ``df`` and leaves the others.

    Rows are rebalanced on the partition columns, so each slice is written
    by few tasks; adaptive execution splits a slice that holds a large
    share of the rows over several tasks and merges small ones.
    """
    (
        df.hint("rebalance", *partition_cols)
        .write.format(fmt)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .save(path)
    )


def append_rows(df: DataFrame, path: str, partition_cols: list[str] | None = None,
                fmt: str = "parquet") -> None:
    """Appends rows to a table, creating it on first use."""
    writer = df.write.format(fmt).mode("append")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.save(path)


def append_new_keys(df: DataFrame, existing: DataFrame, keys: list[str], path: str,
                    partition_cols: list[str] | None = None, fmt: str = "parquet") -> DataFrame:
    """Appends only the rows whose key the target lacks; returns those rows.

    The candidate rows are materialised before the write, because the
    anti-join reads the very table that is appended to.
    """
    new = materialize(df.join(existing.select(*keys).distinct(), keys, "left_anti"))
    append_rows(new, path, partition_cols, fmt)
    return new
