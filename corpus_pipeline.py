"""From raw documents to a training mix, in five stages.

Each stage takes (spark, docs, root), where ``docs`` is what the stage before
kept and ``root`` the folder of tables, and returns a DataFrame; ``run``
writes each stage's result as Parquet and reads it again for the next, so a
lost executor never repeats an earlier stage. All but the last return the
columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tryline.llm import decontaminate, ledger, mixing, nearcopies, secrets
from tryline.sources.sinks import fresh_folder, materialize


def _carried(docs: DataFrame) -> DataFrame:
    """doc_id, text and the whole row as ``document``, so that no operator's result meets a column of the same name."""
    return docs.select("doc_id", "text", F.struct("*").alias("document"))


def _with_text(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The carried rows with their new text, and n_chars to match where it is known."""
    row = changed.select("document.*", F.col("text").alias("_text"))
    new = {"text": F.col("_text")}
    if "n_chars" in docs.columns:
        length = F.length("_text").cast(docs.schema["n_chars"].dataType)
        new["n_chars"] = F.when(F.col("n_chars").isNotNull() & ~F.col("text").eqNullSafe(F.col("_text")), length).otherwise(F.col("n_chars"))
    return row.withColumns(new).select(*docs.columns)


def quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the strictest policy; NULL and empty texts do not. Each of several equal rows stays or goes alike."""
    harsh = ledger.harsh_beginnings(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return ledger.ledger(_carried(docs), harsh=harsh).where(ledger.passes("civil-prose")).select("document.*")


def near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One row of each group of near copies, the one with the least doc_id; rows without a doc_id come last.

    Texts are compared by their five-word shingles. Rows are told apart by doc_id and text. Of rows that agree in both, one stays.
    """
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text_hash"))
    found = nearcopies.near_copies(docs.select(key.alias("doc_id"), "text"), k=5)
    fate = materialize(found.groupBy(F.col("doc_id").alias("key")).agg(
        F.first("kept").alias("kept"), (F.count(F.when(F.col("n_shingles") > 0, 1)) > 1).alias("repeated")).where("repeated OR NOT kept"))
    keyed = docs.select(key.alias("key"), F.struct("*").alias("document"))
    once = keyed.join(fate.where("kept"), "key", "left_semi").dropDuplicates(["key"])
    return keyed.join(fate, "key", "left_anti").union(once).select("document.*")


def decontamination(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Texts without the passages that benchmark items hold; a document of nothing else goes."""
    benchmark = spark.read.parquet(f"{root}/benchmark.parquet")
    cut = decontaminate.contamination(_carried(docs), benchmark, cut=True)
    return _with_text(cut.where("n_hit < n_words OR n_words = 0"), docs)


def secret_redaction(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with [secret] in place of each secret."""
    return _with_text(secrets.find_secrets(_carried(docs), redact=True), docs)


def source_mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Each document as often as the mix of sources takes it, with size, targets and the number of the copy."""
    return mixing.mix(docs)


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("secret scan", secret_redaction),
    ("source mix", source_mix),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The training mix of the documents table in ``root``; stage results stay in a new folder under the shared one."""
    folder = fresh_folder(spark, "corpus")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
