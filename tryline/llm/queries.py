"""The package's operators over a folder of tables: functions of (spark, root).

``root`` holds documents.parquet and, where a job needs them, benchmark.parquet,
labels.parquet and embeddings.parquet. Each job runs over the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tryline.llm import decontaminate, language, ledger, mixing, nearcopies, passages, personal, phrases, resampling, secrets, toxicity, whitening, wordmodel


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def id_bucket(buckets: int) -> Column:
    """A stable number below ``buckets`` for each doc_id, to hold documents out of training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % buckets


def span_list(spans: Column) -> Column:
    """kind:start:end of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight takes."""
    return mixing.repetitions(documents(spark, root).select("doc_id", "text", "source")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Which documents repeat windows of which benchmark items, and how many of their words do."""
    found = decontaminate.contamination(
        documents(spark, root).select("doc_id", "text"), spark.read.parquet(f"{root}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), "hit_runs")


def quality_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Every document's measurements, failed rules as bits, and the verdict of the strictest policy; needs labels.parquet."""
    docs = documents(spark, root).select("doc_id", "text")
    entries = ledger.ledger(docs, harsh=ledger.harsh_beginnings(docs, spark.read.parquet(f"{root}/labels.parquet")))
    return entries.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~ledger.passes("length-and-repetition")).alias("base_failed"), ledger.passes("civil-prose").alias("kept"),
        "failed_rules", "n_upper", "harshness", "n_lines")


def language_labels(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, by a network that learned from three quarters of them."""
    docs = documents(spark, root)
    model = language.train(docs.where(id_bucket(4) != 2))
    return language.identify(docs.select("doc_id", "text"), model).select(
        "doc_id", F.coalesce(id_bucket(4) == 2, F.lit(False)).alias("held_out"), "lang_pred", "score")


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts by format, and all spans."""
    found = secrets.find_secrets(documents(spark, root).select("doc_id", "text"))
    formats = F.filter("secrets", lambda s: s["kind"] != "password")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *[count(k).alias(f"n_{k}") for k in ("assign", "access", "hex")],
        F.sha2(span_list(formats), 256).alias("base_sha256"), span_list(F.col("secrets")).alias("spans"),
        count("password").alias("n_password"))


def personal_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts by strict form, and all spans."""
    found = personal.find_personal(documents(spark, root), keep=["doc_id"])
    names = F.array(*map(F.lit, personal.KINDS))
    named = F.transform("spans", lambda s: F.struct(F.get(names, s["kind"]).alias("kind"), s["start"], s["end"], s["base"]))
    count = lambda kind: F.size(F.filter("named", lambda s: s["kind"] == kind)).cast("long")
    return found.withColumn("named", named).select(
        "doc_id", *[count(k).alias(f"n_{k}") for k in personal.FORMS],
        F.sha2(span_list(F.filter("named", lambda s: s["base"])), 256).alias("base_sha256"),
        span_list(F.col("named")).alias("spans"))


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's group of near copies, by overlap of their four-word shingles, and whether it is the one to keep."""
    return nearcopies.near_copies(documents(spark, root))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats earlier stretches of 100 bytes, and a digest of what is left."""
    return passages.without_repeats(documents(spark, root)).drop("kept_text")


def text_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """log10 probability of every document, by models of nine tenths of them."""
    return wordmodel.scores(documents(spark, root), id_bucket(10) != 0).select(
        "doc_id", F.coalesce(id_bucket(10) == 0, F.lit(False)).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def quality_sample(spark: SparkSession, root: str) -> DataFrame:
    """A sample of the documents that reads like those labelled good and civil; needs labels.parquet."""
    labels = spark.read.parquet(f"{root}/labels.parquet")
    return resampling.resample(documents(spark, root), labels.where("quality = 1 AND toxic = 0"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding on the 32 components of most variance, scaled to variance 1."""
    return whitening.whiten(spark.read.parquet(f"{root}/embeddings.parquet"))


def phrase_ranking(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of each language that hold together best."""
    return phrases.collocations(documents(spark, root))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely every document is toxic, by a detector that learned from three quarters of the labels."""
    docs, teaches = documents(spark, root), id_bucket(4) != 2
    detector = toxicity.train(docs.where(teaches), spark.read.parquet(f"{root}/labels.parquet").where(teaches))
    return toxicity.toxicity(docs.select("doc_id", "text"), detector).select(
        "doc_id", F.coalesce(id_bucket(4) == 2, F.lit(False)).alias("held_out"), "score", "predicted")
