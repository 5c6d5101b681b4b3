"""Importance resampling: a sample of raw text that reads like a target text.

Words and word pairs are hashed into buckets. Their frequencies in the target
and in all text make two generative models, whose log ratio weighs a
document. Gumbel noise, hashed from the document, is added to the weights,
and the k highest sums are a sample without replacement by weight.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tryline.llm.arrays import Texts, Words, map_texts, split_batch, window_hashes
from tryline.sources.sinks import materialize

BUCKETS, PIECE = 1 << 17, 100


def features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Row and bucket of every word and word pair."""
    words = Words(texts)
    at, pairs = window_hashes(words.hashes, words.row, 2)
    hashes = np.concatenate([words.hashes, pairs])
    return np.concatenate([words.row, words.row[at]]), (hashes >> np.uint64(64 - 17)).astype(np.int64)


def log_ratios(docs: DataFrame) -> np.ndarray:
    """log(target / all) of every bucket, from texts of which ``target`` marks some; one row a bucket and task is shuffled."""
    def count(batches):
        total = np.zeros((2, BUCKETS))
        for batch in batches:
            for texts in split_batch(batch, "text"):
                row, bucket = features(texts)
                marked = texts.rows.column("target").to_numpy(zero_copy_only=False).astype(bool)[row]
                total += np.bincount(bucket, minlength=BUCKETS), np.bincount(bucket[marked], minlength=BUCKETS)
        seen = np.flatnonzero(total[0])
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[0][seen]), pa.array(total[1][seen])], names=["bucket", "n", "n_target"])

    table = docs.select("text", "target").mapInArrow(count, "bucket long, n double, n_target double").groupBy("bucket").agg(
        F.sum("n").alias("n"), F.sum("n_target").alias("n_target")).toArrow()
    raw, target = np.zeros(BUCKETS), np.zeros(BUCKETS)
    raw[table.column("bucket").to_numpy()] = table.column("n").to_numpy()
    target[table.column("bucket").to_numpy()] = table.column("n_target").to_numpy()
    # A bucket's expected share is worth one observation, so buckets that the target merely lacks by chance weigh little.
    share = (raw + 1e-9) / (raw + 1e-9).sum()
    return np.log((target + share * BUCKETS / 10) / (target.sum() + BUCKETS / 10)) - np.log(share)


def highest(keys: DataFrame, k: int) -> int:
    """The k-th highest value of the long column ``key``, found digit by digit from counts; rows are never sorted."""
    prefix = None  # of the value wanted, as far as it is known
    for shift in (48, 32, 16, 0):
        own = keys if prefix is None else keys.where(F.shiftright("key", shift + 16) == prefix)
        for row in own.groupBy(F.shiftright("key", shift).alias("prefix")).count().orderBy(F.desc("prefix")).collect():
            if k <= row["count"]:
                prefix = row["prefix"]
                break
            k -= row["count"]
    return prefix


def resample(docs: DataFrame, target_ids: DataFrame, share: float | None = None, most_targets: int = 20_000) -> DataFrame:
    """doc_id, n_features, log_weight, key and kept for every row of ``docs`` (doc_id, text).

    ``target_ids`` names documents of the kind wanted; ``most_targets`` of them at
    most, chosen by hash, make the target model, while all texts make the raw
    one. log_weight is the log ratio of a piece of 100 words of the document, so
    that long texts are not favoured. The rows with the ``share`` highest keys
    are kept, and ties with the last of them; by default as many rows as have a
    positive weight, which read more like the target than like the rest. Texts that are NULL or have no
    word have no features and come last. Equal rows share their noise.
    """
    chosen = target_ids.select("doc_id").distinct().orderBy(F.xxhash64("doc_id")).limit(most_targets)
    docs = docs.select("doc_id", "text")
    ratios = log_ratios(docs.join(F.broadcast(chosen.withColumn("target", F.lit(True))), "doc_id", "left").fillna(False, ["target"]))

    def weigh(texts: Texts) -> list[pa.Array]:
        row, bucket = features(texts)
        n = np.bincount(row, minlength=len(texts))
        total = np.bincount(row, ratios[bucket], len(texts))
        return [pa.array(n), pa.array(np.where(n > 0, total * 2 * PIECE / np.maximum(n, 1), -1e6))]

    even = (F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 11) + 0.5) / float(1 << 53)
    fields = [T.StructField("n_features", T.LongType()), T.StructField("log_weight", T.DoubleType())]
    weighed = map_texts(docs.withColumn("noise", -F.log(-F.log(even))), weigh, fields, keep=["doc_id", "noise"])
    scored = materialize(weighed.withColumn("key", F.round((F.col("log_weight") + F.col("noise")) * 1e9).cast("long")))
    k = scored.where("log_weight > 0").count() if share is None else round(share * scored.count())
    last = highest(scored.select("key"), k) if k else 1 << 62
    return scored.select("doc_id", "n_features", "log_weight", "key", (F.col("key") >= last).alias("kept"))
