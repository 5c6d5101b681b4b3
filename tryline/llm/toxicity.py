"""Toxicity of texts by weak supervision, for any mix of languages.

Words and beginnings of words that toxic texts use more often make up many
weak voters. A label model learns how often each votes in texts of both
kinds, how the voters hang together, and how far the given labels can be
trusted. Its probabilities, not the labels, train a linear classifier, which
then reads every text. Terms are hashed to a fixed number of buckets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tryline.llm.arrays import _BASE, ALPHANUMERIC, Texts, Words, hash_spans, map_texts, mixed, prefix_sums, split_batch
from tryline.sources.sinks import materialize

BITS = 20
#: Bytes of a word's beginning that can be a term, besides the whole word (0).
BEGINNINGS = (0, 4, 5, 6, 7, 8)


def terms(texts: Texts, lengths=BEGINNINGS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row and bucket of every term, and the words in each row."""
    words, sums = Words(texts, ALPHANUMERIC), prefix_sums(texts.data)
    rows, buckets = [], []
    for length in lengths:
        own = np.flatnonzero(words.ends - words.starts > length) if length else np.arange(len(words.starts))
        hashes = hash_spans(sums, words.starts[own], words.starts[own] + length) if length else words.hashes
        rows.append(words.row[own])
        buckets.append((mixed(hashes + np.uint64(length * _BASE % (1 << 64))) >> np.uint64(64 - BITS)).astype(np.int64))
    return np.concatenate(rows), np.concatenate(buckets), words.counts


def shares(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, bucket and share of the row's words, for every different term of each row."""
    row, bucket, n = terms(texts)
    keys, counts = np.unique(row << BITS | bucket, return_counts=True)
    row = keys >> BITS
    return row, keys & (1 << BITS) - 1, counts / n[row]


def marked_terms(sample: DataFrame, most: int, texts_at_least: int = 4) -> np.ndarray:
    """Buckets whose share of words is higher in toxic texts than in others, the clearest first.

    ``sample`` has text and toxic (0, 1 or NULL). Differences count in standard errors, of which it takes three.
    """
    labelled = sample.where("toxic IS NOT NULL").select("text", "toxic")
    sizes = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return np.zeros(0, np.int64)

    def sums(wanted):
        def count(batches):
            total = np.zeros((5, 1 << BITS))
            for batch in batches:
                for texts in split_batch(batch, "text"):
                    row, bucket, share = shares(texts)
                    toxic = texts.rows.column("toxic").to_numpy(zero_copy_only=False).astype(bool)[row]
                    for i, (own, value) in enumerate([(toxic, share), (toxic, share**2), (~toxic, share), (~toxic, share**2), (toxic, share > 0)]):
                        np.add.at(total[i], bucket[own], value[own])
            seen = np.flatnonzero(total.any(axis=0) if wanted is None else wanted & total.any(axis=0))
            yield pa.RecordBatch.from_arrays([pa.array(seen), *[pa.array(t[seen]) for t in total]], names=["bucket", "t", "t2", "c", "c2", "texts"])
        return count

    columns = "bucket long, t double, t2 double, c double, c2 double, texts double"
    # Few buckets are common among toxic texts; only those are counted in all texts.
    common = labelled.where("toxic = 1").mapInArrow(sums(None), columns).groupBy("bucket").agg(F.sum("texts").alias("texts"))
    wanted = np.zeros(1 << BITS, bool)
    wanted[common.where(F.col("texts") >= texts_at_least).toArrow().column("bucket").to_numpy()] = True
    table = labelled.mapInArrow(sums(wanted), columns).groupBy("bucket").agg(*[F.sum(c).alias(c) for c in ("t", "t2", "c", "c2")]).toArrow()
    bucket, t, t2, c, c2 = (x.to_numpy() for x in table.columns)
    nt, nc = sizes[1], sizes[0]
    error = np.sqrt((t2 / nt - (t / nt) ** 2) / nt + (c2 / nc - (c / nc) ** 2) / nc + 1e-18)
    z = (t / nt - c / nc) / error
    order = np.lexsort((bucket, -z))
    return bucket[order][z[order] > 3][:most]


def term_shares(sample: DataFrame, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Percent of words of each chosen bucket in each text of the bounded sample, and the labels (NaN if unknown)."""
    place = np.full(1 << BITS, -1)
    place[chosen] = np.arange(len(chosen))

    def read(texts: Texts) -> list[pa.Array]:
        row, bucket, share = shares(texts)
        own = place[bucket] >= 0
        table = np.zeros((len(texts), len(chosen)), np.float32)
        table[row[own], place[bucket[own]]] = share[own] * 100
        return [pa.array([r.tobytes() for r in table], pa.binary())]

    table = map_texts(sample, read, [T.StructField("shares", T.BinaryType())], keep=["toxic"]).toArrow()
    x = np.frombuffer(b"".join(table.column("shares").to_pylist()), np.float32).reshape(-1, len(chosen))
    order = np.lexsort((*x.T[:8], x.sum(axis=1)))  # the rows' order must not change results
    return x[order].astype(float), np.array([np.nan if v is None else v for v in table.column("toxic").to_pylist()], float)[order]


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def posterior(votes: np.ndarray, labels: np.ndarray, rounds: int = 10) -> np.ndarray:
    """Probability that each text is toxic, by a model of voters (texts x voters, 0 or 1) and labels (0, 1 or NaN).

    Each kind of text has its own rate for every voter. Voters that go together
    within a kind say the same thing, so each counts by one over the sum of its correlations: two
    equal voters weigh as much as one. A label is one more voter, whose reliability is learned as well.
    """
    known = ~np.isnan(labels)
    given = np.where(known, labels, 0)
    p = np.where(known, labels, np.mean(labels[known]))
    for _ in range(rounds):
        toxic, civil = ((w @ votes + 0.5) / (w.sum() + 1) for w in (p, 1 - p))
        spread = sum((w[:, None] * (votes - r)).T @ (votes - r) for w, r in ((p, toxic), (1 - p, civil)))
        size = np.sqrt(np.diag(spread)) + 1e-9
        weight = 1 / np.maximum(np.clip(spread / np.outer(size, size), 0, 1).sum(axis=0), 1)
        right, wrong = ((w[known] @ given[known] + 1) / (w[known].sum() + 2) for w in (p, 1 - p))
        trust = np.where(given > 0, np.log(right / wrong), np.log((1 - right) / (1 - wrong))) * known
        share = np.clip(p.mean(), 1e-6, 1 - 1e-6)
        heard = votes @ (weight * np.log(toxic / civil)) + (1 - votes) @ (weight * np.log((1 - toxic) / (1 - civil)))
        p = np.clip(logistic(heard + trust + np.log(share / (1 - share))), 1e-6, 1 - 1e-6)
    return p


def linear_fit(x: np.ndarray, p: np.ndarray, penalty: float = 1.0, steps: int = 30) -> np.ndarray:
    """Weights of a logistic regression of probabilities ``p`` on the columns of ``x``, the constant last, by Newton steps."""
    scale = x.std(axis=0) + 1e-9
    x = np.column_stack([x / scale, np.ones(len(x))])
    w, ridge = np.zeros(x.shape[1]), np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3

    def loss(w):
        at = x @ w
        return np.logaddexp(0, at).sum() - p @ at + (ridge * w * w).sum() / 2

    for _ in range(steps):
        q = logistic(x @ w)
        step = np.linalg.solve((x * (q * (1 - q))[:, None]).T @ x + np.diag(ridge), x.T @ (p - q) - ridge * w)
        size = 1.0
        while loss(w + size * step) > loss(w) and size > 1e-6:
            size /= 2
        w = w + size * step
        if np.abs(size * step).max() < 1e-8:
            break
    w[:-1] /= scale
    return w


class Detector:
    """A weight for each bucket and a constant; a text's score is the logistic of their mean over its words."""

    def __init__(self, weights: np.ndarray, constant: float):
        self.weights, self.constant = weights, constant

    def score(self, texts: Texts) -> np.ndarray:
        row, bucket, n = terms(texts)
        total = np.bincount(row, self.weights[bucket], len(texts))
        return logistic(self.constant + total / np.maximum(n, 1))


def train(docs: DataFrame, labels: DataFrame, most_texts: int = 12_000, most_terms: int = 128, voters: int = 24) -> Detector:
    """A detector learned from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic).

    It sees the texts of ``most_texts`` labelled documents and a third as many
    others, chosen by hash. Copies of a text count once. Labels that are NULL are left out. Without toxic
    and other examples, every text gets the share of toxic labels.
    """
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    # Only documents at hand can teach; their ids are looked up before any text is read.
    ids = docs.select("doc_id").where("doc_id IS NOT NULL").distinct().join(known, "doc_id", "left")
    pick = lambda rows, n: rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
    chosen = materialize(pick(ids.where("toxic IS NOT NULL"), most_texts).union(pick(ids.where("toxic IS NULL"), most_texts // 3)))
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where("text IS NOT NULL")
    sample = materialize(texts.groupBy("text").agg(F.max("toxic").alias("toxic")))
    marked = marked_terms(sample, most_terms)
    if not len(marked):
        share = chosen.agg(F.avg("toxic")).first()[0] or 0.0
        return Detector(np.zeros(1 << BITS), float(np.log(max(share, 1e-6) / max(1 - share, 1e-6))))
    x, given = term_shares(sample, marked)
    groups = np.eye(min(voters, len(marked)))[np.arange(len(marked)) % voters]
    heard = x @ groups
    middle = (heard[given == 1].mean(axis=0) + heard[given == 0].mean(axis=0)) / 2
    fitted = linear_fit(x, posterior((heard > middle).astype(float), given))
    weights = np.zeros(1 << BITS)
    weights[marked] = fitted[:-1] * 100
    return Detector(weights, fitted[-1])


def toxicity(docs: DataFrame, detector: Detector, limit: float = 0.3) -> DataFrame:
    """``docs`` with score, the probability that the text is toxic, and predicted, 1 from ``limit`` on.

    Whole texts count. NULL texts and texts without words get the score of the constant alone.
    Columns of ``docs`` named like a result are replaced.
    """
    def scan(texts: Texts) -> list[pa.Array]:
        score = detector.score(texts)
        return [pa.array(score), pa.array((score >= limit).astype(np.int32))]

    return map_texts(docs, scan, [T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())])
