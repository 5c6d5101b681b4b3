"""Benchmark leakage: training words that repeat windows of benchmark items.

The benchmark's windows of ten words (a shorter item is one window) are
hashed into a set that every task holds; documents stream past it once. A
hit is confirmed on the words themselves. The set is counted first: beyond
``BLOCK_WINDOWS`` it is used block by block, with the documents materialised
in between, so that no task ever holds more than one block.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tryline.llm.arrays import ALPHANUMERIC, Texts, Words, map_texts, window_hashes
from tryline.sources.sinks import materialize

BLOCK_WINDOWS = 250_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_SLOTS = 20


def item_windows(benchmark: DataFrame, k: int = 10) -> DataFrame:
    """One row per distinct window: its words joined by spaces, and the ids of the items that hold it.

    Items without words have no window. A NULL id marks documents but is not listed.
    """
    words = F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(r"([^\x00-\x2F\x3A-\x60\x7B-\x7F]+)"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - (k - 1), F.lit(1)))
    return (
        benchmark.select(F.col("item_id").cast("string").alias("item_id"), words.alias("words"))
        .where(F.size("words") > 0)
        .select("item_id", F.explode(F.transform(starts, lambda i: F.array_join(F.slice("words", i, k), " "))).alias("window"))
        .groupBy("window").agg(F.collect_set("item_id").alias("items"))
    )


def _by_length(windows: list[tuple[str, list[str]]]) -> list[tuple[int, np.ndarray, np.ndarray, dict]]:
    """For each window length: sorted hashes, a coarse table of them, and the windows with their items."""
    groups = defaultdict(dict)
    for window, items in windows:
        groups[window.count(" ") + 1][window.encode()] = items
    out = []
    for k, known in sorted(groups.items()):
        sizes = np.cumsum([0, *map(len, known)])
        texts = Texts(np.frombuffer(b"".join(known), np.uint8), sizes, None)
        words = Words(texts, ALPHANUMERIC)
        hashes = np.unique(window_hashes(words.hashes, words.row, k)[1])
        coarse = np.zeros(1 << _SLOTS, bool)
        coarse[hashes >> np.uint64(64 - _SLOTS)] = True
        out.append((k, hashes, coarse, known))
    return out


def _scan(groups, cut: bool, again: bool):
    """``again``: the rows bring hit_runs and items of earlier blocks, which are kept."""
    def scan(texts: Texts) -> list[pa.Array]:
        words = Words(texts, ALPHANUMERIC)
        edges = np.zeros(len(words.starts) + 1, np.int64)
        found = defaultdict(set)
        before = np.concatenate([[0], np.cumsum(words.counts)])
        if again:
            for i, (runs, items) in enumerate(zip(*(texts.rows.column(c).to_pylist() for c in ("hit_runs", "items")))):
                found[i].update(items)
                np.add.at(edges, before[i] + np.array(runs[::2], int), 1)
                np.add.at(edges, before[i] + np.array(runs[1::2], int), -1)
        for k, hashes, coarse, known in groups:
            at, h = window_hashes(words.hashes, words.row, k)
            likely = np.flatnonzero(coarse[h >> np.uint64(64 - _SLOTS)])
            likely = likely[hashes[np.minimum(np.searchsorted(hashes, h[likely]), len(hashes) - 1)] == h[likely]]
            for i in at[likely].tolist():
                span = texts.data[words.starts[i]:words.ends[i + k - 1]].tobytes()
                inner = zip(words.starts[i:i + k] - words.starts[i], words.ends[i:i + k] - words.starts[i])
                items = known.get(b" ".join(span[a:b] for a, b in inner).lower())
                if items is not None:
                    edges[i] += 1
                    edges[i + k] -= 1
                    found[int(words.row[i])].update(items)
        hit = np.cumsum(edges)[:-1] > 0
        hits = np.bincount(words.row[hit], minlength=len(texts))
        items = pa.array([sorted(found.get(i, ())) for i in range(len(texts))], pa.list_(pa.string()))
        runs = [[] for _ in range(len(texts))]
        for row in np.flatnonzero(hits).tolist():
            flags = np.concatenate([[False], hit[before[row]:before[row + 1]], [False]])
            runs[row] = np.flatnonzero(flags[1:] != flags[:-1])
        made = [pa.array(words.counts, pa.int64()), pa.array(hits, pa.int64()), pa.array(runs, pa.list_(pa.int64())), items]
        return made + [_without(texts, words, before, runs)] if cut else made

    return scan


def _without(texts: Texts, words: Words, before: np.ndarray, runs: list) -> pa.Array:
    """The texts without their runs of hit words; a NULL text stays NULL."""
    out = texts.rows.column("text").to_pylist()
    for row, own in enumerate(runs):
        if len(own):
            first, last = before[row] + own[::2], before[row] + own[1::2] - 1
            left = np.concatenate([[texts.bounds[row]], words.ends[last]])
            right = np.concatenate([words.starts[first], [texts.bounds[row + 1]]])
            out[row] = b"".join(texts.data[a:b].tobytes() for a, b in zip(left, right)).decode()
    return pa.array(out, pa.string())


def contamination(docs: DataFrame, benchmark: DataFrame, k: int = 10, cut: bool = False,
                  block: int = BLOCK_WINDOWS) -> DataFrame:
    """``docs`` with the benchmark's traces in each text.

    Adds n_words, n_hit (words inside any benchmark window), hit_runs (first
    word and word after the last of each run of hit words, one after the
    other) and items (ids of the items whose windows occur, as strings). With
    ``cut``, the text loses those runs.

    A NULL or empty text has no words and no hits; repeated rows each get
    their own result; columns of ``docs`` named like a result are replaced. An
    empty benchmark hits nothing.
    """
    windows = materialize(item_windows(benchmark, k))
    blocks = max(1, -(-windows.count() // block))
    fields = [T.StructField("n_words", T.LongType()), T.StructField("n_hit", T.LongType()),
              T.StructField("hit_runs", T.ArrayType(T.LongType())), T.StructField("items", T.ArrayType(T.StringType()))]
    for i in range(blocks):
        if i:
            docs = materialize(docs)
        own = windows.where(F.pmod(F.xxhash64("window"), F.lit(blocks)) == i).collect()
        last = cut and i == blocks - 1
        docs = map_texts(docs, _scan(_by_length([tuple(r) for r in own]), last, i > 0),
                         fields + [T.StructField("text", T.StringType())] * last, also=["hit_runs", "items"] * (i > 0))
    return docs
