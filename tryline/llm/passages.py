"""Repeated passages: bytes that a stretch of 100 bytes found earlier already covers.

Every 100-byte string has a fingerprint, the least hash of the short strings
in it. Neighbouring strings with one fingerprint, from one place, form a run; equal strings
lie in runs of equal fingerprint, wherever they are, so only runs whose
fingerprint comes up twice matter. Runs of equal content are settled by their
hash. The others are put side by side and compared by a suffix array, built
by two-stage sorting: suffixes smaller than their successor are sorted
directly, the rest are induced by scanning the buckets in order. Where a
passage is so frequent that its surroundings would crowd one task, their
100-byte strings are hashed and counted across the cluster instead.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tryline.llm.arrays import EXACT_VALUES, Texts, hash_spans, map_texts, prefix_sums
from tryline.sources.sinks import materialize

LENGTH, SHORT = 100, 24
#: Bytes of runs that are sorted together; a fingerprint with more comes alone.
BLOCK_BYTES = 1 << 20
#: Different runs of one fingerprint beyond which they are not compared in one task; 10 MB of text or so.
CROWD = 50_000
#: A run has 77 strings at most, one for each place of the least hash, so its size fits in the low byte of ``place``.
SIZES = 256


def _slide(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbours, by doubling."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def runs(texts: Texts, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """row, start, end, fingerprint and content hash of each run; offsets in the texts' joined bytes."""
    n, nothing = len(texts.data), np.zeros(0, np.int64)
    if n < length:
        return (nothing,) * 3 + (nothing.astype(np.uint64),) * 2
    sums = prefix_sums(texts.data, EXACT_VALUES)
    at = np.arange(n - SHORT + 1)
    short = hash_spans(sums, at, at + SHORT)
    least = _slide(short, length - SHORT + 1)
    last = texts.bounds[1:] - length  # the last string that lies in each row
    rows = np.flatnonzero(last >= texts.bounds[:-1])
    inside = np.zeros(len(least) + 1, np.int32)
    np.add.at(inside, texts.bounds[rows], 1)
    np.add.at(inside, last[rows] + 1, -1)
    inside = np.cumsum(inside)[:-1] > 0
    new = inside.copy()
    passed = short[:len(least) - 1] == least[:-1]  # the least was the first, so the next string has another, if equal
    new[1:] &= (least[1:] != least[:-1]) | passed | ~inside[:-1]
    new[texts.bounds[rows]] = True
    starts = np.flatnonzero(new)
    stops = new.copy()
    stops[:-1] = inside[:-1] & (new[1:] | ~inside[1:])
    stops[-1] = inside[-1]
    ends = np.flatnonzero(stops) + length
    return np.searchsorted(texts.bounds, starts, "right") - 1, starts, ends, least[starts], hash_spans(sums, starts, ends)


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes of a byte array, in the order of their first ``depth`` bytes or more."""
    n = len(text)
    rising = np.flatnonzero(text[:-1] != text[1:])  # a suffix compares with its successor as at the next change
    change = np.searchsorted(rising, np.arange(n))
    smaller = np.append(text[rising] < text[rising + 1], False)[change]
    direct = np.flatnonzero(smaller)
    padded = np.concatenate([text, np.zeros(depth + 8, np.uint8)])
    words = np.lib.stride_tricks.sliding_window_view(padded, 8)
    keys = [np.ascontiguousarray(words[direct + i]).view(">u8")[:, 0].astype(np.uint64) for i in range(0, depth, 8)]
    direct = direct[np.lexsort(keys[::-1])]
    bounds = np.searchsorted(text[direct], np.arange(257))  # the sorted ones are in order of their first byte
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    induced[text[-1]].append(np.array([n - 1]))
    out = []
    for c in range(256):
        front = np.concatenate(induced[c]) if induced[c] else np.zeros(0, np.int64)
        bucket = []
        while len(front):  # runs of one byte induce each other within the bucket
            bucket.append(front)
            front = front[front > 0] - 1
            front = front[(text[front] == c)]
        bucket = np.concatenate([*bucket, direct[bounds[c]:bounds[c + 1]]])
        out.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[text[before] > c]
        first = text[before]
        order = np.argsort(first, kind="stable")
        values, at = np.unique(first[order], return_index=True)
        for value, part in zip(values.tolist(), np.split(before[order], at[1:])):
            induced[value].append(part)
    return np.concatenate(out).astype(np.int64)


def common(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Whether each suffix shares its first ``length`` bytes with the one before it in the order."""
    padded = np.concatenate([text, np.zeros(length, np.uint8)])
    same = np.arange(1, len(order))
    for i in range(length):
        same = same[padded[order[same] + i] == padded[order[same - 1] + i]]
    out = np.zeros(len(order), bool)
    out[same] = True
    return out


def repeats(pieces: list[bytes], length: int = LENGTH) -> list[tuple[int, int, int]]:
    """(piece, start, end) of stretches whose ``length``-byte strings all occur earlier in the list or piece."""
    sizes = np.array([len(p) + 1 for p in pieces])
    starts = np.cumsum(sizes) - sizes
    text = np.frombuffer(b"\xff".join(pieces) + b"\xff", np.uint8) + np.uint8(1)  # UTF-8 has no ff: pieces end in 0
    order = suffix_array(text, length)
    whole = np.zeros(len(text), bool)
    for start, size in zip(starts.tolist(), sizes.tolist()):
        whole[start:start + max(0, size - length)] = True
    order = order[whole[order]]
    if not len(order):
        return []
    groups = np.flatnonzero(~common(text, order, length))
    first = np.repeat(np.minimum.reduceat(order, groups), np.diff(np.append(groups, len(order))))
    again = np.sort(order[order != first])
    piece = np.searchsorted(starts, again, "right") - 1
    new = np.flatnonzero(np.append(True, (np.diff(again) != 1) | (np.diff(piece) != 0))) if len(again) else again
    return [(int(piece[a]), int(again[a] - starts[piece[a]]), int(again[b - 1] - starts[piece[a]] + length))
            for a, b in zip(new, np.append(new[1:], len(again)))]


def _find_runs(docs: DataFrame) -> DataFrame:
    """doc_id, mark, content and place (start * SIZES + size) of each run; every byte of a row counts, as all runs are shuffled."""
    def scan(texts: Texts) -> list[pa.Array]:
        row, start, end, mark, content = runs(texts)
        edges = pa.array(np.searchsorted(row, np.arange(len(texts) + 1)).astype(np.int32))
        place = (start - texts.bounds[row]) * SIZES + end - start
        found = pa.StructArray.from_arrays([pa.array(mark.view(np.int64)), pa.array(content.view(np.int64)), pa.array(place)],
                                           names=["mark", "content", "place"])
        return [pa.ListArray.from_arrays(edges, found)]

    fields = T.StructType([T.StructField(n, T.LongType()) for n in ("mark", "content", "place")])
    found = map_texts(docs, scan, [T.StructField("runs", T.ArrayType(fields))], keep=["doc_id"])
    return found.select("doc_id", F.inline("runs"))


def _compare(batches):
    """Repeats among the runs of each fingerprint; rows come sorted by mark, doc_id and start."""
    held: list[tuple] = []

    def settled():
        pieces = sorted(set(held), key=lambda r: r[1:3])  # repeated rows bring the same pieces
        for piece, start, end in repeats([r[3] for r in pieces]):
            yield pieces[piece][1], pieces[piece][2] + start, pieces[piece][2] + end

    def blocks():
        size = 0
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("mark", "doc_id", "start", "bytes"))):
                if size > BLOCK_BYTES and held[-1][0] != row[0]:
                    yield list(settled())
                    held.clear()
                    size = 0
                held.append(row)
                size += len(row[3])
        if held:
            yield list(settled())

    for found in blocks():
        columns = list(zip(*found)) or [(), (), ()]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["doc_id", "start", "end"])


def _repeated_strings(wanted: DataFrame) -> DataFrame:
    """(doc_id, start, end) of every string in crowded runs that occurs earlier in one of them."""
    def scan(texts: Texts) -> list[pa.Array]:
        sums = prefix_sums(texts.data, EXACT_VALUES)
        out = []
        for low, runs in zip(texts.bounds.tolist(), texts.rows.column("wanted").to_pylist()):
            own = []
            for run in runs or ():
                if run["crowded"]:
                    at = np.arange(run["start"], run["start"] + run["size"] - LENGTH + 1) + low
                    hashes = hash_spans(sums, at, at + LENGTH).view(np.int64)
                    own += [{"mark": run["mark"], "hash": h, "start": a} for h, a in zip(hashes.tolist(), (at - low).tolist())]
            out.append(own)
        return [pa.array(out, pa.list_(pa.struct([(n, pa.int64()) for n in ("mark", "hash", "start")])))]

    string = T.StructType([T.StructField(n, T.LongType()) for n in ("mark", "hash", "start")])
    strings = map_texts(wanted, scan, [T.StructField("strings", T.ArrayType(string))], keep=["doc_id"], also=["wanted"])
    strings = strings.select("doc_id", F.inline("strings"))
    first = strings.groupBy("mark", "hash").agg(F.min(F.struct("doc_id", "start")).alias("first"))
    again = strings.join(first, ["mark", "hash"]).where(F.struct("doc_id", "start") != F.col("first"))
    return again.select("doc_id", "start", (F.col("start") + LENGTH).alias("end"))


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """(doc_id, start, end) of stretches, in bytes, made of 100-byte strings that occur earlier; they may overlap."""
    found = _find_runs(docs.where("doc_id IS NOT NULL"))
    twice = found.groupBy("mark").agg(F.count("*").alias("n")).where("n > 1").select("mark", (F.col("n") > CROWD).alias("frequent"))
    found = materialize(found.join(twice, "mark"))
    start, size = F.shiftright("place", 8), F.col("place").bitwiseAND(SIZES - 1)
    first = found.groupBy("mark", "content").agg(F.min(F.struct("doc_id", "place")).alias("first"))
    copies = (found.join(first, ["mark", "content"])
              .where((F.col("doc_id") != F.col("first.doc_id")) | (F.col("place") != F.col("first.place")))
              .select("doc_id", start.alias("start"), (start + size).alias("end")))
    mixed = first.groupBy("mark").agg(F.count("*").alias("n")).where("n > 1").select("mark", (F.col("n") > CROWD).alias("crowded"))
    unsettled = first.join(mixed, "mark").select("mark", "crowded", "first.*").groupBy("doc_id").agg(
        F.collect_list(F.struct("mark", start.alias("start"), size.alias("size"), "crowded")).alias("wanted"))

    def cut(batches):
        for batch in batches:
            out = [[], [], [], []]
            for doc_id, text, wanted in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "wanted"))):
                wanted = [w for w in wanted or () if not w["crowded"]]
                text = text.encode() if wanted else b""
                for w in wanted:
                    for column, value in zip(out, (w["mark"], doc_id, w["start"], text[w["start"]:w["start"] + w["size"]])):
                        column.append(value)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(out, [pa.int64()] * 3 + [pa.binary()])],
                                             names=["mark", "doc_id", "start", "bytes"])

    # A left join, though only matches matter: so the texts are shuffled once for this and for the final join.
    wanted = docs.join(unsettled, "doc_id", "left").select("doc_id", "text", "wanted")
    pieces = wanted.mapInArrow(cut, "mark long, doc_id long, start long, bytes binary")
    compared = pieces.repartition("mark").sortWithinPartitions("mark").mapInArrow(_compare, "doc_id long, start long, end long")
    crowds = found.where("frequent").select("mark", "content").distinct().groupBy("mark").count().where(F.col("count") > CROWD)
    if crowds.isEmpty():
        return copies.union(compared)
    return copies.union(compared).union(_repeated_strings(wanted))


def without_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept_sha256 of every row of ``docs`` (doc_id, text), and kept_text.

    A byte is removed if it lies in a 100-byte string that also starts earlier:
    in a document of smaller doc_id or further up in the same one. All strings
    are judged on the input. What is left can split a character, so kept_text
    is binary. NULL texts count as empty; rows that repeat a doc_id count as
    one document, and those without a doc_id lose nothing.
    """
    docs = docs.select("doc_id", "text")
    stretches = repeated_stretches(docs).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("stretches"))

    def scan(texts: Texts) -> list[pa.Array]:
        out = [[], [], [], [], []]
        for i, own in enumerate(texts.rows.column("stretches").to_pylist()):
            text = texts.data[texts.bounds[i]:texts.bounds[i + 1]]
            gone = np.zeros(len(text) + 1, np.int64)
            for s in own or ():
                gone[s["start"]] += 1
                gone[s["end"]] -= 1
            gone = np.cumsum(gone)[:-1] > 0
            left = text[~gone].tobytes()
            spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
            for column, value in zip(out, (len(text), len(text) - len(left), spans, hashlib.sha256(left).hexdigest(), left)):
                column.append(value)
        return [pa.array(c, t) for c, t in zip(out, [pa.int64()] * 3 + [pa.string(), pa.binary()])]

    fields = [T.StructField(n, T.LongType()) for n in ("n_bytes", "n_removed", "n_spans")]
    fields += [T.StructField("kept_sha256", T.StringType()), T.StructField("kept_text", T.BinaryType())]
    return map_texts(docs.join(stretches, "doc_id", "left"), scan, fields, keep=["doc_id"], also=["stretches"])
