"""Near copies: documents whose sets of word shingles overlap almost entirely.

SuperMinHash signatures are cut into bands. Documents with equal sets are one
from the start; then every set is compared with one other, the hub that it
shares most bands with, which joins most of a large group at the cost of one
comparison a set. What this leaves in different groups of one bucket is compared in blocks:
each set is sent there once, and only links that join two groups leave.
Links are confirmed on the full shingle sets and grouped by union-find.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tryline.llm.arrays import _BASE, Texts, Words, map_texts, mixed, shingle_sets
from tryline.sources.sinks import materialize

#: Two sets with an overlap of 0.8 share no band once in 20 million cases.
SLOTS, BANDS = 128, 32
#: Sets of each side that a task screens at once, and shingles that it holds to compare sets in full.
BLOCK, HELD = 4096, 1 << 21


def signatures(row: np.ndarray, hashes: np.ndarray, rows: int) -> np.ndarray:
    """SuperMinHash signatures of sets given as (row, hash) pairs: rows x SLOTS values.

    Each element visits all slots in an order of its own and offers the value
    (steps so far + a random fraction); a slot keeps the least offer. Since
    later steps only offer more, a set is done once its largest value is
    below the next step: large sets after one to three steps.
    """
    out = np.full((rows, SLOTS), np.iinfo(np.uint64).max, np.uint64)
    first = mixed(hashes + np.uint64(1))
    stride = (first >> np.uint64(32)) | np.uint64(1)
    slot = first.copy()
    for step in range(SLOTS):
        if not len(row):
            break
        first = mixed(first + np.uint64(_BASE))
        offers = np.uint64(step << 48) | first >> np.uint64(16)
        np.minimum.at(out.reshape(-1), row * SLOTS + (slot & np.uint64(SLOTS - 1)).astype(np.int64), offers)
        going = (out.max(axis=1) >= np.uint64((step + 1) << 48))[row]
        row, first, stride, slot = row[going], first[going], stride[going], (slot + stride)[going]
    return out


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One hash per band of consecutive slots; rows x BANDS."""
    size = SLOTS // BANDS
    parts = signature.reshape(len(signature), BANDS, size)
    total = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), parts.shape[:2]).copy()
    for i in range(size):
        total = total * np.uint64(_BASE) + parts[:, :, i]
    return mixed(total)


def marks(signature: np.ndarray) -> np.ndarray:
    """The lowest byte of every slot; that of two sets is equal in a slot with chance of their overlap, or else by accident (1 in 256)."""
    return (signature & np.uint64(255)).astype(np.uint8)


def set_keys(row: np.ndarray, hashes: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Size of each row's set, and a number that equal sets share."""
    sizes = np.bincount(row, minlength=rows)
    keys = sizes.astype(np.uint64)
    np.add.at(keys, row, mixed(hashes))
    return sizes, mixed(keys).view(np.int64)


def sketch(docs: DataFrame, k: int) -> DataFrame:
    """doc_id, n_shingles, set_key (equal for equal sets), bands and marks of every document; NULL bands for empty sets."""
    def scan(texts: Texts) -> list[pa.Array]:
        row, hashes = shingle_sets(Words(texts), k)
        sizes, keys = set_keys(row, hashes, len(texts))
        signature = signatures(row, hashes, len(texts))
        bands, own = band_keys(signature).view(np.int64), marks(signature)
        offsets = pa.array(np.arange(len(texts) + 1, dtype=np.int32) * BANDS)
        bands = pa.ListArray.from_arrays(offsets, pa.array(bands.reshape(-1)), mask=pa.array(sizes == 0))
        return [pa.array(sizes, pa.int64()), pa.array(keys), bands, pa.array([m.tobytes() for m in own], pa.binary())]

    return map_texts(docs, scan, [T.StructField("n_shingles", T.LongType()), T.StructField("set_key", T.LongType()),
                                  T.StructField("bands", T.ArrayType(T.LongType())),
                                  T.StructField("marks", T.BinaryType())], keep=["doc_id"])


def full_sets(docs: DataFrame, k: int) -> DataFrame:
    """set_key and the shingle hashes themselves, in order, as bytes; without rows whose text has another key."""
    def scan(texts: Texts) -> list[pa.Array]:
        row, hashes = shingle_sets(Words(texts), k)
        edges = np.searchsorted(row, np.arange(len(texts) + 1))
        sets = pa.array([hashes[a:b].tobytes() for a, b in zip(edges, edges[1:])], pa.binary())
        return [sets, pa.array(set_keys(row, hashes, len(texts))[1])]

    fields = [T.StructField("shingles", T.BinaryType()), T.StructField("own_key", T.LongType())]
    return map_texts(docs, scan, fields, keep=["set_key"]).where("set_key = own_key").drop("own_key")


def confirmed(pairs: DataFrame, sets: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of set keys whose sets overlap by so many percent or more.

    Sizes and the number of shared bands are looked at first: of sets that
    overlap by 0.8, one pair in 70,000 shares fewer than three of the 32 bands.
    """
    def overlapping(batches):
        for batch in batches:
            good = []
            for x, y in zip(batch.column("shingles_a"), batch.column("shingles_b")):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                good.append(100 * both >= percent * (len(x) + len(y) - both))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], names=["a", "b"]).filter(pa.array(good, pa.bool_()))

    def side(name):
        return sets.select(F.col("set_key").alias(name), F.col("n_shingles").alias(f"n_{name}"), F.col("bands").alias(f"bands_{name}"))

    likely = (
        pairs.join(side("a"), "a").join(side("b"), "b")
        .where(F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent)
        .where(F.size(F.array_intersect("bands_a", "bands_b")) >= 3).select("a", "b")
    )
    for name in ("a", "b"):
        likely = likely.join(full.select(F.col("set_key").alias(name), F.col("shingles").alias(f"shingles_{name}")), name)
    return likely.select("a", "b", "shingles_a", "shingles_b").mapInArrow(overlapping, "a long, b long")


def components(edges: DataFrame) -> DataFrame:
    """node and root, the least node it is linked with, for every node of the edges (a, b) that is not a root.

    Each task first reduces its edges by union-find. Then all neighbours of a
    node are hung on the least of them, in turns for larger and for smaller
    neighbours, until nothing changes: a number of rounds that grows with the
    logarithm of the longest path. A node's links are aggregated, never gathered.
    """
    def forest(batches):
        parent: dict[int, int] = {}

        def find(x):
            while parent.setdefault(x, x) != x:
                parent[x] = parent[parent[x]]
                x = parent[x]
            return x

        for batch in batches:
            for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                a, b = find(a), find(b)
                parent[max(a, b)] = min(a, b)
        nodes = [x for x in parent if parent[x] != x]
        yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array([find(x) for x in nodes], pa.int64())], names=["node", "root"])

    def state(stars):
        return stars.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()

    stars = materialize(edges.select("a", "b").mapInArrow(forest, "node long, root long").distinct())
    before = None
    while (now := state(stars)) != before:
        before = now
        both = stars.union(stars.select("root", "node"))
        least = both.groupBy("node").agg(F.min("root").alias("least"))
        large = both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.least("node", "least").alias("root")).distinct()
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(least, "node").select(F.explode(F.array(
            F.struct("node", F.col("least").alias("root")), F.struct(F.col("root").alias("node"), F.col("least").alias("root")))).alias("e"))
        stars = materialize(small.select("e.node", "e.root").where("node != root").distinct())
    return stars


def stars_of(buckets: DataFrame) -> DataFrame:
    """(a, b) for each set and the hub that it shares most buckets with; the hub of a bucket is its most central member."""
    hubs = buckets.groupBy("bucket").agg(F.max(F.struct("central", "set_key")).alias("hub"))
    met = buckets.join(hubs, "bucket").where(F.col("set_key") != F.col("hub.set_key")).groupBy("set_key", F.col("hub.set_key").alias("hub")).count()
    best = met.groupBy("set_key").agg(F.max(F.struct("count", "hub")).alias("best"))
    return best.select(F.least("set_key", "best.hub").alias("a"), F.greatest("set_key", "best.hub").alias("b")).distinct()


def contested(buckets: DataFrame) -> DataFrame:
    """The buckets whose members have several roots, with main, the root of most members, and strays, how many have another."""
    by_root = buckets.groupBy("bucket", "root").agg(F.count("*").alias("n"))
    return (by_root.groupBy("bucket").agg(F.max(F.struct("n", "root")).alias("most"), F.sum("n").alias("members"))
            .where("members > most.n").select("bucket", F.col("most.root").alias("main"), "members", (F.col("members") - F.col("most.n")).alias("strays")))


def grouped(batches, key: str):
    """Rows of sorted batches, all of one key at a time, as tables."""
    held, last = [], None
    for batch in batches:
        keys = batch.column(key).to_numpy()
        edges = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for a, b in zip(edges, edges[1:]):
            if a < b:
                if held and keys[a] != last:
                    yield pa.Table.from_batches(held)
                    held = []
                held.append(batch.slice(a, b - a))
                last = keys[a]
    if held:
        yield pa.Table.from_batches(held)


def across(buckets: DataFrame, sets: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join all groups within a contested bucket whose members overlap enough.

    ``buckets`` has set_key, root, band, main, members and strays. Strays, the members outside the largest
    group, meet all members, in blocks of bounded size. A pair that shares several buckets is looked at in
    the first alone. Marks of sets that overlap by 0.8 differ in more slots than allowed once in ten million
    cases; what they leave is compared in full, unless earlier links have joined the two. So a block of m sets gives m - 1 links at most.
    """
    share = percent / 100
    agree = SLOTS * share - 5.2 * (SLOTS * share * (1 - share)) ** 0.5

    def screen(batches):
        for table in grouped(batches, "block"):
            key, root, size = (table.column(c).to_numpy() for c in ("set_key", "root", "n_shingles"))
            stray, band, main = (table.column(c).to_numpy() for c in ("stray", "band", "main"))
            bands = np.concatenate([c.flatten().to_numpy() for c in table.column("bands").chunks]).reshape(-1, BANDS)
            own = np.frombuffer(b"".join(table.column("marks").to_pylist()), np.uint8).reshape(-1, SLOTS)
            other, part, room, met, out = np.flatnonzero(~stray), 0, 0, set(), []
            for i in np.flatnonzero(stray).tolist():
                low, high = np.minimum(size[i], size[other]), np.maximum(size[i], size[other])
                ok = (root[other] != root[i]) & ((root[other] == main[i]) | (key[i] < key[other])) & (low * 100 >= high * percent)
                near = other[ok]
                near = near[(own[near] == own[i]).sum(axis=1) >= agree]
                common = bands[near] == bands[i]
                near = near[(common.sum(axis=1) >= 3) & (common[:, :band[i]].sum(axis=1) == 0)]
                # Pairs are dealt to parts that each fit into a task with their full sets.
                for piece in np.split(near, np.flatnonzero(np.diff(np.cumsum(size[near]) // HELD)) + 1) if len(near) else ():
                    new = {i, *piece.tolist()} - met
                    if met and room + size[[*new]].sum() > HELD:
                        out += [(part, m, None) for m in met]
                        part, room, met, new = part + 1, 0, set(), {i, *piece.tolist()}
                    met |= new
                    room += size[[*new]].sum()
                    out.append((part, i, key[piece].tolist()))
            out += [(part, m, None) for m in met]
            parts, at = (np.array([o[n] for o in out], np.int64) for n in (0, 1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(table.column("block").to_numpy()[at] ^ mixed(parts.astype(np.uint64)).view(np.int64)), pa.array(key[at]), pa.array(root[at]),
                 pa.array([o[2] for o in out], pa.list_(pa.int64()))], names=["block", "set_key", "root", "partners"])

    def join(batches):
        for table in grouped(batches, "block"):
            rows = table.select(["set_key", "root", "partners"]).to_pydict()
            held = {k: (i, r) for i, (k, r) in enumerate(zip(rows["set_key"], rows["root"]))}
            texts, group, found = table.column("shingles"), {}, []

            def find(x):
                while group.get(x, x) != x:
                    x = group[x]
                return x

            for key, partners in zip(rows["set_key"], rows["partners"]):
                for other in partners or ():
                    (i, a), (j, b) = held[key], held[other]
                    if find(a) != find(b):
                        x, y = (np.frombuffer(texts[n].as_buffer(), np.uint64) for n in (i, j))
                        both = len(np.intersect1d(x, y, assume_unique=True))
                        if 100 * both >= percent * (len(x) + len(y) - both):
                            group[find(a)] = find(b)
                            found.append((min(key, other), max(key, other)))
            yield pa.RecordBatch.from_arrays([pa.array([f[n] for f in found], pa.int64()) for n in (0, 1)], names=["a", "b"])

    chunks = lambda n: F.ceil(F.col(n) / BLOCK).cast("int")
    place = lambda n, salt: F.pmod(F.xxhash64(F.lit(salt), "set_key"), chunks(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), chunks(n) - 1))
    kept = ["bucket", "set_key", "root", "band", "main"]
    strays = buckets.where("root != main").select(*kept, F.lit(True).alias("stray"), place("strays", 1).alias("i"), every("members").alias("j"))
    others = buckets.select(*kept, F.lit(False).alias("stray"), every("strays").alias("i"), place("members", 2).alias("j"))
    dealt = strays.unionByName(others).withColumn("block", F.xxhash64("bucket", "i", "j")).drop("bucket", "i", "j")
    light = dealt.join(sets.select("set_key", "n_shingles", "bands", "marks"), "set_key").repartition("block").sortWithinPartitions("block")
    likely = materialize(light.mapInArrow(screen, "block long, set_key long, root long, partners array<long>"))
    heavy = likely.join(full, "set_key").repartition("block").sortWithinPartitions("block")
    return heavy.mapInArrow(join, "a long, b long")


def near_copies(docs: DataFrame, k: int = 4, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row of ``docs`` (doc_id, text).

    Documents are linked if their sets of k-word shingles overlap by at least
    ``percent``; component_id is the least doc_id that a document is linked
    with, over any number of links, and only that document is kept. Case of
    A-Z does not matter. NULL texts and texts without words have an empty set,
    are linked with nothing and kept. Rows that repeat a doc_id share its fate
    where their texts agree. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    sketched = materialize(sketch(docs, k))
    sets = materialize(sketched.where("n_shingles > 0").groupBy("set_key").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"),
        F.first("marks").alias("marks")))
    banded = sets.select("set_key", F.posexplode("bands").alias("band", "bucket"))
    shared = banded.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    buckets = materialize(banded.join(shared, "bucket"))
    central = buckets.groupBy("set_key").agg(F.sum("members").alias("central"))
    wanted = central.join(sets.select("set_key", "doc_id"), "set_key").select("set_key", "doc_id")
    full = materialize(full_sets(docs.join(wanted, "doc_id"), k).dropDuplicates(["set_key"]))

    roots = components(confirmed(stars_of(buckets.join(central, "set_key")), sets, full, percent))
    rooted = sets.join(roots, F.col("set_key") == F.col("node"), "left").select("set_key", F.coalesce("root", "set_key").alias("root"))
    left = materialize(buckets.select("set_key", "band", "bucket").join(rooted, "set_key"))
    joined = across(left.join(contested(left), "bucket"), sets, full, percent)
    roots = components(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).union(joined))

    rooted = sets.select("set_key", "doc_id").join(roots, F.col("set_key") == F.col("node"), "left").select(
        "set_key", "doc_id", F.coalesce("root", "set_key").alias("root"))
    least = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = rooted.join(least, "root").select("set_key", "component_id")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return (
        sketched.select("doc_id", "n_shingles", "set_key").join(named, "set_key", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )
