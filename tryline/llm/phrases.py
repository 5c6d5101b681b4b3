"""Phrases: word sequences that occur more often together than their parts suggest.

A phrase can only be frequent if all its parts are. So texts are scanned for
single words, then pairs, then longer phrases, and each scan counts only
phrases whose parts passed; counts go to hashed buckets, which can be too high but
never too low. One more scan counts exactly what passed. There a phrase is the numbers of its words,
so that it is spelt out once, where its counts meet, however many tasks came across it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tryline.llm.arrays import Texts, Words, byte_class, map_texts, mixed, split_batch, window_hashes
from tryline.sources.sinks import materialize

LONGEST = 4
BREAKS = byte_class((0x0A, 0x0D), *[(ord(c), ord(c)) for c in ".,;:!?"])
WORD = ~(BREAKS | byte_class((0x20, 0x20), (0x09, 0x09)))
#: Counts are kept for 2**34 buckets, dealt out in ranges; a set of 2**27 flags tells frequent ones.
RANGE_BITS, OFFSET_BITS, FLAG_BITS = 14, 20, 27
#: Bucket numbers that a task gathers before it passes them on, and phrases whose counts it holds.
GATHERED, BLOCK = 1 << 22, 1 << 20
#: Phrases are dealt out in 2**10 shares, whose counts travel together.
SHARE_BITS = 10


def phrase_words(texts: Texts) -> tuple[Words, np.ndarray]:
    """Words, with hashes that also depend on the column lang, and the piece of text that each word lies in."""
    words = Words(texts, WORD)
    names = texts.rows.column("lang").dictionary_encode()
    salts = np.array([int.from_bytes(hashlib.blake2b(n.encode(), digest_size=8).digest()) for n in names.dictionary.to_pylist()], np.uint64)
    words.hashes = mixed(words.hashes ^ salts[names.indices.to_numpy(zero_copy_only=False)][words.row])
    breaks = np.zeros(len(texts.data) + 1, np.int64)
    np.cumsum(BREAKS[texts.data], out=breaks[1:])
    return words, breaks[words.starts] + words.row


class Flags:
    """A set of hashes of fixed size: ``has`` is true for all in it, and for few others."""

    def __init__(self):
        self.bits = np.zeros(1 << FLAG_BITS - 3, np.uint8)

    def has(self, keys: np.ndarray) -> np.ndarray:
        at = keys >> np.uint64(64 - FLAG_BITS)
        return (self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def candidates(words: Words, piece: np.ndarray, flags: Flags, known: int, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Length, first words and hashes of phrases whose parts of up to ``known`` words are all flagged."""
    for k in range(1, longest + 1):
        at, keys = window_hashes(words.hashes, piece, k)
        ok = alive[at] & alive[at + 1] if k > 1 else np.ones(len(at), bool)
        if k <= known:
            ok[ok] = flags.has(keys[ok])
        at, keys = at[ok], keys[ok]
        yield k, at, keys
        alive = np.zeros(len(words.hashes) + 1, bool)
        alive[at] = True


def flag_frequent(docs: DataFrame, flags: Flags, known: int, longest: int, least: int) -> None:
    """Adds the buckets of phrases of known + 1 to ``longest`` words that reach ``least`` occurrences to the flags.

    A task passes on no bucket more than ``least`` times at once, so frequent phrases cost little.
    A range of buckets is counted in one array of fixed size.
    """
    def gather(batches):
        def dealt():
            buckets = np.sort(np.concatenate(held))
            new = np.ones(len(buckets), bool)
            new[least:] = buckets[least:] != buckets[:-least]
            buckets = buckets[new]
            edges = np.searchsorted(buckets, np.arange((1 << RANGE_BITS) + 1, dtype=np.uint64) << np.uint64(OFFSET_BITS))
            full = np.flatnonzero(np.diff(edges))
            offsets = (buckets & np.uint64((1 << OFFSET_BITS) - 1)).astype(np.uint32)
            data = pa.Array.from_buffers(pa.binary(), len(full), [None, pa.py_buffer(np.append(edges[full], edges[-1]).astype(np.int32) * np.int32(4)), pa.py_buffer(offsets)])
            return pa.RecordBatch.from_arrays([pa.array(full.astype(np.int32)), data], names=["range", "offsets"])

        held, n = [], 0
        for batch in batches:
            for texts in split_batch(batch, "text"):
                for k, _, keys in candidates(*phrase_words(texts), flags, known, longest):
                    if k > known:
                        held.append(keys >> np.uint64(64 - RANGE_BITS - OFFSET_BITS))
                        n += len(keys)
                if n > GATHERED:
                    yield dealt()
                    held, n = [], 0
        if n:
            yield dealt()

    def count(batches):
        def flagged():
            buckets = np.concatenate(touched)
            frequent = buckets[counts[buckets] >= least]
            counts[buckets] = 0
            merged = np.zeros(1 << FLAG_BITS - RANGE_BITS, bool)
            merged[frequent >> np.uint32(RANGE_BITS + OFFSET_BITS - FLAG_BITS)] = True
            rows = [own] if len(frequent) else []
            return pa.RecordBatch.from_arrays([pa.array(rows, pa.int32()), pa.array([np.packbits(merged, bitorder="little").tobytes()][:len(rows)], pa.binary())], names=["range", "flags"])

        own, touched, n, counts = None, [], 0, np.zeros(1 << OFFSET_BITS, np.int64)
        for batch in batches:
            for number, offsets in zip(batch.column("range").to_pylist(), batch.column("offsets")):
                if number != own and own is not None:
                    yield flagged()
                    touched, n = [], 0
                own = number
                touched.append(np.frombuffer(offsets.as_buffer(), np.uint32))
                np.add.at(counts, touched[-1], 1)
                n += len(touched[-1])
                if n > 2 << OFFSET_BITS:
                    touched = [np.flatnonzero(counts).astype(np.uint32)]
                    n = len(touched[0])
        if own is not None:
            yield flagged()

    dealt_out = docs.mapInArrow(gather, "range int, offsets binary").repartition("range").sortWithinPartitions("range")
    size = 1 << FLAG_BITS - RANGE_BITS - 3
    for row in dealt_out.mapInArrow(count, "range int, flags binary").toArrow().to_pylist():
        flags.bits[row["range"] * size:(row["range"] + 1) * size] |= np.frombuffer(row["flags"], np.uint8)


def frequent_words(docs: DataFrame, flags: Flags) -> pa.Table:
    """hash, lang and word of every flagged word, by hash."""
    def spell(batches):
        seen = np.zeros(0, np.uint64)
        for batch in batches:
            for texts in split_batch(batch, "text"):
                words, piece = phrase_words(texts)
                _, at, _ = next(candidates(words, piece, flags, 1, 1))
                own, first = np.unique(words.hashes[at], return_index=True)
                new = ~np.isin(own, seen)
                seen = np.concatenate([seen, own[new]])
                text, at = texts.data.tobytes(), at[first[new]]
                found = [text[i:j].lower().decode() for i, j in zip(words.starts[at].tolist(), words.ends[at].tolist())]
                langs = texts.rows.column("lang").take(pa.array(words.row[at]))
                yield pa.RecordBatch.from_arrays([pa.array(own[new].view(np.int64)), langs, pa.array(found, pa.string())], names=["hash", "lang", "word"])

    found = docs.mapInArrow(spell, "hash long, lang string, word string").dropDuplicates(["hash"]).toArrow()
    return found.take(pa.array(np.argsort(found.column("hash").to_numpy().view(np.uint64)))).combine_chunks()


def sub_phrases(words: Column, k: Column) -> Column:
    """All runs of k words of an array."""
    return F.transform(F.sequence(F.lit(1), F.size(words) - k + 1), lambda i: F.array_join(F.slice(words, i, k), " "))


class Trie:
    """A double-array trie of phrases: state s goes to base[s] + digit if check there is s.

    Words are numbered, and a number is read in digits of 256, so a state has few successors.
    """

    def __init__(self, sizes: np.ndarray, words: np.ndarray):
        """``words`` holds the hashes of all phrases' words, one phrase after the other; ``sizes`` says how many each has."""
        self.words, numbers = np.unique(words, return_inverse=True)
        self.shifts = [8 * i for i in reversed(range(-(-(len(self.words) - 1).bit_length() // 8) or 1))]
        table = np.zeros((len(sizes), LONGEST), np.int64)
        table[np.arange(LONGEST) < sizes[:, None]] = numbers
        node, parents, digits, made = np.zeros(len(sizes), np.int64), [], [], 1
        for word in range(LONGEST):
            own = np.flatnonzero(sizes > word)
            for shift in self.shifts if len(own) else ():
                edges, to = np.unique(node[own] << 8 | table[own, word] >> shift & 255, return_inverse=True)
                node[own] = made + to
                parents.append(edges >> 8)
                digits.append(edges & 255)
                made += len(edges)
        self.place(np.concatenate(parents), np.concatenate(digits))
        self.ends = self.slots[node]
        del self.slots

    def place(self, parent: np.ndarray, digit: np.ndarray) -> None:
        """Finds a base for each node: nodes of many successors get 256 places of their own, the others fill the gaps."""
        rng = np.random.default_rng(0)
        _, first, count = np.unique(parent, return_index=True, return_counts=True)
        wide = np.flatnonzero(count > 16)
        room = 256 * len(wide) + 2 * len(parent) + 1024
        used, owner, base = np.zeros(room, bool), np.zeros(room, np.int32), np.zeros(len(first), np.int64)
        base[wide] = np.arange(len(wide)) * 256
        starts = np.repeat(base, count)
        used[(starts + digit)[np.repeat(count > 16, count)]] = True
        used[-1] = True  # the root's own place
        for k in range(16, 1, -1):
            left = np.flatnonzero(count == k)
            while len(left):
                tried = rng.integers(0, room - 256, len(left))
                places = tried[:, None] + digit[first[left][:, None] + np.arange(k)]
                free = ~used[places].any(axis=1)
                owner[places[free]] = np.flatnonzero(free)[:, None]
                free &= (owner[places] == np.arange(len(left))[:, None]).all(axis=1)
                used[places[free]] = True
                base[left[free]] = tried[free]
                left = left[~free]
        single = np.flatnonzero(count == 1)
        base[single] = 255 + np.flatnonzero(~used[255:])[:len(single)] - digit[first[single]]
        self.slots = np.concatenate([[room - 1], np.repeat(base, count) + digit])
        self.base, self.check = np.zeros(room, np.int32), np.full(room, -1, np.int32)
        self.base[self.slots[parent[first]]] = base
        self.check[self.slots[1:]] = self.slots[parent]

    def states(self, words: Words, piece: np.ndarray) -> Iterator[np.ndarray]:
        """The states that all positions reach after one word, two words and so on."""
        number = np.minimum(np.searchsorted(self.words, words.hashes), len(self.words) - 1)
        known = self.words[number] == words.hashes
        at, state = np.arange(len(number)), np.full(len(number), len(self.base) - 1)
        for word in range(LONGEST):
            ok = at + word < len(number)
            ok[ok] = known[at[ok] + word] & (piece[at[ok] + word] == piece[at[ok]])
            at, state = at[ok], state[ok]
            for shift in self.shifts:
                to = self.base[state] + (number[at + word] >> shift & 255)
                ok = self.check[to] == state
                at, state = at[ok], to[ok]
            yield state


class Counts:
    """Phrases, as the numbers of their words in a column each (-1: none), and how often each occurs."""

    def __init__(self, numbers: np.ndarray, f: np.ndarray):
        self.numbers, self.f = numbers, f

    def __len__(self) -> int:
        return len(self.f)

    def keys(self) -> np.ndarray:
        """A 64-bit hash of each phrase."""
        keys = np.zeros(len(self), np.uint64)
        for column in self.numbers:
            keys = mixed(keys + column.astype(np.uint64) + np.uint64(2))
        return keys

    @staticmethod
    def added(parts: list[Counts]) -> Counts:
        """The counts of all parts, each phrase once, by key."""
        every = Counts(np.concatenate([p.numbers for p in parts], axis=1), np.concatenate([p.f for p in parts]))
        keys = every.keys()
        order = np.argsort(keys)
        keys = keys[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
        return Counts(every.numbers[:, order[first]], np.add.reduceat(every.f[order], first) if len(first) else every.f)


def count_phrases(docs: DataFrame, flags: Flags, vocabulary: pa.Table, least: int) -> DataFrame:
    """lang, phrase and f, the exact number of occurrences, of every phrase of up to 4 words that has ``least`` of them.

    Only flagged phrases are counted. Tasks add up what they meet and pass it on in shares; no phrase is passed on more
    often than it occurs, and the texts are read once, however many phrases there are.
    """
    hashes = vocabulary.column("hash").to_numpy().view(np.uint64)
    spelt = vocabulary.select(["lang", "word"])

    def count(batches):
        def dealt(total):
            edges = np.searchsorted(total.keys(), np.arange(1, 1 << SHARE_BITS, dtype=np.uint64) << np.uint64(64 - SHARE_BITS))
            edges = np.concatenate([[0], edges, [len(total)]])
            full = np.flatnonzero(np.diff(edges))
            data = [[total.numbers[:, edges[i]:edges[i + 1]].tobytes() for i in full], [total.f[edges[i]:edges[i + 1]].tobytes() for i in full]]
            return pa.RecordBatch.from_arrays([pa.array(full.astype(np.int32)), *[pa.array(d, pa.binary()) for d in data]], names=["share", "numbers", "counts"])

        held, n = [], 0
        for batch in batches:
            for texts in split_batch(batch, "text"):
                words, piece = phrase_words(texts)
                number = np.append(np.searchsorted(hashes, words.hashes), [-1] * LONGEST).astype(np.int32)
                for k, at, keys in candidates(words, piece, flags, LONGEST, LONGEST):
                    _, first, f = np.unique(keys, return_index=True, return_counts=True)
                    numbers = np.full((LONGEST, len(first)), -1, np.int32)
                    for i in range(k):
                        numbers[i] = number[at[first] + i]
                    held.append(Counts(numbers, f))
                    n += len(f)
                if n > 2 * BLOCK:
                    held = [Counts.added(held)]
                    n = len(held[0])
                    if n > BLOCK:
                        yield dealt(held[0])
                        held, n = [], 0
        if n:
            yield dealt(Counts.added(held))

    def add(batches):
        def summed():
            total = Counts.added(held)
            often = total.f >= least
            numbers = [pa.array(c, mask=c < 0) for c in total.numbers[:, often]]
            lang, words = spelt.column("lang").take(numbers[0]), [spelt.column("word").take(c) for c in numbers]
            phrase = pc.binary_join_element_wise(*words, " ", null_handling="skip")
            return pa.Table.from_arrays([lang, phrase, pa.array(total.f[often])], names=["lang", "phrase", "f"]).combine_chunks().to_batches()

        own, held, n = None, [], 0
        for batch in batches:
            for share, numbers, f in zip(batch.column("share").to_pylist(), batch.column("numbers"), batch.column("counts")):
                if share != own and own is not None:
                    yield from summed()
                    held, n = [], 0
                own = share
                held.append(Counts(np.frombuffer(numbers.as_buffer(), np.int32).reshape(LONGEST, -1), np.frombuffer(f.as_buffer(), np.int64)))
                n += len(held[-1])
                if n > 2 * BLOCK:
                    held = [Counts.added(held)]
                    n = 0
        if own is not None:
            yield from summed()

    shares = docs.mapInArrow(count, "share int, numbers binary, counts binary").repartition("share").sortWithinPartitions("share")
    return shares.mapInArrow(add, "lang string, phrase string, f long")


def count_words(docs: DataFrame) -> DataFrame:
    """lang and n, how many words all its texts have."""
    def count(texts: Texts) -> list[pa.Array]:
        return [pa.array(Words(texts, WORD).counts)]

    return map_texts(docs, count, [T.StructField("n", T.LongType())], keep=["lang"]).groupBy("lang").agg(F.sum("n").alias("n"))


def best_phrases(phrases: DataFrame, totals: DataFrame, top: int) -> DataFrame:
    """The ``top`` phrases of each language, from counts f of phrases with all their parts."""
    part = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    wider = phrases.withColumn("words", F.split("phrase", " ")).withColumn("size", F.size("words")).where("size > 1")
    cuts = wider.select("lang", "phrase", F.col("f").alias("a"), "words", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut")).select(
        "lang", "phrase", "a", "cut", part(F.lit(1), F.col("cut")).alias("left_part"), part(F.col("cut") + 1, F.col("size") - F.col("cut")).alias("right_part"))
    for side in ("l", "r"):
        name = "left_part" if side == "l" else "right_part"
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(name), F.col("f").alias(side)), ["lang", name])
    score = F.expr("(CAST(a AS DECIMAL(38, 0)) * 2000000) DIV (CAST(l AS DECIMAL(20, 0)) + r)")
    scored = cuts.groupBy("lang", "phrase").agg(F.first("a").alias("a"), F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("least"))

    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda k: sub_phrases(F.col("words"), k)))
    covered = wider.where("size > 2").select("lang", F.explode(inner).alias("phrase"), "f").groupBy("lang", "phrase").agg(F.max("f").alias("longer"))
    order = [F.desc("score"), F.desc("a"), "phrase"]
    left = (scored.join(covered, ["lang", "phrase"], "left")
            .where("longer IS NULL OR CAST(longer AS DECIMAL(38, 0)) * 100 < CAST(a AS DECIMAL(38, 0)) * 80")
            .select("lang", "phrase", "a", "least.l", "least.r", "least.score"))
    # The best of each share of a language first, so that no task sorts all phrases of one.
    shared = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    left = left.withColumn("rank", F.row_number().over(shared)).where(F.col("rank") <= top)
    ranked = left.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def collocations(docs: DataFrame, least: int = 30, top: int = 2000) -> DataFrame:
    """lang, rank, phrase, a, l, r, n and score of the phrases of 2 to 4 words that hold together best.

    ``docs`` has text and lang; NULL languages count as ``und``, NULL texts as
    empty. Case of A-Z does not matter, and phrases don't reach over
    punctuation or line ends. A phrase needs ``least`` occurrences (a). Its score is
    2,000,000 * a / (l + r), rounded down, where it is cut into the two parts, with l and r occurrences,
    that hold together least. Phrases that mostly occur inside one longer phrase are left out.
    n is the number of words in the language. Repeated rows count each time.
    """
    docs = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    flags = Flags()
    for known, longest in ((0, 1), (1, 2), (2, LONGEST)):
        flag_frequent(docs, flags, known, longest, least)
    phrases = materialize(count_phrases(docs, flags, frequent_words(docs, flags), least))
    return best_phrases(phrases, count_words(docs), top)
