"""A hidden Markov language model over words, and the words' own frequencies.

Every word of the training texts is counted, and the counts are joined to the
texts that are scored. The hidden states see a word as a symbol: the most
frequent words have their own, others share one with words of the same
ending, within which a word's probability follows its count. States are
trained by Baum-Welch: tasks add up expected counts over their whole texts, and
Spark sums those per symbol. A long text is worked on in pieces side by side;
what the rest of the text says about a piece's two ends is found first, so the
counts are those of the uncut text. A text's likelihood is the exact scaled forward
recursion over all of it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tryline.llm.arrays import Texts, Words, map_texts, split_batch
from tryline.sources.sinks import materialize

END = np.uint64(0x5DEECE66D)
#: So many words at most are known to every task; counts of rarer ones are joined.
FREQUENT = 500_000
OWN, ENDINGS, STATES = 512, 1024, 8
#: Tokens of a piece, and tokens whose states are held in memory at once (more only for a single longer text).
PIECE, HELD = 1024, 600_000
SMALL = 0.1


def tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and ending of every token and the tokens per row; each row closes with END."""
    words = Words(texts)
    last = texts.data[words.ends - 1].astype(np.int64)
    before = texts.data[np.maximum(words.ends - 2, words.starts)].astype(np.int64)
    closes = np.cumsum(words.counts)
    return np.insert(words.hashes, closes, END), np.insert((last * 31 + before) % ENDINGS, closes, 0), words.counts + 1


def word_counts(docs: DataFrame) -> DataFrame:
    """word (a hash), ending and n for every distinct token of the texts."""
    def scan(batches):
        held, size = [], 0

        def summed():
            words, endings, n = (np.concatenate(c) for c in zip(*held))
            words, first, at = np.unique(words, return_index=True, return_inverse=True)
            return words, endings[first], np.bincount(at, n).astype(np.int64)

        def rows(words, endings, n):
            return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(endings), pa.array(n)], names=["word", "ending", "n"])

        for batch in batches:
            for texts in split_batch(batch, "text"):
                words, endings, _ = tokens(texts)
                held.append((words, endings, np.ones(len(words), np.int64)))
                size += len(words)
                if size > 4_000_000:
                    held = [summed()]
                    size = len(held[0][0])
                    if size > 2_000_000:
                        yield rows(*held[0])
                        held, size = [], 0
        if held:
            yield rows(*summed())

    counted = docs.select("text").mapInArrow(scan, "word long, ending long, n long")
    return counted.groupBy("word").agg(F.first("ending").alias("ending"), F.sum("n").alias("n"))


class Vocabulary:
    """What a task knows of the words: the frequent ones, their symbols, and totals by ending."""

    def __init__(self, counts: DataFrame):
        totals = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
        self.tokens, self.distinct = totals
        sizes = counts.groupBy(F.floor(F.log2("n")).alias("size")).count().orderBy(F.desc("size")).collect()
        kept, self.least = 0, 1 << 62
        for size, count in sizes:
            if kept + count > FREQUENT:
                break
            kept, self.least = kept + count, 1 << size
        frequent = counts.where(F.col("n") >= self.least).toArrow()
        words, n, endings = (frequent.column(c).to_numpy() for c in ("word", "n", "ending"))
        order = np.argsort(words.view(np.uint64))
        self.words, self.n, endings = words.view(np.uint64)[order], n[order], endings[order]
        self.symbols = OWN + endings
        top = np.lexsort((self.words, -self.n))[:OWN]
        self.symbols[top] = np.arange(len(top))
        mass, kinds = np.zeros(ENDINGS), np.zeros(ENDINGS)
        for row in counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("kinds")).collect():
            mass[row["ending"]], kinds[row["ending"]] = row["n"], row["kinds"]
        np.subtract.at(mass, endings[top], self.n[top])
        np.subtract.at(kinds, endings[top], 1)
        self.shared = np.log10(mass + SMALL * (kinds + 1))
        self.share = np.concatenate([self.n[top], np.zeros(OWN - len(top)), mass]) + SMALL
        self.share /= self.share.sum()

    def encode(self, texts: Texts) -> list[pa.Array]:
        """n_tokens, n_known, base, inner, symbols and rare words of each text; see ``encoded``."""
        words, endings, counts = tokens(texts)
        distinct, at = np.unique(words, return_inverse=True)
        place = np.minimum(np.searchsorted(self.words, distinct), max(len(self.words) - 1, 0))
        known = (self.words[place] == distinct)[at] if len(self.words) else np.zeros(len(words), bool)
        place = place[at]
        symbols, worth = OWN + endings, np.zeros(len(words))
        symbols[known] = self.symbols[place[known]]
        worth[known] = np.log10(self.n[place[known]] + SMALL)
        grouped = symbols >= OWN
        inner = np.where(grouped, worth - self.shared[np.maximum(symbols - OWN, 0)], 0)
        starts = np.cumsum(counts) - counts
        rare = np.concatenate([[0], np.cumsum(~known)])[np.append(starts, len(words))].astype(np.int32)
        compact, edges = symbols.astype(np.uint16), np.append(starts, len(words))
        return [pa.array(counts), pa.array(np.add.reduceat(known.astype(np.int64), starts)),
                pa.array(np.add.reduceat(worth, starts)), pa.array(np.add.reduceat(inner, starts)),
                pa.array([compact[a:b].tobytes() for a, b in zip(edges, edges[1:])], pa.binary()),
                pa.ListArray.from_arrays(pa.array(rare), pa.array(words[~known].view(np.int64)))]


class HiddenMarkov:
    def __init__(self, share: np.ndarray, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.share = share
        self.emit = share * rng.gamma(1.0, 1.0, (STATES, len(share)))
        self.emit /= self.emit.sum(axis=1, keepdims=True)
        self.move = np.full((STATES, STATES), 0.02 / (STATES - 1))
        np.fill_diagonal(self.move, 0.98)
        self.start = np.full(STATES, 1 / STATES)

    def log_likelihood(self, texts: list[np.ndarray]) -> np.ndarray:
        """log10 probability of each whole symbol sequence, by the scaled forward recursion."""
        order = np.argsort([-len(t) for t in texts], kind="stable")
        lengths = np.array([len(texts[i]) for i in order])
        joined, starts = np.concatenate([texts[i] for i in order]), np.cumsum(lengths) - lengths
        emit, total = np.ascontiguousarray(self.emit.T), np.zeros(len(texts))
        state = np.tile(self.start, (len(texts), 1))
        active = np.searchsorted(-lengths, -np.arange(lengths[0]), "left")  # rows longer than each step
        for step in range(lengths[0]):
            n = active[step]
            state = state[:n] if step == 0 else state[:n] @ self.move
            state = state * emit[joined[starts[:n] + step]]
            scale = state.sum(axis=1)
            state /= scale[:, None]
            total[:n] += np.log10(scale)
        out = np.empty(len(texts))
        out[order] = total
        return out

    def _ends(self, seen: list[np.ndarray], sizes: np.ndarray, text: np.ndarray, nth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each piece: the states at the token before it, and the weight of all that follows by the state at its last token.

        ``seen`` holds the pieces' emissions step by step, longest piece first. Every piece of a longer text is
        summed up by one matrix, from the state at its first token to that at its last; the matrices are then
        passed along the texts, in both directions.
        """
        before, after = np.zeros((len(sizes), STATES)), np.ones((len(sizes), STATES))
        cut = np.isin(text, text[nth > 0])
        if not cut.any():
            return before, after
        rows = np.flatnonzero(cut)
        through = np.eye(STATES) * seen[0][rows][:, None, :]
        for t in range(1, sizes[rows[0]]):
            n = np.searchsorted(-sizes[rows], -t, "left")
            step = (through[:n].reshape(-1, STATES) @ self.move).reshape(-1, STATES, STATES) * seen[t][rows[:n]][:, None, :]
            through[:n] = step / step.sum(axis=(1, 2), keepdims=True) if t % 8 == 0 else step
        inside = np.zeros(len(sizes), np.int64)
        inside[rows] = np.arange(len(rows))
        along = rows[np.lexsort((nth[rows], text[rows]))]
        level = nth[along]
        by_level = np.split(np.argsort(level, kind="stable"), np.cumsum(np.bincount(level))[:-1])
        for places in by_level[1:]:
            last, own = along[places - 1], along[places]
            entry = np.where(nth[last, None] == 0, self.start, before[last] @ self.move)
            left = np.einsum("ni,nij->nj", entry, through[inside[last]])
            before[own] = left / left.sum(axis=1, keepdims=True)
        for places in by_level[:0:-1]:
            last, own = along[places - 1], along[places]
            right = np.einsum("nij,nj->ni", through[inside[own]], after[own]) @ self.move.T
            after[last] = right / right.sum(axis=1, keepdims=True)
        return before, after

    def expected(self, texts: list[np.ndarray]) -> np.ndarray:
        """Expected counts (row: symbol, then states left, then starts; column: state) over the whole texts."""
        joined, lengths = np.concatenate(texts), np.array([len(t) for t in texts])
        pieces = -(-lengths // PIECE)
        text = np.repeat(np.arange(len(texts)), pieces)
        nth = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        begins, sizes = (np.cumsum(lengths) - lengths)[text] + nth * PIECE, np.minimum(lengths[text] - nth * PIECE, PIECE)
        order = np.argsort(-sizes, kind="stable")
        begins, sizes, text, nth = begins[order], sizes[order], text[order], nth[order]
        active = np.searchsorted(-sizes, -np.arange(sizes[0]), "left")
        emit, steps = np.ascontiguousarray(self.emit.T), range(sizes[0])
        seen = [emit[joined[begins[:active[t]] + t]] for t in steps]
        before, after = self._ends(seen, sizes, text, nth)
        first = nth == 0
        alpha, scales, state = [], [], np.where(first[:, None], self.start, before @ self.move)
        for t in steps:
            state = (state[:active[t]] if t == 0 else state[:active[t]] @ self.move) * seen[t]
            scales.append(state.sum(axis=1, keepdims=True))
            state = state / scales[-1]
            alpha.append(state)
        counts = np.zeros((len(self.share) + STATES + 1, STATES))
        beta, moves = np.zeros((0, STATES)), np.zeros((STATES, STATES))
        symbols, weights = [], []
        for t in reversed(steps):
            if len(beta) < active[t]:  # pieces that end here
                ending = after[len(beta):active[t]]
                beta = np.concatenate([beta, ending / (alpha[t][len(beta):] * ending).sum(axis=1, keepdims=True)])
            symbols.append(joined[begins[:active[t]] + t])
            weights.append(alpha[t] * beta)
            ahead = beta * seen[t] / scales[t]
            moves += self.move * ((alpha[t - 1][:active[t]] if t else before).T @ ahead)
            if t:
                beta = ahead @ self.move.T
        symbols, weights = np.concatenate(symbols), np.concatenate(weights)
        for k in range(STATES):
            counts[:len(self.share), k] = np.bincount(symbols, weights[:, k], len(self.share))
        counts[len(self.share):-1], counts[-1] = moves, (alpha[0] * beta)[first].sum(axis=0)
        return counts

    def improved(self, counts: np.ndarray) -> None:
        emit = counts[:len(self.share)].T + self.share * (1 + 0.001 * counts.sum() / STATES)
        self.emit = emit / emit.sum(axis=1, keepdims=True)
        move = counts[len(self.share):-1] + 0.1
        self.move = move / move.sum(axis=1, keepdims=True)
        self.start = (counts[-1] + 1) / (counts[-1] + 1).sum()


def _sequences(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(x.as_buffer(), np.uint16) for x in column]


def baum_welch(symbols: DataFrame, share: np.ndarray, rounds: int) -> HiddenMarkov:
    """States trained on the column ``symbols``; each round is one pass with a row per symbol and task in the shuffle."""
    model = HiddenMarkov(share)
    columns = [f"s{k}" for k in range(STATES)]
    for _ in range(rounds):
        def count(batches, model=model):
            total = np.zeros((len(share) + STATES + 1, STATES))
            for batch in batches:
                texts = _sequences(batch.column("symbols"))
                held = np.cumsum([len(t) for t in texts]) // HELD
                edges = [0, *(np.flatnonzero(np.diff(held)) + 1).tolist(), len(texts)]
                for a, b in zip(edges, edges[1:]):
                    if a < b:
                        total += model.expected(texts[a:b])
            rows = np.flatnonzero(total.any(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(rows), *map(pa.array, total[rows].T)], names=["row", *columns])

        summed = symbols.select("symbols").mapInArrow(count, ", ".join(["row long", *[f"{c} double" for c in columns]]))
        table = summed.groupBy("row").agg(*[F.sum(c).alias(c) for c in columns]).toArrow()
        counts = np.zeros((len(share) + STATES + 1, STATES))
        counts[table.column("row").to_numpy()] = np.stack([table.column(c).to_numpy() for c in columns], axis=1)
        model.improved(counts)
    return model


def scores(docs: DataFrame, learns: Column, rounds: int = 6) -> DataFrame:
    """log10 probabilities of every text, from a model of the texts for which ``learns`` holds.

    Returns doc_id, learned, n_tokens (words and one end), n_known (tokens seen
    in training), train_tokens, base_score (independent words, with 0.1 added
    to each count) and score (the hidden Markov model). A NULL or empty text is
    its end alone. Without training texts every token counts as unseen.
    """
    docs = docs.select("doc_id", "text", F.coalesce(learns, F.lit(False)).alias("learned"))
    counts = materialize(word_counts(docs.where("learned")))
    known = Vocabulary(counts)
    fields = [T.StructField(n, t) for n, t in (
        ("n_tokens", T.LongType()), ("n_known", T.LongType()), ("base", T.DoubleType()), ("inner", T.DoubleType()),
        ("symbols", T.BinaryType()), ("rare", T.ArrayType(T.LongType())))]
    coded = map_texts(docs, known.encode, fields, keep=["doc_id", "learned"])
    coded = materialize(coded.withColumn("row", F.monotonically_increasing_id()))
    model = baum_welch(coded.where("learned"), known.share, rounds)

    rare = (
        coded.select("row", F.explode("rare").alias("word")).join(counts.where(F.col("n") < known.least), "word", "left")
        .groupBy("row").agg(F.count("n").alias("rare_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMALL)).alias("rare_worth"))
    )

    def forward(batches):
        for batch in batches:
            found = model.log_likelihood(_sequences(batch.column("symbols"))) if batch.num_rows else np.zeros(0)
            kept = [batch.column(c) for c in ("row", "doc_id", "learned", "n_tokens", "n_known", "base", "inner")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(found)], names=["row", "doc_id", "learned", "n_tokens", "n_known", "base", "inner", "forward"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    scored = coded.select("row", "doc_id", "learned", "n_tokens", "n_known", "base", "inner", "symbols").mapInArrow(
        forward, f"row long, doc_id {doc_id}, learned boolean, n_tokens long, n_known long, base double, inner double, forward double")
    more = F.coalesce("rare_worth", F.lit(0.0))
    unit = float(np.log10(known.tokens + SMALL * (known.distinct + 1)))
    return scored.join(rare, "row", "left").select(
        "doc_id", "learned", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(known.tokens).cast("long").alias("train_tokens"), (F.col("base") + more - F.col("n_tokens") * unit).alias("base_score"),
        (F.col("forward") + F.col("inner") + more).alias("score"))
