"""Whitening, phrases and toxicity against brute-force versions and held-out texts, on small rows made up here."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tryline.llm import phrases, toxicity, whitening


def vectors(n=300, size=6, seed=1):
    rng = np.random.default_rng(seed)
    return (rng.normal(0, 1, (n, size)) @ rng.normal(0, 1, (size, size))).astype(np.float32)


def test_whitening_matches_a_dense_solution(spark):
    x = vectors()
    rows = [(i, v.tolist(), "other") for i, v in enumerate(x)]
    odd = [(900, None, "a"), (901, [1.0, None, 1.0, 1.0, 1.0, 1.0], "b"), (902, [float("nan")] * 6, "c"), (903, [float("inf")] * 6, "d"), (904, [1.0], "e"), (905, [], "f")]
    got = whitening.whiten(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, n string").repartition(5)).toPandas()
    steps = np.floor(x.astype(float) * 64).astype(int) + 1_000_000
    values, directions = np.linalg.eigh(np.cov(steps.T, bias=True))
    want = (steps - steps.mean(axis=0)) @ directions[:, ::-1] / np.sqrt(values[::-1])
    assert sorted(got.vec_id) == sorted([*range(300)] * 6) and set(got.n) == {300}
    table = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.allclose(np.abs(table), np.abs(want), atol=1e-8)
    assert np.allclose(np.abs((table * want).sum(axis=0)), (want**2).sum(axis=0))  # one sign for each component
    assert np.allclose(got.explained[:6], values[::-1] / values.sum(), rtol=1e-9)
    assert got.identity_error.nunique() == 1 and got.identity_error[0] < 1e-9
    assert dict(zip(got.vec_id, got.deviation)) == dict(enumerate(((300 * steps - steps.sum(axis=0)) ** 2).sum(axis=1).tolist()))


def test_whitening_of_flat_huge_and_missing_vectors(spark):
    schema = "vec_id long, embedding array<double>"
    assert whitening.whiten(spark.createDataFrame([], schema)).count() == 0
    one = whitening.whiten(spark.createDataFrame([(1, [0.5, 2.0])], schema)).collect()
    assert [(r.whitened, r.explained, r.deviation, r.identity_error) for r in one] == [(None, 0.0, 0, None)] * 2
    huge = spark.createDataFrame([(i, [i * 1e9, i % 3 * 1.0, 7.0]) for i in range(8)], schema)
    first = {r.vec_id: r for r in whitening.whiten(huge, components=2).where("component = 1").collect()}
    assert np.allclose(np.abs([first[i].whitened for i in range(8)]), np.abs(np.arange(8) - 3.5) / np.std(range(8)))
    assert first[0].deviation is None  # beyond 64 bits


def ranked(rows, least, top):
    """All phrases of (text, lang) rows, counted one by one."""
    found, n, out = defaultdict(Counter), Counter(), []
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate({i: i + 32 for i in range(65, 91)})):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            found[lang].update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    for lang, f in found.items():
        common = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, a in common.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and 100 * a >= 80 * f[p[i:j]]}
        scored = []
        for p in common.keys() - inside:
            score, k = min((2_000_000 * common[p] // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -common[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, r, p.decode(), -a, left, right, n[lang], -s) for r, (s, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [1 << 20, 40])
def test_phrases_match_counting_one_by_one(spark, monkeypatch, block):
    monkeypatch.setattr(phrases, "BLOCK", block)
    rnd = random.Random(3)
    words = ["Der", "alte", "Fluss", "über", "é", "x" * 300, "na", "na", "na", "mill s"]
    made = [" ".join(rnd.choice(words) + rnd.choice(["", "", "", ",", ".\n", "\t", "\v"]) for _ in range(rnd.randint(0, 60))) for _ in range(80)]
    rows = [(t, rnd.choice(["de", "en", None, "und"])) for t in made + made[:9]] + [(None, "de"), ("", None), ("...", "fr"), ("na " * 3000, "fr")]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "text string, lang string, n int, phrase string").repartition(4)
    want = ranked(rows, 5, 30)
    assert len(want) > 60
    assert sorted(map(tuple, phrases.collocations(docs, least=5, top=30).collect())) == want
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_texts_are_read_as_often_for_many_phrases_as_for_few(spark, monkeypatch):
    monkeypatch.setattr(phrases, "BLOCK", 40)
    reads = []
    for kinds in (2, 12):
        seen = spark.sparkContext.accumulator(0)

        def read(text):
            seen.add(1)
            return text

        rnd = random.Random(4)
        rows = [(" ".join(f"w{rnd.randrange(kinds)}" for _ in range(60)), "en") for _ in range(40)]
        docs = spark.createDataFrame(rows, "text string, lang string").select(F.udf(read)("text").alias("text"), "lang")
        phrases.collocations(docs, least=5).count()
        reads.append(seen.value)
    assert reads[0] == reads[1]


def test_trie_accepts_its_phrases_only():
    rng = np.random.default_rng(5)
    made = {tuple(rng.integers(0, 2000, rng.integers(1, 5)).tolist()) for _ in range(5000)}
    trie = phrases.Trie(np.array([len(p) for p in made]), np.concatenate([*made]).astype(np.uint64))
    assert len(set(trie.ends.tolist())) == len(made)
    for phrase, end in [*zip(made, trie.ends)][::50]:
        class Read:
            hashes = np.array(phrase, np.uint64)
        *_, last = [s for s in trie.states(Read, np.zeros(len(phrase), int))][:len(phrase)]
        assert last.tolist() == [end]


def toxic_texts(n, seed):
    """Made-up texts in two invented languages, each with its own made-up insults; in one they are beginnings of longer words."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        base = ["mira", "sol", "tanu", "pel", "orra"] if i % 2 else ["kest", "vorn", "dal", "imber", "ush"]
        words = ["".join(rnd.choices(base, k=rnd.randint(1, 3))) for _ in range(rnd.randint(20, 200))]
        toxic = i % 5 == 0
        for j in rnd.sample(range(len(words)), max(1, len(words) // 25)) if toxic else []:
            words[j] = "grobwit" + rnd.choice(base) if i % 2 else rnd.choice(["Zonk", "blarg"])
        rows.append((i, " ".join(words), int(toxic)))
    return rows


def test_toxicity_finds_held_out_texts(spark):
    rows = toxic_texts(900, 2)
    docs = spark.createDataFrame([(i, t, 0.5) for i, t, _ in rows] + [(1000, None, 0.5), (1001, "", 0.5), (1002, "§ !", 0.5)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, x) for i, _, x in rows] + [(None, 1), (3, None)], "doc_id long, toxic int")
    teaches = F.col("doc_id") % 3 != 0
    detector = toxicity.train(docs.where(teaches), labels.where(teaches & (F.col("doc_id") < 700)))
    got = {r.doc_id: r for r in toxicity.toxicity(docs, detector).collect()}
    assert len(got) == 903 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in got.values())
    held_out = [(x, got[i].predicted) for i, _, x in rows if i % 3 == 0]
    assert sum(x == p for x, p in held_out) > 0.97 * len(held_out)
    assert not any(got[i].predicted for i in (1000, 1001, 1002))


def test_toxicity_without_examples_gives_everyone_the_same_score(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None), (None, "c"), (1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert len({r.score for r in toxicity.toxicity(docs, toxicity.train(docs, none)).collect()}) == 1
    assert toxicity.toxicity(docs.limit(0), toxicity.train(docs.limit(0), none)).count() == 0


def test_a_voter_heard_nine_times_does_not_outvote_better_ones():
    rng = np.random.default_rng(0)
    truth = rng.random(2000) < 0.3
    heard = lambda hit, miss: np.where(truth, rng.random(2000) < hit, rng.random(2000) < miss).astype(float)
    a, b, c = heard(0.8, 0.1), heard(0.8, 0.1), heard(0.7, 0.2)
    labels = np.where(rng.random(2000) < 0.2, truth, np.nan)
    right = lambda *voters: np.mean((toxicity.posterior(np.column_stack(voters), labels) > 0.5) == truth)
    assert right(a, b, c) > 0.88
    assert right(a, b, *[c] * 9) > np.mean(c == truth) + 0.1
