"""Secrets in texts: known key formats, and values that stand where a password is expected.

Assignments to names like ``token``, access key ids and long hexadecimal runs
are found by their form. Other values behind words like ``password`` count
only if they would be hard to guess: the cheapest way to write them as
common words, dates, repeats, keyboard walks and single characters, found by
dynamic programming, must still cost an attacker many guesses. The common
words are those of the texts themselves, outside of such places.
"""

from __future__ import annotations

import math
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tryline.llm.arrays import Texts, byte_class, map_texts
from tryline.sources.sinks import materialize

KINDS = ("assign", "access", "hex", "password")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
HEX_BYTES = byte_class((0x30, 0x39), (0x61, 0x66))
CUE = r"(?<![a-z])(?:pass(?:word|wd|phrase|code)?|pwd|credentials?|private[ _-]?key|client[ _-]?secret|bearer)"
VALUE = r"""["']?\x20{0,3}(?:[:=]|=>|\bis\b)?\x20{0,3}["'`]?([^\s"'`<>]{6,})"""
CONTEXT = re.compile(CUE + VALUE, re.I | re.A)
#: Texts without any of these have no credential context.
CUES = ("pass", "pwd", "credential", "key", "secret", "token", "bearer")

#: Frequent words of leaked passwords, the most frequent first.
COMMON = ("password", "admin", "welcome", "login", "letmein", "dragon", "monkey", "football", "baseball", "master",
          "shadow", "sunshine", "princess", "iloveyou", "superman", "batman", "trustno", "hello", "freedom", "whatever",
          "secret", "summer", "winter", "spring", "autumn", "love", "test", "user", "root", "guest", "default", "change",
          "example", "sample", "your", "here", "pass", "pwd", "token", "key", "none", "null", "true", "false", "string",
          "the", "and", "for", "with", "this", "that", "from", "home", "work", "company", "server", "system", "mother",
          "soccer", "hockey", "killer", "ninja", "pepper", "ginger", "cookie", "flower", "angel", "tiger", "star")
RANKS = {w: math.log10(2 * i) for i, w in enumerate(COMMON, 2)}
WALKS = ("qwertyuiop", "asdfghjkl", "zxcvbnm", "1234567890", "abcdefghijklmnopqrstuvwxyz")
STEPS = {pair for row in WALKS for pair in [*zip(row, row[1:]), *zip(row[1:], row)]}
UNLEET = str.maketrans("013457@$", "oleastas")
DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:0[1-9]|[12]\d|3[01]))?|(?:0[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:19|20)\d\d")
DATE_COST = math.log10(365 * 120)
#: At most so many of the most frequent words of the texts count as common, up to this length; words of like frequency all or none.
LISTED_WORDS, LONGEST_WORD = 100_000, 30


def word_costs(docs: DataFrame) -> dict[str, float]:
    """log10 of the guesses for each common word: those of leaked passwords, and the most frequent of the texts.

    Values that stand where a secret is expected are not counted, or each
    password would make itself a common word.
    """
    open_text = F.regexp_replace("text", F.lit(rf"(?i)(?:{CUE}(?!\p{{L}}){VALUE}|{ASSIGN.pattern})"), F.lit(" "))
    words = docs.select(F.explode(F.regexp_extract_all(F.lower(open_text), F.lit(r"(\p{L}+)"))).alias("word"))
    counted = materialize(words.where(F.length("word").between(3, LONGEST_WORD)).groupBy("word").count())
    level = F.floor(8 * F.log2("count"))
    total, least = 0, 0
    for r in sorted(counted.groupBy(level.alias("level")).agg(F.count("*").alias("n")).collect(), reverse=True):
        total += r["n"]
        if total > LISTED_WORDS:
            least = r["level"] + 1
            break
    listed = sorted(counted.where(level >= least).collect(), key=lambda r: (-r["count"], r["word"]))
    return {r["word"]: math.log10(2 * i) for i, r in enumerate(listed, 2)} | RANKS


def _brute(c: str) -> float:
    return 1.0 if c.isdigit() else math.log10(26) if c.islower() else math.log10(52) if c.isalpha() else math.log10(95)


def guess_cost(value: str, costs: dict[str, float] = RANKS) -> float:
    """log10 of the guesses that the cheapest segmentation of ``value`` needs; linear in its length."""
    low = value.lower()
    plain = low.translate(UNLEET) if len(low) == len(value) else value
    best = [0.0] + [math.inf] * len(value)
    dates: dict[int, list[int]] = {}
    for i in range(len(value)):
        if value[i].isdigit() and (m := DATE.match(value, i)):
            dates.setdefault(m.end(), []).append(i)
    same = walk = 0  # where the run of equal characters, or of neighbouring keys, begins
    for i, c in enumerate(value):
        if i and value[i - 1] != c:
            same = i
        if i and (low[i - 1:i], low[i:i + 1]) not in STEPS:
            walk = i
        options = [best[i] + _brute(c)]
        if i - same >= 2:
            options.append(best[same] + _brute(c) + math.log10(i - same + 1))
        if i - walk >= 2:
            options.append(best[walk] + math.log10(40 * (i - walk + 1)))
        options += [best[at] + DATE_COST for at in dates.get(i + 1, ())]
        for at in range(max(0, i + 1 - LONGEST_WORD), i - 1):
            rank = costs.get(plain[at:i + 1]) or costs.get(low[at:i + 1])
            if rank:
                options.append(best[at] + rank + (0.3 if value[at:i + 1] != low[at:i + 1] else 0))
        best[i + 1] = min(options)
    return best[-1]


def long_hex(texts: Texts, least: int = 16) -> np.ndarray:
    """Whether each text has a run of so many hexadecimal digits; a run over two texts only costs a needless look."""
    inside = np.concatenate([[False], HEX_BYTES[texts.data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    long = ends - starts >= least
    return (np.searchsorted(ends[long], texts.bounds[:-1], "right") < np.searchsorted(starts[long], texts.bounds[1:], "left"))


def spans(text: str, hard: float = 9.0, has_hex: bool = True, costs: dict[str, float] = RANKS) -> list[tuple[int, int, int, float]]:
    """(start, kind number, end, guess cost) of every secret, in order; offsets in code points.

    Formats are judged as found, leftmost first, without trying again inside a
    match that fails. A value in a credential context is added where no
    format covers it, if it costs at least 10**hard guesses; letters that go on
    from the cue, as in "passionate", are judged with it. ``has_hex`` can be
    False if the text is known to have no long hexadecimal run.
    """
    found = [(m.start(), 2, m.end(), guess_cost(m[0], costs)) for m in HEX.finditer(text)] if has_hex else []
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), guess_cost(m[0], costs)) for m in ACCESS.finditer(text)]
    low = text.lower()
    if any(cue in low for cue in CUES):
        found += [(m.start(), 0, m.end(), guess_cost(m[2], costs)) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
        taken = [(a, b) for a, _, b, _ in found]
        for m in CONTEXT.finditer(text):
            value = m[1].rstrip(".,;:!?)]}")
            start, end = m.start(1), m.start(1) + len(value)
            if not any(a < end and start < b for a, b in taken):
                glued = value.isalpha() and text[start - 1].isalpha()
                cost = guess_cost(text[m.start():end] if glued else value, costs)
                if cost >= hard:
                    found.append((start, 3, end, cost))
    return sorted(found)


SPAN = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()),
                     T.StructField("end", T.LongType()), T.StructField("guesses_log10", T.DoubleType())])


def find_secrets(docs: DataFrame, hard: float = 9.0, redact: bool = False) -> DataFrame:
    """``docs`` with ``secrets``, the spans in each text; with ``redact``, the text shows [secret] in their place.

    A NULL text has no secrets and stays NULL. Repeated rows each get their own
    result; a column of ``docs`` named secrets is replaced.
    """
    fields = [T.StructField("secrets", T.ArrayType(SPAN))] + [T.StructField("text", T.StringType())] * redact
    costs = word_costs(docs)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("guesses_log10", pa.float64())]))

    def scan(texts: Texts) -> list[pa.Array]:
        whole = texts.rows.column("text").to_pylist()
        found = [spans(t, hard, h, costs) if t else [] for t, h in zip(whole, long_hex(texts).tolist())]
        made = [pa.array([[(KINDS[k], a, b, cost) for a, k, b, cost in own] for own in found], kind)]
        return made + [pa.array([_redacted(t, own) if own else t for t, own in zip(whole, found)], pa.string())] * redact

    return map_texts(docs, scan, fields)


def _redacted(text: str, found: list[tuple[int, int, int, float]]) -> str:
    out, at = [], 0
    for start, _, end, _ in found:
        if start >= at:
            out += [text[at:start], "[secret]"]
        at = max(at, end)
    return "".join(out) + text[at:]
