"""Language identification by a small convolutional network over bytes.

Filters of several widths run over windows of 256 bytes; each keeps its
largest response, and a softmax turns those into languages. The network is
trained in numpy on a bounded sample of labelled texts and then reads every
window of every text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tryline.llm.arrays import Texts, map_texts

WINDOW, WIDTHS, FILTERS, DEPTH = 256, (2, 3, 4), 16, 8


class ByteNetwork:
    """Byte embedding, filters of each width with max pooling, and a softmax over ``languages``."""

    def __init__(self, languages: list[str], seed: int = 0):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.params = {"embed": rng.normal(0, 0.5, (256, DEPTH)), "bias": np.zeros(len(WIDTHS) * FILTERS),
                       "out": rng.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(languages))), "out_bias": np.zeros(len(languages))}
        for w in WIDTHS:
            self.params[f"filter{w}"] = rng.normal(0, (w * DEPTH) ** -0.5, (w, DEPTH, FILTERS))
        self.params = {k: v.astype(np.float32) for k, v in self.params.items()}

    def responses(self, windows: np.ndarray, where: bool = False):
        """Largest response of each filter in each row of bytes, and its position if asked for."""
        best, at = [], []
        for w in WIDTHS:
            tables = self.params["embed"] @ self.params[f"filter{w}"]
            total = tables[0][windows[:, :WINDOW - w + 1]]
            for j in range(1, w):
                total += tables[j][windows[:, j:WINDOW - w + 1 + j]]
            best.append(total.max(axis=1))
            if where:
                at.append(total.argmax(axis=1))
        return np.concatenate(best, axis=1) + self.params["bias"], at

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        logits = np.maximum(pooled, 0) @ self.params["out"] + self.params["out_bias"]
        p = np.exp(logits - logits.max(axis=1, keepdims=True))
        return p / p.sum(axis=1, keepdims=True)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        pooled, at = self.responses(windows, where=True)
        error = self.probabilities(pooled)
        error[np.arange(len(labels)), labels] -= 1
        error /= len(labels)
        hidden = (error @ self.params["out"].T) * (pooled > 0)
        out = {"out": np.maximum(pooled, 0).T @ error, "out_bias": error.sum(0), "bias": hidden.sum(0),
               "embed": np.zeros_like(self.params["embed"])}
        for k, w in enumerate(WIDTHS):
            own, filters = hidden[:, k * FILTERS:(k + 1) * FILTERS], self.params[f"filter{w}"]
            out[f"filter{w}"] = np.zeros_like(filters)
            for j in range(w):
                read = np.take_along_axis(windows, at[k] + j, axis=1)
                out[f"filter{w}"][j] = np.einsum("bfd,bf->df", self.params["embed"][read], own)
                np.add.at(out["embed"], read, own[:, :, None] * filters[j].T)
        return out

    def fit(self, texts: list[bytes], labels: np.ndarray, steps: int = 800, batch: int = 64, seed: int = 0) -> None:
        """Adam over random pieces of 16 bytes to a window, cut from random texts."""
        rng = np.random.default_rng(seed)
        first, second = ({k: np.zeros_like(v) for k, v in self.params.items()} for _ in range(2))
        for step in range(1, steps + 1):
            chosen = rng.integers(len(texts), size=batch)
            windows = np.zeros((batch, WINDOW), np.uint8)
            for row, i in enumerate(chosen):
                size = int(rng.integers(16, WINDOW + 1))
                start = int(rng.integers(max(1, len(texts[i]) - size + 1)))
                piece = np.frombuffer(texts[i], np.uint8)[start:start + size]
                windows[row, :len(piece)] = piece
            for k, g in self.gradients(windows, labels[chosen]).items():
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.001 * (g * g - second[k])
                rate = 0.01 * (1 - step / (steps + 1))
                self.params[k] -= rate * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)

    def predict(self, texts: Texts) -> np.ndarray:
        """Mean probabilities over all windows of each text; every window counts by its bytes."""
        lengths = np.diff(texts.bounds)
        counts = -(-lengths // WINDOW)
        row = np.repeat(np.arange(len(texts)), counts)
        nth = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        starts, ends = texts.bounds[row] + nth * WINDOW, texts.bounds[row + 1]
        total = np.zeros((len(texts), len(self.languages)))
        for i in range(0, len(row), 256):
            a, b = starts[i:i + 256, None], ends[i:i + 256, None]
            places = a + np.arange(WINDOW)
            windows = np.where(places < b, texts.data[np.minimum(places, len(texts.data) - 1)], 0)
            p = self.probabilities(self.responses(windows)[0])
            np.add.at(total, row[i:i + 256], p * np.minimum(b - a, WINDOW))
        return total / np.maximum(lengths, 1)[:, None]


def train(labelled: DataFrame, per_language: int = 500, piece: int = 2000, steps: int = 800) -> ByteNetwork | None:
    """A network trained on (text, lang) rows; None if there are none.

    It sees about ``per_language`` different texts of each language (all if
    there are fewer), chosen by hash, and of each a piece of ``piece``
    characters from anywhere in the text. Copies of a text count once. Rows
    with a NULL text or language are not used.
    """
    usable = labelled.where(F.col("text").rlike(r"\p{L}") & F.col("lang").isNotNull()).select("text", "lang", F.xxhash64("text").alias("hash"))
    counts = {r["lang"]: r["count"] for r in usable.select("lang", "hash").distinct().groupBy("lang").count().collect()}
    if not counts:
        return None
    chance = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, per_language / n))])
    mark = F.shiftrightunsigned("hash", 11) / F.lit(float(1 << 53))
    start = F.pmod(F.xxhash64(F.lit(1), "text"), F.greatest(F.length("text") - piece, F.lit(1))).cast("int") + 1
    chosen = usable.where(mark < chance[F.col("lang")]).select("lang", "hash", F.substr("text", start, F.lit(piece)).alias("piece"))
    rows = chosen.dropDuplicates(["lang", "hash"]).collect()
    rows = sorted((r["lang"], r["piece"].encode()) for r in rows)
    languages = sorted({lang for lang, _ in rows})
    model = ByteNetwork(languages)
    model.fit([t for _, t in rows], np.array([languages.index(lang) for lang, _ in rows]), steps)
    return model


def identify(docs: DataFrame, model: ByteNetwork | None) -> DataFrame:
    """``docs`` with lang_pred and score, the mean probability of that language over the whole text.

    A text that is NULL or has no letter is ``und`` with score 0, as is every
    text without a model. Columns of ``docs`` named like a result are replaced.
    """
    def scan(texts: Texts) -> list[pa.Array]:
        whole = texts.rows.column("text").to_pylist()
        lettered = np.array([bool(t and model and any(map(str.isalpha, t))) for t in whole], bool)
        if not lettered.any():
            return [pa.array(["und"] * len(texts)), pa.array(np.zeros(len(texts)))]
        p = model.predict(texts)
        best = p.argmax(axis=1)
        names = [model.languages[b] if ok else "und" for b, ok in zip(best, lettered)]
        return [pa.array(names), pa.array(np.where(lettered, np.clip(p.max(axis=1), 0, 1), 0.0))]

    return map_texts(docs, scan, [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
