"""Language identification by a recurrent network that labels every byte.

A gated recurrent network reads each word's bytes from both ends and gives every
byte a probability for each language; a document's probabilities are the mean
over all its bytes.  The state starts anew at white space, so a word has the same
labels wherever it stands and is read once per batch, however often it occurs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.llm.words import LOWER_ASCII, SPACE, Words, steps

#: Bytes read in one go; a longer word is read in pieces.
PIECE = 24
UNKNOWN = "und"


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _gru(p: dict, side: str, x: np.ndarray) -> tuple[np.ndarray, list]:
    """States after each byte of ``x`` (words, bytes), and what the way back needs."""
    size = p[f"u{side}"].shape[0]
    h, states, kept = np.zeros((len(x), size), np.float32), [], []
    for t in range(x.shape[1]):
        given = p[f"x{side}"][x[:, t]]
        own = h @ p[f"u{side}"]
        z, r = np.split(_sigmoid(given[:, :2 * size] + own[:, :2 * size]), 2, axis=1)
        new = np.tanh(given[:, 2 * size:] + r * own[:, 2 * size:])
        kept.append((h, z, r, new, own[:, 2 * size:]))
        h = new + z * (h - new)
        states.append(h)
    return np.stack(states, axis=1), kept


def _gru_back(p: dict, side: str, x: np.ndarray, kept: list, slope: np.ndarray, out: dict) -> None:
    """Add the gradients of one direction, from the gradients of all its states."""
    weights, carried = p[f"u{side}"], np.zeros_like(slope[:, 0])
    for t in reversed(range(x.shape[1])):
        h, z, r, new, own = kept[t]
        d = carried + slope[:, t]
        d_new = d * (1 - z) * (1 - new * new)
        d_gates = np.concatenate([d * (h - new) * z * (1 - z), d_new * own * r * (1 - r)], axis=1)
        d_own = np.concatenate([d_gates, d_new * r], axis=1)
        np.add.at(out[f"x{side}"], x[:, t], np.concatenate([d_gates, d_new], axis=1))
        out[f"u{side}"] += h.T @ d_own
        carried = d * z + d_own @ weights.T


def _reversed(length: np.ndarray, width: int) -> np.ndarray:
    """Column order that turns each row's first ``length`` entries round."""
    at = np.arange(width)
    return np.where(at < length[:, None], length[:, None] - 1 - at, at)


@dataclass
class LanguageModel:
    """The network's weights; ``x`` and ``u`` are a direction's byte and state weights."""

    languages: list[str]
    p: dict = field(default_factory=dict)

    def labels(self, x: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Probabilities (words, bytes, languages); ``x`` holds bytes, padded with zero."""
        turn = _reversed(length, x.shape[1])
        back_x = np.take_along_axis(x, turn, 1)
        ahead, kept = _gru(self.p, "f", x)
        behind, kept_back = _gru(self.p, "b", back_x)
        states = np.concatenate([ahead, np.take_along_axis(behind, turn[:, :, None], 1)], axis=2)
        raw = states @ self.p["out"] + self.p["bias"]
        raw = np.exp(raw - raw.max(axis=2, keepdims=True))
        return raw / raw.sum(axis=2, keepdims=True), (turn, back_x, kept, kept_back, states)

    def word_sums(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """For each word, the sum of its bytes' probabilities."""
        pieces = -(-(ends - starts) // PIECE)
        word = np.repeat(np.arange(len(starts)), pieces)
        a = starts[word] + PIECE * (np.arange(len(word)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
        length = np.minimum(ends[word] - a, PIECE)
        sums = np.zeros((len(starts), len(self.languages)))
        order = np.argsort(length, kind="stable")
        for i in range(0, len(order), 4096):
            part = order[i:i + 4096]
            x = padded(data, a[part], length[part])
            given, _ = self.labels(x, length[part])
            given[np.arange(x.shape[1]) >= length[part][:, None]] = 0
            np.add.at(sums, word[part], given.sum(axis=1))
        return sums

    def documents(self, texts: pa.Array) -> np.ndarray:
        """Mean probabilities over each text's bytes outside white space; zero if it has none."""
        words = Words(texts, SPACE, LOWER_ASCII)
        _, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        if not len(first) or not self.languages:
            return np.zeros((len(texts), len(self.languages)))
        sums = self.word_sums(words.bytes, words.starts[first], words.ends[first])
        owner = words.text_of(np.arange(len(which)))
        length = np.bincount(owner, words.ends - words.starts, len(texts))
        total = np.stack([np.bincount(owner, column[which], len(texts)) for column in sums.T], axis=1)
        return total / np.maximum(length, 1)[:, None]


def padded(data: np.ndarray, starts: np.ndarray, length: np.ndarray) -> np.ndarray:
    at = np.arange(max(1, length.max()))
    return np.where(at < length[:, None], data[np.minimum(starts[:, None] + at, len(data) - 1)], 0)


def _gradients(model: LanguageModel, x: np.ndarray, length: np.ndarray, language: np.ndarray) -> dict:
    """Gradients of the mean cross-entropy over all bytes, through time in both directions."""
    given, (turn, back_x, kept, kept_back, states) = model.labels(x, length)
    slope = given
    slope[np.arange(len(x)), :, language] -= 1
    slope[np.arange(x.shape[1]) >= length[:, None]] = 0
    slope = (slope / length.sum()).astype(np.float32)
    out = {k: np.zeros_like(v) for k, v in model.p.items()}
    out["out"] = np.einsum("wth,wtl->hl", states, slope)
    out["bias"] = slope.sum(axis=(0, 1))
    below = slope @ model.p["out"].T
    size = below.shape[2] // 2
    _gru_back(model.p, "f", x, kept, below[:, :, :size], out)
    _gru_back(model.p, "b", back_x, kept_back,
              np.take_along_axis(below[:, :, size:], turn[:, :, None], 1), out)
    return out


def train(words: list[bytes], languages: list[str], size: int = 16, rounds: int = 250,
          batch: int = 384, rate: float = 0.01, seed: int = 5) -> LanguageModel:
    """Fit the network to labelled words by Adam; every language is drawn equally often."""
    model = LanguageModel(sorted(set(languages)))
    if not model.languages:
        return model
    random = np.random.default_rng(seed)
    k = len(model.languages)
    shape = {"xf": (256, 3 * size), "uf": (size, 3 * size), "xb": (256, 3 * size),
             "ub": (size, 3 * size), "out": (2 * size, k), "bias": (k,)}
    model.p = {n: (random.standard_normal(s) * (s[0] ** -0.5 if n[0] in "uo" else 0.1)).astype(np.float32)
               for n, s in shape.items()}
    data = np.frombuffer(b"".join(words), np.uint8)
    length = np.array([len(w) for w in words])
    starts = np.cumsum(length) - length
    length = np.minimum(length, PIECE)
    which = np.searchsorted(model.languages, languages)
    of = [np.flatnonzero(which == i) for i in range(k)]
    mean, square = ({n: np.zeros_like(v) for n, v in model.p.items()} for _ in range(2))
    for step in range(1, rounds + 1):
        part = np.concatenate([random.choice(rows, -(-batch // k)) for rows in of])
        slope = _gradients(model, padded(data, starts[part], length[part]), length[part], which[part])
        for n, g in slope.items():
            mean[n] += 0.1 * (g - mean[n])
            square[n] += 0.01 * (g * g - square[n])
            move = (mean[n] / (1 - 0.9**step)) / (np.sqrt(square[n] / (1 - 0.99**step)) + 1e-8)
            model.p[n] -= (rate * (1 - 0.9 * step / rounds) * move).astype(np.float32)
    return model


def fit_language(docs: DataFrame, most: int = 750, words: int = 40) -> LanguageModel:
    """Fit on ``words`` words of each of at most ``most`` texts of every language in ``lang``.

    A language is learned however small its share of the documents is.  Both choices go by hashes of the text, so every part of a text can be drawn,
    and copies count once.
    Rows without a text or a lang are left out; without any, no language is learned.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            found = Words(batch["text"], SPACE, LOWER_ASCII)
            owner = found.text_of(np.arange(len(found.starts)))
            order = np.lexsort([found.hashes, owner])
            order = order[np.arange(len(order)) - found.first[owner[order]] < words]
            data = found.bytes.tobytes()
            yield pa.RecordBatch.from_arrays(
                [batch["lang"].take(pa.array(owner[order])),
                 pa.array([data[found.starts[i]:found.ends[i]][:PIECE] for i in order], pa.binary())],
                ["lang", "word"])

    known = (docs.select(F.col("text").cast("string"), F.col("lang").cast("string")).dropna()
             .withColumn("order", F.xxhash64("text")))
    # Hashes are spread evenly, so those below this edge are about 4 * most texts of a language.
    share = F.least(F.lit(1.0), 4.0 * most / F.greatest(F.col("texts"), F.lit(1)))
    edges = (known.groupBy("lang").agg(F.approx_count_distinct("order").alias("texts"))
             .select("lang", (share * 2.0**64 - 2.0**63).alias("edge")))
    first = Window.partitionBy("lang").orderBy("order")
    table = (known.join(F.broadcast(edges), "lang").filter(F.col("order").cast("double") <= F.col("edge"))
             .dropDuplicates(["order", "lang"])
             .withColumn("place", F.row_number().over(first)).filter(F.col("place") <= most)
             .select("text", "lang")
             .mapInArrow(run, "lang string, word binary").toArrow()
             .sort_by([("lang", "ascending"), ("word", "ascending")]))
    return train(table["word"].to_pylist(), table["lang"].to_pylist())


def identify_language(docs: DataFrame, model: LanguageModel, into: str = "language") -> DataFrame:
    """The documents with the struct column ``into`` (lang, score), added or replaced.

    A null text or one without a letter of any script is ``und`` with score 0, and
    so is every text if the model has learned no language.  Equal probabilities go
    to the first language by name.
    """
    docs = docs.drop(into).withColumn("text", F.col("text").cast("string"))
    kind = T.StructType([T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType())])
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            given = sent.value.documents(batch["text"])
            names = np.array([*sent.value.languages, UNKNOWN], object)
            best = given.argmax(axis=1) if given.shape[1] else np.full(len(given), -1)
            score = given.max(axis=1, initial=0)
            found = pa.StructArray.from_arrays(
                [pa.array(names[best], pa.string()), pa.array(np.clip(score, 0, 1))], ["lang", "score"])
            yield pa.RecordBatch.from_arrays([*batch.columns, found], [*batch.schema.names, into])

    named = docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(into, kind)]))
    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    return named.withColumn(into, F.when(F.col("text").rlike(r"\p{L}"), F.col(into)).otherwise(unknown))
