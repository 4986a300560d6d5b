"""A text quality classifier: a linear model on naive Bayes features.

The features of a text are indicators of its byte n-grams and of its patterns of
repeated words.  Each indicator is scaled by the logarithm of how much more often
the good class has it than the bad one, and a linear model with hinge loss is
fitted to them by dual coordinate descent.  A logistic curve, fitted on rows that
the linear model has not seen, turns its margin into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.llm.words import SPACE, Words, steps

BUCKETS = 1 << 16
BYTE_GRAMS = 3
#: Words over which repetition is described: which of them equal the one before.
REPEAT_WORDS = 6
#: One row in this many of the sample fits the logistic curve.
CURVE_SHARE = 5


def features(texts: pa.Array) -> Iterator[np.ndarray]:
    """The buckets of each text's n-grams, in ascending order."""
    words = Words(texts, SPACE)
    data, starts, ends = words.spaced()
    data = data.astype(np.uint64) + np.uint64(1)
    grams = []
    h = np.zeros(len(data), np.uint64)
    for n in range(BYTE_GRAMS):
        h = h[:len(data) - n] * np.uint64(0x9E3779B97F4A7C15) + data[n:]
        grams.append(((h * np.uint64(0xC2B2AE3D27D4EB4F)) >> np.uint64(48)).astype(np.uint16))
    hashes = words.hashes
    same = np.append(False, hashes[1:] == hashes[:-1])[:len(hashes)].astype(np.int64)
    pattern = sum(same[i:max(i, len(same) - REPEAT_WORDS + 1 + i)] << i for i in range(REPEAT_WORDS))
    bounds = np.append(starts, len(data))[words.first]
    seen = np.zeros(BUCKETS + (1 << REPEAT_WORDS), bool)
    for a, b, i, j in zip(bounds, bounds[1:], words.first, words.first[1:]):
        for n, gram in enumerate(grams):
            seen[gram[a:max(a, b - n)]] = True
        seen[BUCKETS + pattern[i:max(i, j - REPEAT_WORDS + 1)]] = True
        found = np.flatnonzero(seen)
        seen[found] = False
        yield found


@dataclass
class QualityModel:
    """Weights by feature, with the naive Bayes scale in them, and the logistic curve."""

    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def margin(self, found: np.ndarray) -> float:
        return float(self.weights[found].sum() / np.sqrt(max(1, len(found))) + self.bias)

    def score(self, found: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(found) + self.shift, -50, 50))))


def _hinge_fit(rows: list[np.ndarray], good: np.ndarray, cost: float, rounds: int,
               seed: int) -> tuple[np.ndarray, float]:
    counts = np.ones((2, BUCKETS + (1 << REPEAT_WORDS)))
    for found, label in zip(rows, good):
        counts[int(label), found] += 1
    ratio = np.log(counts[1] / (good.sum() + 1)) - np.log(counts[0] / ((~good).sum() + 1))
    values = [ratio[found] / np.sqrt(max(1, len(found))) for found in rows]
    norms = np.array([v @ v + 1 for v in values])
    sign = np.where(good, 1.0, -1.0)
    weights, bias, dual = np.zeros(len(ratio)), 0.0, np.zeros(len(rows))
    shuffle = np.random.default_rng(seed)
    for _ in range(rounds):
        for i in shuffle.permutation(len(rows)):
            found, value = rows[i], values[i]
            slack = 1 - sign[i] * (weights[found] @ value + bias)
            new = min(max(dual[i] + slack / norms[i], 0.0), cost)
            change = (new - dual[i]) * sign[i]
            if change:
                weights[found] += change * value
                bias += change
                dual[i] = new
    return weights * ratio, bias


def _curve(margin: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve by Newton steps, with softened targets."""
    n1, n0 = good.sum(), (~good).sum()
    target = np.where(good, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
    x = np.stack([margin, np.ones(len(margin))], axis=1)
    at = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        slope = x.T @ (p - target) + 1e-3 * at
        at = at - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), slope)
    return max(float(at[0]), 1e-3), float(at[1])


def fit_quality(labelled: DataFrame, most: int = 6000, cost: float = 1.0, rounds: int = 10,
                seed: int = 7) -> QualityModel:
    """Fit on (text, quality) rows, quality being 1 for good and 0 for bad texts.

    At most ``most`` rows should be given: their features, not their texts, are
    gathered on the driver.  Rows with another or no label are left out.  Without
    rows of both classes every text scores the share of good rows, or 0.5.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            found = pa.array([x.astype(np.int32) for x in features(batch["text"])], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch["quality"], found], ["quality", "found"])

    table = (labelled.filter("quality in (0, 1)")
             .select(F.col("text").cast("string"), F.col("quality").cast("int"))
             .mapInArrow(run, "quality int, found array<int>").toArrow())
    good = table["quality"].to_numpy() == 1
    rows = [x.values.to_numpy() for x in table["found"]]
    # The rows come in no fixed order; their content gives one.
    order = np.lexsort([[int(x.sum()) for x in rows], [len(x) for x in rows], good]) if rows else []
    rows, good = [rows[i] for i in order], good[order] if len(rows) else good
    if not len(rows) or good.all() or not good.any():
        share = np.clip(good.mean() if len(rows) else 0.5, 1e-6, 1 - 1e-6)
        return QualityModel(np.zeros(BUCKETS + (1 << REPEAT_WORDS)), 0.0, 1.0,
                            float(np.log(share / (1 - share))))
    apart = np.arange(len(rows)) % CURVE_SHARE == 0
    if len(set(good[apart])) < 2 or len(set(good[~apart])) < 2:
        apart[:] = True
    fitted = np.flatnonzero(~apart) if not apart.all() else np.arange(len(rows))
    weights, bias = _hinge_fit([rows[i] for i in fitted], good[fitted], cost, rounds, seed)
    model = QualityModel(weights, bias, 1.0, 0.0)
    model.slope, model.shift = _curve(np.array([model.margin(rows[i]) for i in np.flatnonzero(apart)]),
                                      good[apart])
    return model


def score_quality(docs: DataFrame, model: QualityModel, into: str = "quality_score") -> DataFrame:
    """The documents with the probability that each text is good, in column ``into``.

    The column is added or replaced.  Null and empty texts have no features and
    get the score that the model gives to nothing.
    """
    docs = docs.drop(into).withColumn("text", F.col("text").cast("string"))
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            scores = [sent.value.score(found) for found in features(batch["text"])]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())],
                                             [*batch.schema.names, into])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(into, T.DoubleType())]))


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int = 6000) -> DataFrame:
    """(text, quality) of at most ``most`` labelled documents, chosen by a hash of their id.

    Only documents whose crc32 of the id as text is no multiple of five take part;
    the others are held out to measure the model.
    """
    chosen = (labels.filter("quality in (0, 1) and doc_id is not null")
              .filter(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 != 0)
              .select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(most))
    return docs.select("doc_id", "text").join(chosen, "doc_id").select("text", "quality")
