"""Score texts for quality with a regularised quadratic discriminant.

Every text becomes a few statistics, transformed to spread about evenly. Each class gets
the mean and covariance of its labelled texts, shrunk towards the covariance of all, and
a text's score is the difference of its two Gaussian log-densities as a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.stored import stored
from emporium.llm.wordhash import WordHasher, distinct, shingles

#: What the entries of `features` are.
FEATURES = (
    "words", "word length", "capitals", "digits", "sentence marks", "other marks", "words repeated",
    "runs repeated", "words per line",
)
PART_BYTES = 2 << 20


def _bytes(chars: str) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(chars.encode())] = True
    return table


_CAPITALS = _bytes("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_LETTERS = _CAPITALS | _bytes("abcdefghijklmnopqrstuvwxyz")
_DIGITS, _SENTENCE, _LINES = _bytes("0123456789"), _bytes(".,;:?'\"()-"), _bytes("\n")
_MARKS = _bytes("".join(map(chr, range(33, 127)))) & ~_LETTERS & ~_DIGITS & ~_SENTENCE


def with_features(documents: DataFrame) -> DataFrame:
    """(doc_id, features) for every row of documents (doc_id, text); a null text counts as empty."""
    kind = documents.schema["doc_id"].dataType
    columns = documents.select("doc_id", "text")

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            texts = batch.column(1).cast(pa.large_string()).fill_null("")
            ends = np.cumsum(pc.binary_length(texts).to_numpy())
            first = 0
            while first < len(texts):
                most = (ends[first - 1] if first else 0) + PART_BYTES
                last = max(first + 1, int(np.searchsorted(ends, most)))
                found = _features(texts[first:last], hasher)
                lists = pa.FixedSizeListArray.from_arrays(found.ravel(), len(FEATURES)).cast(pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([batch.column(0)[first:last], lists], ["doc_id", "features"])
                first = last

    return columns.mapInArrow(compute, f"doc_id {kind.simpleString()}, features array<double>")


def _features(texts: pa.Array, hasher: WordHasher) -> np.ndarray:
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]

    def count(table: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(table[raw]), offsets)).astype(float)

    words, bounds = hasher.words(texts)
    runs, run_bounds = shingles(words, bounds, 3)
    different = lambda values, cuts: np.array(
        [len(distinct(values[a:b])) for a, b in zip(cuts[:-1], cuts[1:], strict=True)], dtype=float
    )
    n_words, n_runs, size = np.diff(bounds), np.diff(run_bounds), np.diff(offsets)
    share = lambda part, whole: np.log((part + 0.5) / (np.maximum(whole - part, 0) + 5))
    capitals, letters = count(_CAPITALS), count(_LETTERS)
    return np.column_stack(
        [
            np.log1p(n_words),
            np.log((size + 1) / (n_words + 1)),
            share(capitals, letters),
            share(count(_DIGITS), size),
            share(count(_SENTENCE), size),
            share(count(_MARKS), size),
            share(n_words - different(words, bounds), n_words),
            share(n_runs - different(runs, run_bounds), n_runs),
            np.log((n_words + 1) / (count(_LINES) + 1)),
        ]
    )


@dataclass(frozen=True)
class QualityModel:
    """Per class 0 and 1: mean, inverse Cholesky factor of the covariance, and log weight."""

    means: np.ndarray
    factors: np.ndarray
    weights: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row."""
        density = [
            w - 0.5 * np.square((features - m) @ f.T).sum(axis=1)
            for m, f, w in zip(self.means, self.factors, self.weights, strict=True)
        ]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))


def fit(labelled: DataFrame, shrinkage: float = 0.1) -> QualityModel | None:
    """The model of all rows (features, quality) with quality 0 or 1; None if a class is missing.

    Counts, sums and products are summed by Spark over every labelled row.
    """
    n = len(FEATURES)
    pairs = [(i, j) for i in range(n) for j in range(i, n)]
    f = lambda i: F.get("features", F.lit(i))
    sums = [F.count("*"), *(F.sum(f(i)) for i in range(n)), *(F.sum(f(i) * f(j)) for i, j in pairs)]
    rows = labelled.where("quality IN (0, 1)").groupBy("quality").agg(*sums).collect()
    if len(rows) < 2:
        return None
    rows = np.array(sorted(rows), dtype=float)[:, 1:]

    def moments(row: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        mean, products = row[1 : n + 1] / row[0], np.zeros((n, n))
        for (i, j), value in zip(pairs, row[n + 1 :], strict=True):
            products[i, j] = products[j, i] = value / row[0]
        return row[0], mean, products - np.outer(mean, mean)

    _, _, overall = moments(rows.sum(axis=0))
    spread = np.diag(np.diag(overall) + 1e-6)
    means, factors, weights = [], [], []
    for count, mean, covariance in map(moments, rows):
        part = min(1.0, shrinkage + n / count)
        lower = np.linalg.cholesky((1 - part) * covariance + part * spread)
        means.append(mean)
        factors.append(np.linalg.inv(lower))
        weights.append(np.log(count) - np.log(np.diag(lower)).sum())
    return QualityModel(np.array(means), np.array(factors), np.array(weights))


def quality_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, score) for every row of documents (doc_id, text), learned from labels (doc_id, quality).

    The score, 0 to 1, is the probability that the text would be labelled 1. Empty and null
    texts are scored like others. Without labels of both classes every score is 0.5. A label
    that comes several times counts each time; null labels don't count.
    """
    features = stored(with_features(documents), "text-features")
    known = labels.select("doc_id", "quality").where("quality IN (0, 1)")
    model = fit(features.join(known, "doc_id"))
    if model is None:
        return features.select("doc_id", F.lit(0.5).alias("score"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(1).flatten().to_numpy().reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.scores(rows))], ["doc_id", "score"])

    return features.mapInArrow(score, f"doc_id {features.schema['doc_id'].dataType.simpleString()}, score double")
