"""Tell the language of a text: multinomial naive Bayes over hashed character trigrams."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Trigrams are counted in so many bins.
BINS = 1 << 15
PART_BYTES = 1 << 20
UNKNOWN = "und"


@cache
def _letters() -> np.ndarray:
    """For every code point, itself if it is a letter, else 0."""
    return np.array([c if chr(c).isalpha() else 0 for c in range(0x110000)], dtype=np.uint32)


def _parts(batch: pa.RecordBatch) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Ranges of rows with their trigrams' bins, and bounds of each row's.

    A trigram is a letter, of any case, between two characters; all but letters are alike.
    """
    texts = pc.utf8_lower(batch.column(1).cast(pa.large_string()).fill_null(""))
    ends, first = np.cumsum(pc.binary_length(texts).to_numpy()), 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, (ends[first - 1] if first else 0) + PART_BYTES)))
        part = texts[first:last].to_pylist()
        joined = "\n" + "\n".join(part) + "\n"
        points = _letters()[np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)]
        at = np.flatnonzero(points[1:-1])
        value = points[at] * np.uint32(0x9E3779B1) ^ points[at + 1] * np.uint32(0x85EBCA77) ^ points[at + 2] * np.uint32(0xC2B2AE3D)
        bins = (value * np.uint32(0x27D4EB2F) >> np.uint32(17)).astype(np.int32)
        starts = np.concatenate([[0], np.cumsum([len(t) + 1 for t in part])])
        yield first, last, bins, np.searchsorted(at, starts)
        first = last


def trigram_counts(documents: DataFrame) -> DataFrame:
    """(lang, bin, n) over all documents (lang, text) with a lang; bin -1 counts the documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            codes = batch.column(0).dictionary_encode()
            names, code = codes.dictionary.to_pylist(), codes.indices.to_numpy()
            for first, last, bins, bounds in _parts(batch):
                of = np.repeat(code[first:last], np.diff(bounds))
                for k in np.unique(code[first:last]):
                    total = totals.setdefault(names[k], np.zeros(BINS + 1, np.int64))
                    total[:BINS] += np.bincount(bins[of == k], minlength=BINS)
                    total[BINS] += int((code[first:last] == k).sum())
        for name, total in totals.items():
            at = np.flatnonzero(total)
            columns = [pa.array([name] * len(at), pa.string()), pa.array(np.where(at == BINS, -1, at)), pa.array(total[at])]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "bin", "n"])

    known = documents.where("lang IS NOT NULL").select("lang", "text")
    return known.mapInArrow(count, "lang string, bin long, n long").groupBy("lang", "bin").agg(F.sum("n").alias("n"))


def predict_languages(documents: DataFrame, labelled: DataFrame) -> DataFrame:
    """(doc_id, lang_pred, score) for every row of documents (doc_id, text).

    Learned from all of labelled (text, lang) that has a lang. `score` is the probability of
    the predicted language. A null text, or one without letters, is `und` with score 0, and so
    is every text if nothing is labelled. The driver holds one count for each language and bin.
    """
    rows = trigram_counts(labelled).toPandas()
    names = sorted(rows["lang"].unique())
    counts = np.zeros((len(names), BINS + 1))
    counts[np.searchsorted(names, rows["lang"]), rows["bin"]] = rows["n"]
    prior = np.log(counts[:, BINS:] + 1)
    smooth = counts[:, :BINS] + 0.5
    weights = np.log(smooth / smooth.sum(axis=1, keepdims=True)).astype(np.float32)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, bins, bounds in _parts(batch):
                some = np.diff(bounds) > 0 if names else np.zeros(last - first, bool)
                best, sure = np.full(last - first, len(names)), np.zeros(last - first)
                if some.any():
                    sums = np.stack([np.add.reduceat(w[bins], bounds[:-1][some], dtype=float) for w in weights]) + prior
                    best[some] = sums.argmax(axis=0)
                    sure[some] = 1 / np.exp(sums - sums.max(axis=0)).sum(axis=0)
                chosen = pa.array([*names, UNKNOWN]).take(pa.array(best))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[first:last], chosen, pa.array(sure)], ["doc_id", "lang_pred", "score"]
                )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double")
