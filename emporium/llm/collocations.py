"""Phrases whose words stand together more often than their parts would suggest.

Phrases are counted as in a suffix tree that is cut off at four words. The tree is never
whole in one place: suffixes are divided by prefix into parts of about equal size, a prefix
that starts too many of them by one word more, and each part of the tree is built by itself
from sorted suffixes. The count of a phrase is the sum of the leaves below it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from emporium.llm.stored import stored
from emporium.llm.wordhash import WordHasher, mix

#: The most words of a phrase, and so the depth of the tree.
DEPTH = 4
#: About how many suffixes each part of the tree holds; this bounds a task's memory.
PART_SUFFIXES = 1 << 20
#: Texts are read in blocks of about so many bytes; equal suffixes of a block travel as one.
BLOCK_BYTES = 8 << 20
#: How many suffixes of a block help to place the limits between parts.
BLOCK_SAMPLES = 200

_WORDS = pa.schema([("word_id", pa.int64()), ("lang", pa.string()), ("word", pa.string()), ("n", pa.int64())])
_SUFFIXES = pa.schema([("part", pa.int64()), ("words", pa.binary()), ("n", pa.binary())])
_PHRASES = pa.schema([("phrase_words", pa.list_(pa.int64())), ("f", pa.int64())])

_ZERO, _ONE = np.uint64(0), np.uint64(1)


def collocations(documents: DataFrame, least: int = 30, inside_percent: int = 80, top: int = 2000) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the best phrases of documents (lang, text) by language.

    Texts are lower-cased in A-Z and cut at punctuation marks and line breaks; words are what
    blanks and tabs separate. Phrases are the runs of two to four words inside a piece that
    occur `least` times, overlaps included: `a`. Of the ways to cut a phrase in two, the one
    with the lowest score counts, and the first of equals. `l` and `r` count its two parts,
    and the score is 2,000,000 * a / (l + r), rounded down. A phrase is left out if a longer
    one holds it and occurs at least `inside_percent` percent as often. `n` counts the
    language's words. Equal scores go by `a`, then by phrase in byte order.

    A null language counts as `und`, a null text as an empty one; other columns are ignored,
    and repeated rows count each time. Without such phrases the result is empty.
    """
    documents = documents.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    read = documents.mapInArrow(_read_words, from_arrow_schema(_WORDS)).groupBy("word_id", "lang", "word")
    read = stored(read.agg(F.sum("n").alias("n")), "words")
    words, samples = read.where("word IS NOT NULL"), read.where("word IS NULL")
    phrases = stored(_phrases(documents, _limits(words, samples), least), "phrases")
    frequent = words.where(F.col("n") >= least)
    best = _without_parts(_scored(phrases, frequent), phrases, inside_percent)
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = _with_text(best, frequent).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    columns = ("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
    return ranked.join(totals, "lang").select(*columns)


def _pieces(batch: pa.RecordBatch, hasher: WordHasher) -> Iterator[tuple[pa.Array, pa.Array, np.ndarray, np.ndarray]]:
    """Pieces of (text, lang) and their languages, hashes of their words, and the words' bounds, by block.

    A hash stands for a word of one language; it is never 0.
    """
    texts, langs = pc.ascii_lower(batch.column(0).cast(pa.large_string()).fill_null("")), batch.column(1)
    ends, first = np.cumsum(pc.binary_length(texts).to_numpy()), 0
    while first < len(ends):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + BLOCK_BYTES)))
        cut = pc.split_pattern_regex(texts[first:last], "[.,;:!?\n-\r]+")
        pieces, spoken = cut.flatten(), langs[first:last].take(pc.list_parent_indices(cut)).dictionary_encode()
        words, bounds = hasher.words(pieces)
        names = [hashlib.blake2b(x.encode(), digest_size=8).digest() for x in spoken.dictionary.to_pylist()]
        of_piece = np.frombuffer(b"".join(names), np.uint64)[spoken.indices.to_numpy()]
        yield pieces, spoken, np.maximum(mix(words ^ np.repeat(of_piece, np.diff(bounds))), _ONE), bounds
        first = last


def _read_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The different words of each block with their counts, and places of some suffixes, without a word."""
    hasher = WordHasher()
    for batch in batches:
        for pieces, spoken, words, bounds in _pieces(batch, hasher):
            found, at, n = np.unique(words, return_index=True, return_counts=True)
            texts = pc.split_pattern_regex(pieces, "[ \t]+").flatten()
            texts = texts.filter(pc.not_equal(texts, "")).take(pa.array(at)).cast(pa.string())
            piece = np.searchsorted(bounds, at, side="right") - 1
            langs = spoken.dictionary.take(spoken.indices.take(pa.array(piece))).cast(pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), langs, texts, pa.array(n)], schema=_WORDS)
            suffixes, counts = _suffixes(words, bounds)
            places = np.sort(_place(suffixes))[:: len(counts) // BLOCK_SAMPLES + 1]
            weight = np.full(len(places), len(counts) // BLOCK_SAMPLES + 1)
            empty = pa.nulls(len(places), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(places), empty, empty, pa.array(weight)], schema=_WORDS)


def _suffixes(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different runs of DEPTH words, or fewer before a piece's end, as columns, and their counts.

    Runs of one word are left out; 0 stands for a missing word.
    """
    last = np.repeat(bounds[1:], np.diff(bounds))
    at = np.arange(len(words))
    padded = np.concatenate([words, np.zeros(DEPTH, np.uint64)])
    columns = np.array([np.where(at + k < last, padded[at + k], _ZERO) for k in range(DEPTH)])
    columns = columns[:, columns[1] != _ZERO]
    whole = np.zeros(columns.shape[1], np.uint64)
    for column in columns:
        whole = mix(whole * np.uint64(0x9E3779B97F4A7C15) + column)
    _, at, n = np.unique(whole, return_index=True, return_counts=True)
    return columns[:, at], n


def _place(suffixes: np.ndarray, ahead: int = 3) -> np.ndarray:
    """Where suffixes stand among all, by their first words; those with equal prefixes stand together."""
    place = suffixes[0] >> np.uint64(41) << np.uint64(40)
    if ahead > 1:
        place = place | suffixes[1] >> np.uint64(44) << np.uint64(20)
    if ahead > 2:
        place = place | suffixes[2] >> np.uint64(44)
    return place.view(np.int64)


def _limits(words: DataFrame, samples: DataFrame) -> np.ndarray:
    """Places that cut all suffixes into parts of about PART_SUFFIXES; one number for each part."""
    parts = int((words.agg(F.sum("n")).first()[0] or 0) // PART_SUFFIXES + 1)
    if parts == 1:
        return np.zeros(0, np.int64)
    shares = [k / parts for k in range(1, parts)]
    found = samples.agg(F.percentile_approx("word_id", shares, 20 * parts)).first()[0]
    return np.unique(np.array(found or [], np.int64))


def _phrases(documents: DataFrame, limits: np.ndarray, least: int) -> DataFrame:
    """(phrase_words, f): the words of each phrase that occurs `least` times, and how often it does."""

    def divide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for _, _, words, bounds in _pieces(batch, hasher):
                suffixes, n = _suffixes(words, bounds)
                part = np.searchsorted(limits, _place(suffixes), side="right")
                order = np.lexsort((suffixes[0], part))
                suffixes, n, part = suffixes[:, order], n[order].astype(np.uint32), part[order]
                cuts = np.flatnonzero(np.diff(part, prepend=-1, append=len(limits) + 1)) if len(part) else [0]
                for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                    row = {"part": int(part[a]), "words": suffixes[:, a:b].tobytes(), "n": n[a:b].tobytes()}
                    yield pa.RecordBatch.from_pylist([row], _SUFFIXES)

    def count(rows: pa.Table) -> pa.Table:
        columns = [np.frombuffer(x, np.uint64).reshape(DEPTH, -1) for x in rows["words"].to_pylist()]
        suffixes = np.concatenate(columns, axis=1)
        n = np.frombuffer(b"".join(rows["n"].to_pylist()), np.uint32).astype(np.int64)
        order = np.lexsort(suffixes[::-1])
        suffixes, n = suffixes[:, order], n[order]
        differs = np.concatenate([[True], suffixes[0, 1:] != suffixes[0, :-1]])
        out = []
        for depth in range(2, DEPTH + 1):
            differs[1:] |= suffixes[depth - 1, 1:] != suffixes[depth - 1, :-1]
            starts = np.flatnonzero(differs)
            f, nodes = np.add.reduceat(n, starts), suffixes[:depth, starts]
            # Only phrases of two words can lie in several parts; their counts are added up later.
            from_place = _place(nodes, 2)
            ends = from_place | (1 << 20) - 1
            split = np.searchsorted(limits, from_place, side="right") != np.searchsorted(limits, ends, side="right")
            keep = (nodes[-1] != _ZERO) & ((f >= least) | (split if depth == 2 else False))
            found = np.ascontiguousarray(nodes[:, keep].T).view(np.int64).ravel()
            lists = pa.ListArray.from_arrays(np.arange(0, len(found) + 1, depth, dtype=np.int32), pa.array(found))
            out.append(pa.Table.from_arrays([lists, pa.array(f[keep])], schema=_PHRASES))
        return pa.concat_tables(out)

    suffixes = documents.mapInArrow(divide, from_arrow_schema(_SUFFIXES))
    found = suffixes.groupBy("part").applyInArrow(count, from_arrow_schema(_PHRASES))
    return found.groupBy("phrase_words").agg(F.sum("f").alias("f")).where(F.col("f") >= least)


def _scored(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """(phrase_words, a, l, r, score) by the worst way to cut each phrase in two."""
    parts = phrases.union(words.select(F.array("word_id"), "n"))
    of = lambda side: parts.select(F.col("phrase_words").alias(f"{side}_words"), F.col("f").alias(side))
    cuts = phrases.select("phrase_words", F.col("f").alias("a"), F.explode(F.expr("sequence(1, size(phrase_words) - 1)")).alias("k"))
    left, right = F.expr("slice(phrase_words, 1, k)"), F.expr("slice(phrase_words, k + 1, size(phrase_words))")
    cuts = cuts.withColumns({"l_words": left, "r_words": right}).join(of("l"), "l_words").join(of("r"), "r_words")
    score = F.expr("CAST(2000000 AS DECIMAL(7, 0)) * CAST(a AS DECIMAL(19, 0)) DIV CAST(l + r AS DECIMAL(20, 0))")
    worst = cuts.groupBy("phrase_words", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    return worst.select("phrase_words", "a", "cut.l", "cut.r", "cut.score")


def _without_parts(scored: DataFrame, phrases: DataFrame, percent: int) -> DataFrame:
    """The phrases that don't mostly occur as part of a longer one."""
    inside = F.expr(
        """flatten(transform(sequence(2, size(phrase_words) - 1), length ->
            transform(sequence(1, size(phrase_words) - length + 1), at -> slice(phrase_words, at, length))))"""
    )
    longer = phrases.where("size(phrase_words) > 2").select(F.explode(inside).alias("phrase_words"), "f")
    longer = longer.groupBy("phrase_words").agg(F.max("f").alias("longer"))
    kept = F.col("longer").isNull() | (100 * F.col("longer") < percent * F.col("a"))
    return scored.join(longer, "phrase_words", "left").where(kept).drop("longer")


def _with_text(scored: DataFrame, words: DataFrame) -> DataFrame:
    """The phrases with `lang` and `phrase` in place of `phrase_words`."""
    texts = scored.select("phrase_words", F.posexplode("phrase_words").alias("at", "word_id")).join(words, "word_id")
    texts = texts.groupBy("phrase_words").agg(
        F.first("lang").alias("lang"), F.array_sort(F.collect_list(F.struct("at", "word"))).alias("found")
    )
    texts = texts.select("phrase_words", "lang", F.array_join("found.word", " ").alias("phrase"))
    return scored.join(texts, "phrase_words").drop("phrase_words")
