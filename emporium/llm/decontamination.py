"""Find documents that quote items of a benchmark.

A prefix-filtered set join. An item is cut into windows of consecutive words, and a text
holds a window only if it holds all of its words, so it is enough to look for the word
that is rarest in the corpus. Where that word stands in a document, the window's start
follows from its offset; the start must leave room for the window, and then the words
are compared one by one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.native_words import alphanumeric_words, ascii_lower
from emporium.llm.stored import stored

#: Windows, or words, that are sent to every executor at once; more are searched in turns.
MOST_AT_ONCE = 100_000


def benchmark_quotes(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """(doc_id, n_words, quotes) per doc_id of documents (doc_id, text).

    `quotes` is an array of (start, length, item_id): where a window of `window` consecutive
    words of a benchmark item (item_id, text) stands in the document, counted in words from
    0. An item of fewer words is one window; one without words has none. Upper and lower
    case of A-Z are the same; a null text has no words. Rows that repeat a doc_id count as
    one document with the places of all, and as long as the longest. Other columns are ignored.
    """
    texts = documents.select("doc_id", alphanumeric_words("text").alias("words"))
    windows = _windows(benchmark, window)
    words = windows.select(F.explode("words").alias("word")).distinct()
    counts = reduce(DataFrame.union, (_occurrences(texts, part) for part in _parts(words, "word")))
    windows = stored(_with_rarest_word(windows, counts), "benchmark-windows")
    found = reduce(DataFrame.union, (_places(texts, part) for part in _parts(windows, "rarest")))
    return found.groupBy("doc_id").agg(F.max("n_words").alias("n_words"), F.collect_set("quote").alias("quotes"))


def _windows(benchmark: DataFrame, window: int) -> DataFrame:
    """(item_id, words) of every window, in lower case."""
    items = benchmark.select("item_id", alphanumeric_words(ascii_lower("text")).alias("all")).where("size(all) > 0")
    starts = F.expr(f"explode(sequence(1, greatest(1, size(all) - {window - 1})))")
    return items.select("item_id", "all", starts.alias("start")).select(
        "item_id", F.expr(f"slice(all, start, {window})").alias("words")
    )


def _parts(table: DataFrame, key: str) -> list[DataFrame]:
    """The table in parts small enough to broadcast."""
    n = table.count() // MOST_AT_ONCE + 1
    return [F.broadcast(table.where(F.pmod(F.xxhash64(key), F.lit(n)) == k)) for k in range(n)]


def _occurrences(texts: DataFrame, words: DataFrame) -> DataFrame:
    """(word, n) for those of the words that the texts have."""
    every = texts.select(F.explode("words").alias("word")).select(F.lower("word").alias("key"))
    return every.join(words.withColumn("key", F.lower("word")), "key").groupBy("word").agg(F.count("*").alias("n"))


def _with_rarest_word(windows: DataFrame, counts: DataFrame) -> DataFrame:
    """Adds to each window its rarest word, in lower case, and that word's offset.

    Windows with a word that no document has are left out, as nothing quotes them.
    """
    each = windows.distinct().select("item_id", "words", F.posexplode("words").alias("offset", "word"))
    rarest = each.join(counts, "word").groupBy("item_id", "words").agg(
        F.min(F.struct("n", "word", "offset")).alias("first"), F.count("*").alias("known")
    )
    return rarest.where("known = size(words)").select(
        "item_id",
        F.array_join("words", " ").alias("window"),
        F.size("words").alias("length"),
        F.lower("first.word").alias("rarest"),
        "first.offset",
    )


def _places(texts: DataFrame, windows: DataFrame) -> DataFrame:
    """(doc_id, n_words, quote) for every place of a window, and one row without quote per text.

    The comparison is part of the join, where Spark compiles it into the loop over a text's
    words: rows that also carry the text's word array are then made for none but the matches.
    """
    words = texts.select("doc_id", "words", F.posexplode_outer("words").alias("at", "word"))
    here = ascii_lower(F.array_join(F.expr("slice(words, greatest(0, at - offset) + 1, length)"), " "))
    fits = (
        (F.lower("word") == F.col("rarest"))
        & F.expr("at >= offset AND at - offset + length <= size(words)")
        & (here == F.col("window"))
    )
    quote = F.struct(F.expr("at - offset").alias("start"), "length", "item_id")
    return (
        words.join(windows, fits, "left")
        .where("window IS NOT NULL OR at = 0 OR at IS NULL")
        .select("doc_id", F.size("words").alias("n_words"), F.when(F.col("window").isNotNull(), quote).alias("quote"))
    )
