"""Which URLs to crawl: a hand-kept list decides, and rules mined from it judge the rest.

The list names sites and parts of sites. URLs that it covers are labelled examples: frequent
combinations of their words that nearly always go with one verdict become rules, which then
also judge sites that nobody has listed. Each rule is filed under its rarest word, so a URL
meets only the rules of its own words.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.llm.native_words import ascii_lower
from emporium.llm.stored import stored

ALLOW, BLOCK = "allow", "block"


def with_verdicts(
    pages: DataFrame, listed: Sequence[tuple[str, str, str]], support: float = 0.002, confidence: float = 0.9
) -> DataFrame:
    """The pages (url) with `host`, `path`, `rule` and `verdict`, "allow" or "block".

    `listed` has (host, path, verdict). An entry fits its host and all subdomains where the
    URL's path begins with the entry's; of several, the longest decides. Its host and path are
    the `rule`. Other URLs get the verdict of the most certain mined rule that fits; without
    any they are allowed, and their `rule` is null.

    The host follows the first `://`, in lower case; a URL without it, or a null one, has an
    empty host and path. Repeated URLs count once in mining. Columns of the pages with the
    names of added ones are replaced; all others stay.
    """
    host, path = _address("url")
    pages = pages.withColumns({"host": host, "path": path})
    longest_first = sorted(listed, key=lambda entry: -len(entry[0] + entry[1]))
    fits = lambda name, start: ((F.col("host") == name) | F.col("host").endswith(f".{name}")) & F.col("path").startswith(start)
    first = lambda value: F.coalesce(*[F.when(fits(name, start), F.lit(value(name, start, said))) for name, start, said in longest_first], F.lit(None).cast("string"))
    pages = pages.withColumns({"rule": first(lambda name, start, _: name + start), "verdict": first(lambda *entry: entry[2])})
    words = stored(pages.select("url", "verdict", _words().alias("words")).distinct(), "url-words")
    words = _with_joint_words_named(words, support)
    rules = mined_rules(words.where("verdict IS NOT NULL"), support, confidence)
    # A computed key lets Spark split a URL that very many rows have.
    key = F.concat(F.lit("="), "url").alias("_url")
    judged = _judged(words.where("verdict IS NULL"), rules).select(key, "judged")
    verdict = F.coalesce("verdict", "judged", F.lit(ALLOW))
    return pages.withColumn("_url", key).join(judged, "_url", "left").withColumn("verdict", verdict).drop("_url", "judged")


def _address(url: str) -> tuple[Column, Column]:
    """Host and path of a URL column."""
    rest = f"IF(instr({url}, '://') > 0, substring({url}, instr({url}, '://') + 3), '')"
    host = f"regexp_extract({rest}, '^[^/?#]*', 0)"
    path = f"regexp_extract(substring({rest}, length({host}) + 1), '^[^?#]*', 0)"
    return F.coalesce(ascii_lower(F.expr(host)), F.lit("")), F.coalesce(F.expr(path), F.lit(""))


def _words() -> Column:
    """The different words of host and path; numbers, which rarely come again, count as one word."""
    split = lambda text, mark: F.transform(
        F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != ""),
        lambda w: F.concat(F.lit(mark), F.regexp_replace(w, r"^\p{N}+$", "0")),
    )
    return F.array_distinct(F.concat(split(F.col("host"), "host:"), split(F.col("path"), "path:")))


def _with_joint_words_named(urls: DataFrame, support: float) -> DataFrame:
    """The URLs (url, verdict, words) with one name for frequent words that share all their examples.

    Such words, as in the fixed part of long paths, say the same about a verdict, alone or
    together. Under one name they don't double the number of combinations with each word.
    """
    examples = urls.where("verdict IS NOT NULL")
    places = examples.select(F.explode("words").alias("word"), F.xxhash64("url").cast("decimal(38,0)").alias("place"))
    frequent = places.groupBy("word").agg(F.count("*").alias("times"), F.sum("place").alias("places"))
    frequent = frequent.where(F.col("times") >= support * examples.count())
    joint = frequent.groupBy("times", "places").agg(F.array_sort(F.collect_list("word")).alias("words")).where("size(words) > 1")
    named = joint.select(F.explode("words").alias("word"), F.col("words")[0].alias("name"))
    names = named.agg(F.map_from_entries(F.collect_list(F.struct("word", "name"))).alias("names"))
    name = lambda word: F.coalesce(F.col("names")[word], word)
    return urls.crossJoin(F.broadcast(names)).withColumn("words", F.array_distinct(F.transform("words", name))).drop("names")


def mined_rules(examples: DataFrame, support: float, confidence: float) -> DataFrame:
    """(words, filed_under, verdict, confidence, support) of rules mined from examples (words, verdict).

    `support` and `confidence` are the least shares of examples with a rule's words and
    verdict among all examples and among those with its words.
    """
    items = F.concat("words", F.array(F.concat(F.lit("verdict:"), "verdict")))
    mined = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(examples.select(items.alias("items")))
    found = mined.associationRules.where("consequent[0] LIKE 'verdict:%'")
    rules = found.select(
        F.array_sort("antecedent").alias("words"), F.expr("substring(consequent[0], 9)").alias("verdict"), "confidence", "support"
    )
    single = mined.freqItemsets.where("size(items) = 1").select(F.col("items")[0].alias("word"), "freq")
    rarest = rules.select("words", F.explode("words").alias("word")).join(single, "word")
    rarest = rarest.groupBy("words").agg(F.min_by("word", F.struct("freq", "word")).alias("filed_under"))
    return stored(rules.join(rarest, "words"), "url-rules")


def _judged(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """(url, judged): the verdict of the most certain rule whose words a URL (url, words) has."""
    rules = rules.withColumnsRenamed({"words": "rule_words", "verdict": "judged"})
    met = urls.select("url", "words", F.explode("words").alias("filed_under")).join(rules, "filed_under")
    met = met.where("size(array_except(rule_words, words)) = 0")
    certainty = F.struct("confidence", "support", F.size("rule_words"), "judged")
    return met.groupBy("url").agg(F.max_by("judged", certainty).alias("judged"))
