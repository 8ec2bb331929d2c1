"""Document fingerprints by winnowing.

A text is cut into pieces: words, long ones after every PIECE characters, and single
characters of scripts that put no space between words. Each run of GRAM pieces is hashed,
and of every WINDOW consecutive hashes the smallest is kept, the rightmost if several are
equal. Two texts that share a run of at least GRAM + WINDOW - 1 pieces therefore share a
kept hash, wherever the run stands. The first runs and windows hold only what the text has
by then, so that the same rule serves texts of every length, and texts that begin alike
share their first hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

GRAM = 4
WINDOW = 4
PIECE = 6
#: Thai, Lao, Burmese, Khmer, Chinese characters and Japanese syllables; and all other non-ASCII characters.
UNSPACED = r"\x{E00}-\x{EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{2E80}-\x{312F}\x{31A0}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}"
SPACED = r"\x{80}-\x{DFF}\x{F00}-\x{FFF}\x{10A0}-\x{177F}\x{1800}-\x{2E7F}\x{3130}-\x{319F}\x{A000}-\x{F8FF}\x{FB00}-\x{1FFFF}\x{40000}-\x{10FFFF}"
#: Letters, digits and non-ASCII characters.
PIECES = rf"[a-z0-9{SPACED}]{{1,{PIECE}}}+|[{UNSPACED}]"
#: Low bits that hold a hash's position while the smallest of a window is chosen.
POSITION_BITS = 28
#: Ids that are sampled to cut the documents into ranges, and how many of them make a range.
SAMPLED_IDS = 200_000
SAMPLED_PER_RANGE = 20


def fingerprint(text: Column) -> Column:
    """array<struct<hash, position>> of the kept hashes in text order.

    A position is that of the run's last piece, counted from 0. Case doesn't matter. A text
    without words, or null, has an empty fingerprint.
    """
    mask = (1 << POSITION_BITS) - 1
    # Places before the start are null, which a hash or a least value passes over.
    upto = lambda values, i, width: [F.get(values, i - k) for k in range(width - 1, -1, -1)]
    grams = lambda hashes: F.transform(hashes, lambda _, i: F.xxhash64(*upto(hashes, i, GRAM)))
    ranked = lambda values: F.transform(
        values, lambda value, i: value.bitwiseAND(F.lit(~mask)).bitwiseOR(F.lit(mask) - i)
    )
    least = lambda values: F.array_distinct(F.transform(values, lambda _, i: F.least(*upto(values, i, WINDOW))))
    position = lambda value: (F.lit(mask) - value.bitwiseAND(F.lit(mask))).cast("int")
    kept = lambda values: F.transform(
        _let(ranked(values), least),
        lambda value: F.struct(F.get(values, position(value)).alias("hash"), position(value).alias("position")),
    )
    pieces = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(PIECES), F.lit(0))
    hashes = F.transform(pieces, lambda piece: F.xxhash64(piece))
    return _let(hashes, lambda values: _let(grams(values), kept))


def _let(value: Column, use) -> Column:
    """use(value), with the value computed once for all places where it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def likeness(a: Column, b: Column) -> Column:
    """Share of common hashes among all of two fingerprints; 1 if both are empty."""
    union = F.size(F.array_union(a["hash"], b["hash"]))
    return F.when(union == 0, 1.0).otherwise(F.size(F.array_intersect(a["hash"], b["hash"])) / union)


def with_next(documents: DataFrame, *columns: str, **derived: Column) -> DataFrame:
    """Adds next_<column> of the document with the next smaller doc_id; the last takes the first's.

    Derived columns are computed from the others once the rows have been brought together,
    and added with their next_<column> too.

    Documents are ordered within ranges of ids, which end at ids sampled from the table, so
    ranges hold alike many documents however the ids are spread. The document at a range's
    end is also given to the range above, as its last one, so no range waits for another.
    doc_id must be a whole number; rows without one are left out.
    """
    present = documents.where("doc_id IS NOT NULL")
    count, last = present.agg(F.count("doc_id"), F.max("doc_id")).first()
    sampled = present.where(F.expr(f"pmod(xxhash64(doc_id), {max(count, 1)}) < {SAMPLED_IDS}")).select("doc_id").distinct()
    ends = sorted(r.doc_id for r in sampled.collect())[::SAMPLED_PER_RANGE]
    ends = sorted({*ends, last}) if count else [0]
    placed = present.withColumn("_range", _ends_below(F.col("doc_id").cast("long"), ends))
    own = F.struct(F.col("_range").alias("range"), F.lit(False).alias("lent"))
    above = F.struct(((F.col("_range") + 1) % len(ends)).alias("range"), F.lit(True).alias("lent"))
    is_end = _ends_below(F.col("doc_id").cast("long"), ends, or_equal=True) > F.col("_range")
    placed = placed.withColumn("_place", F.explode(F.when(is_end, F.array(own, above)).otherwise(F.array(own))))
    placed = placed.select(*documents.columns, "_place.range", "_place.lent")
    down = W.partitionBy("range").orderBy("lent", F.desc("doc_id"))
    following = lambda names: [F.lead(c).over(down).alias(f"next_{c}") for c in names]
    found = placed.select("*", *following(columns))
    if derived:
        found = found.withColumns(derived).select("*", *following(derived))
    return found.where("NOT lent").drop("range", "lent")


def _ends_below(value: Column, ends: list[int], or_equal: bool = False) -> Column:
    """How many of the sorted ends are smaller than the value (or equal), looked up in two steps."""
    width = max(1, round(len(ends) ** 0.5))
    # As text, the numbers are one literal, which Spark plans much faster than one literal each.
    listed = lambda numbers: F.split(F.lit(",".join(map(str, numbers))), ",").cast("array<bigint>")
    below = lambda numbers: F.size(F.filter(numbers, lambda end: end <= value if or_equal else end < value))
    wholly = below(listed(ends[width - 1 :: width])) * width
    return _let(wholly, lambda group: group + below(F.slice(listed(ends), group + 1, F.lit(width))))
