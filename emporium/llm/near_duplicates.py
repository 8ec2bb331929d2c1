"""Near-duplicate documents: a similarity join on word shingles, and its groups.

Two documents link when the Jaccard similarity of their shingle sets reaches a threshold.
The join is size-aware. Small sets enumerate fixed-size subsets of their rarest shingles
and meet where a subset is equal; large sets scan inverted lists of single shingles. The
boundary between them is where the estimated cost of both together is least.

Equal sets are joined by hash first and only one of them takes part. Sets that share an
inverted list are first compared with one of its members each; what that joins needs no
further comparison, so a group of thousands of near copies doesn't produce all its pairs.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.llm.components import components
from emporium.llm.shared_shingles import SKETCH_BITS, set_marks, shared_shingles
from emporium.llm.stored import stored

#: Sets of more shingles than this are never small; their subsets would outnumber any list.
MOST_SUBSET_SIZE = 64
#: With how many sets of an unsettled list each of its sets is compared at first.
FIRST_PARTNERS = 16


def near_duplicate_groups(documents: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of documents (doc_id, text).

    `n_shingles` counts the distinct runs of `width` words; a text of fewer words has its
    word sequence as its one shingle, and a null or blank text has none. `component_id` is
    the smallest doc_id that a chain of links reaches: the document's own if nothing links.
    Texts without words link with nothing. Rows that repeat a doc_id are joined with each
    other's groups; rows without a doc_id are left out. Other columns are ignored.
    """
    documents = documents.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    marks = stored(set_marks(documents, width), "set-marks")
    classes = marks.where("n_shingles > 0").groupBy("n_shingles", "mark").agg(F.min("doc_id").alias("first_id"))
    classes = stored(classes, "equal-sets")
    # Sorted, a task that is repeated after a lost executor packs the same documents into each block.
    first = classes.select(F.col("first_id").alias("doc_id")).hint("shuffle_hash")
    n_shingles = classes.agg(F.sum("n_shingles")).first()[0] or 0
    one_each = documents.join(first, "doc_id", "left_semi").sortWithinPartitions("doc_id", "text")
    sets = shared_shingles(one_each, width, percent, n_shingles)
    different = stored(sets.where("shared IS NOT NULL"), "different-sets")
    groups = joined_sets(different, percent).withColumnRenamed("doc_id", "first_id")
    groups = classes.join(groups, "first_id", "left").select(
        "n_shingles", "mark", F.coalesce("component", "first_id").alias("group_id")
    )
    return marks.join(stored(groups, "groups"), ["n_shingles", "mark"], "left").select(
        "doc_id", "n_shingles", F.coalesce("group_id", "doc_id").alias("component_id")
    )


def joined_sets(sets: DataFrame, percent: int) -> DataFrame:
    """(doc_id, component) of every set that a chain of sufficiently similar ones joins to others.

    A list of sets with a key in common is settled once all of them are in one group. While
    others remain, each of their sets outside the list's largest group is compared with a few
    sets of the list, then with many more, at last with all. Near copies join
    after few comparisons, so that their links grow with their number and not with its square.
    """
    keys = F.explode(_keys(percent, _subset_boundary(sets, percent))).alias("key")
    plain = stored(sets.select("doc_id", keys), "keys")
    lists = plain.groupBy("key").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("members"))
    lists = stored(lists.where("members > 1"), "lists")
    to_first = plain.join(lists, "key").where("doc_id <> first_id").select(F.col("first_id").alias("a"), F.col("doc_id").alias("b"))
    links = stored(_similar(to_first.distinct(), sets, percent), "links")
    most = lists.agg(F.max("members")).first()[0] or 0
    open_lists, partners = plain.join(lists.select("key", "members"), "key"), FIRST_PARTNERS
    while True:
        groups = stored(components(links).withColumnRenamed("node", "doc_id"), "joined-sets")
        open_lists = stored(_open_lists(open_lists, groups), "open-lists")
        if open_lists.isEmpty():
            return groups
        pairs = stored(_similar(_partners(open_lists, sets, percent, partners), sets, percent), "links")
        group_of = lambda side: groups.select(F.col("doc_id").alias(side), F.col("component").alias(f"group_{side}"))
        joined = pairs.join(group_of("a"), "a", "left").join(group_of("b"), "b", "left")
        joined = joined.select(F.coalesce("group_a", "a").alias("a"), F.coalesce("group_b", "b").alias("b")).distinct()
        links = stored(groups.select(F.col("component").alias("a"), F.col("doc_id").alias("b")).union(joined), "links")
        if partners >= most:
            return components(links).withColumnRenamed("node", "doc_id")
        partners *= 64


def _open_lists(lists: DataFrame, groups: DataFrame) -> DataFrame:
    """(key, members, doc_id, component, main) of the lists that hold sets of several groups.

    `main` is the group with the most sets in the list.
    """
    found = lists.select("key", "members", "doc_id").join(groups, "doc_id", "left")
    found = found.withColumn("component", F.coalesce("component", "doc_id"))
    largest = found.groupBy("key", "component").count().groupBy("key")
    largest = largest.agg(F.max_by("component", F.struct("count", "component")).alias("main"), F.count("*").alias("groups"))
    return found.join(largest.where("groups > 1").drop("groups"), "key")


def _partners(open_lists: DataFrame, sets: DataFrame, percent: int, partners: int) -> DataFrame:
    """Pairs (a, b) to compare: each set outside its list's main group with about `partners` of the list.

    In lists of no more sets than that, it is paired with every set of another group.
    """
    # Sketches are much larger than all else in these rows, and most lists are settled by now.
    outlined = open_lists.join(_outlines(sets), "doc_id")
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 32)) * F.col("members")
    a, b = outlined.where("component <> main").alias("a"), outlined.where(place < (partners << 32)).alias("b")
    apart = F.expr("a.key = b.key AND a.component <> b.component") & _may_be_similar(percent)
    pair = F.expr("least(a.doc_id, b.doc_id) AS a"), F.expr("greatest(a.doc_id, b.doc_id) AS b")
    return a.join(b, apart).select(*pair).distinct()


def _prefix(percent: int, common: int) -> str:
    """SQL for the rarest shared shingles among which similar sets have at least `common` in common."""
    length = f"n_shingles * {100 - percent} DIV 100 + {common} - (n_shingles - size(shared))"
    return f"slice(shared, 1, CAST(greatest(0, {length}) AS INT))"


def _keys(percent: int, boundary: int) -> Column:
    """Where a set looks for similar ones: pairs of shingles if small, single ones if large.

    Sets that are small, but similar in size to large ones, need both.
    """
    pairs = f"""flatten(transform({_prefix(percent, 2)}, (x, i) ->
        transform(slice({_prefix(percent, 2)}, i + 2, size(shared)), y -> xxhash64(x, y))))"""
    return F.expr(
        f"""concat(IF(n_shingles <= {boundary}, {pairs}, array()),
                   IF(100 * n_shingles > {percent * boundary}, {_prefix(percent, 1)}, array()))"""
    )


def _subset_boundary(sets: DataFrame, percent: int) -> int:
    """The set size up to which enumerating pairs costs less than scanning inverted lists."""
    scanned = f"aggregate(slice(holders, 1, size({_prefix(percent, 1)})), 0L, (sum, n) -> sum + n)"
    subsets = f"size({_prefix(percent, 2)}) * (size({_prefix(percent, 2)}) - 1) / 2"
    costs = (
        sets.where(F.col("n_shingles") <= MOST_SUBSET_SIZE)
        .groupBy("n_shingles")
        .agg(F.sum(F.expr(scanned)).alias("scanned"), F.sum(F.expr(subsets)).alias("subsets"))
        .collect()
    )
    lists = lambda most: sum(r.scanned for r in costs if 100 * r.n_shingles > percent * most)
    pairs = lambda most: sum(r.subsets for r in costs if r.n_shingles <= most)
    return min(range(MOST_SUBSET_SIZE + 1), key=lambda most: lists(most) + pairs(most))


def _may_be_similar(percent: int) -> Column:
    """False only for sets a and b that differ in too many shingles, by their sizes or sketches."""
    words = range(SKETCH_BITS // 64)
    differing = reduce(add, (F.expr(f"bit_count(a.sketch[{i}] ^ b.sketch[{i}])") for i in words))
    apart = F.greatest(differing + F.expr("a.alone + b.alone"), F.expr("abs(a.n_shingles - b.n_shingles)"))
    return apart * (100 + percent) <= F.expr(f"(a.n_shingles + b.n_shingles) * {100 - percent}")


def _outlines(sets: DataFrame) -> DataFrame:
    """What `_may_be_similar` compares: sizes, sketches and the number of shingles that are not shared."""
    alone = (F.col("n_shingles") - F.size("shared")).alias("alone")
    return sets.select("doc_id", "n_shingles", "sketch", alone)


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets reach the similarity exactly; only likely pairs move whole sets."""
    outlined = pairs.alias("pair").join(_outlines(sets).alias("a"), F.expr("pair.a = a.doc_id"))
    outlined = outlined.join(_outlines(sets).alias("b"), F.expr("pair.b = b.doc_id")).where(_may_be_similar(percent))
    likely = stored(outlined.select("pair.a", "pair.b"), "likely-pairs")
    of = lambda side: sets.select(
        F.col("doc_id").alias(side), F.col("n_shingles").alias(f"n_{side}"), F.col("shared").alias(f"shared_{side}")
    )
    both = likely.join(of("a"), "a").join(of("b"), "b").withColumn("common", F.size(F.array_intersect("shared_a", "shared_b")))
    return both.where(f"100 * common >= {percent} * (n_a + n_b - common)").select("a", "b")
