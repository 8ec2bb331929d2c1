"""A manifest of hash trees over a table, with a witness for every row.

Each group of rows has a tree: every sixteen nodes in a row have one parent, whose digest is
that of their digests in order; the last node of a level may have fewer. The groups' roots
are the leaves of one more tree. A row's witness holds the digests beside its path to the
top, so that whoever has the row and its witness can recompute the root.

Trees are built by appending nodes from left to right. An open run of siblings keeps the
partial witnesses of all leaves below it, and each sibling that completes the run extends
them. Rows are appended in aligned blocks, all blocks at once; the blocks' roots are then
appended in the same way, until every tree has one node.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from emporium.llm.stored import stored

#: Nodes that share a parent, and levels that are built in one block.
FANOUT, LEVELS = 16, 3
BLOCK = FANOUT**LEVELS

#: What a witness says of one level: the digests before and after the node, each as one text.
WITNESS = "array<struct<before string, after string>>"


def digest_of(columns: list[str]) -> Column:
    """SHA-256 of the columns' texts, each with its length in bytes, so that no two rows read alike."""
    texts = [F.col(c).cast("string") for c in columns]
    fields = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*fields), 256)


def recomputed_root(leaf: Column, witness: Column) -> Column:
    """The root that follows from a leaf and a witness."""
    return F.aggregate(witness, leaf, lambda node, side: F.sha2(F.concat(side["before"], node, side["after"]), 256))


def with_witnesses(leaves: DataFrame, group: str, order: list[str]) -> DataFrame:
    """The rows with `subroot`, `root` and `witness`; their column `leaf` holds their digests.

    Rows form one tree for each value of `group`, null being one, in the order of the columns
    `order`; rows equal in these should be equal in `leaf` too, else their order is left open.
    Groups follow each other by value, null first. Other columns stay as they are, but none
    may be named like the added ones, nor `place` or `nodes`. No rows give no rows.
    """
    placed = _placed(leaves, F.col(group), order)
    rounds, subroots = _appended(placed)
    groups = _placed(subroots.withColumn("group", F.col("tree")), F.lit(None).cast("string"), ["group"])
    group_rounds, root = _appended(groups.withColumnRenamed("digest", "leaf"))
    top = root.select("tree", F.lit(0).cast("long").alias("block"), F.col("digest").alias("root"), F.expr(f"CAST(array() AS {WITNESS})").alias("witness"))
    above = _witnessed(group_rounds, [top], ["group", "leaf"])
    above = stored(above.select(F.col("group").alias("tree"), F.col("leaf").alias("subroot"), "root", "witness"), "group-witnesses")
    ends = [above.select("tree", F.lit(0).cast("long").alias("block"), F.struct("subroot", "root").alias("root"), "witness")]
    found = _witnessed(rounds, ends, leaves.columns)
    return found.select(*leaves.columns, "root.subroot", "root.root", "witness")


def _placed(leaves: DataFrame, tree: Column, order: list[str]) -> DataFrame:
    """The rows with `tree`, their `place` in it from 0 and its number of `nodes`.

    Sorted files tell each row's place in its file; adding how many rows of its tree the
    files before hold takes no more than a row per file and tree.
    """
    keys = ["tree", *order]
    rows = leaves.withColumn("tree", tree.cast("string"))
    rows = stored(rows.repartitionByRange(*keys).sortWithinPartitions(*keys), "sorted-leaves")
    rows = rows.select("*", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"))
    held = rows.groupBy("tree", "file").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    before = F.expr("coalesce(sum(n) OVER (PARTITION BY tree ORDER BY file ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)")
    held = held.select(
        F.col("tree").alias("_tree"), F.col("file").alias("_file"), (before - F.col("first")).alias("shift"),
        F.expr("sum(n) OVER (PARTITION BY tree)").alias("nodes"),
    )
    rows = rows.join(held, F.expr("file = _file AND tree <=> _tree"))
    return rows.withColumn("place", F.col("row") + F.col("shift")).drop("file", "row", "_tree", "_file", "shift")


def _appended(leaves: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The nodes of each round of blocks, and (tree, digest) of the roots."""
    schema = pa.schema([("tree", pa.string()), ("place", pa.int64()), ("nodes", pa.int64()), ("leaf", pa.string())])

    def append(key: tuple[pa.Scalar, pa.Scalar], rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        nodes = rows["nodes"][0].as_py()
        tree = OpenTree()
        for digest in rows["leaf"].to_pylist():
            tree.append(digest)
        root = {"tree": key[0].as_py(), "place": key[1].as_py(), "nodes": -(-nodes // BLOCK), "leaf": tree.root(nodes > BLOCK)}
        return pa.Table.from_pylist([root], schema)

    rounds, roots, block = [leaves], [], F.expr(f"place DIV {BLOCK}").alias("block")
    while True:
        nodes = rounds[-1].select("tree", block, "place", "nodes", "leaf")
        blocks = stored(nodes.groupBy("tree", "block").applyInArrow(append, from_arrow_schema(schema)), "blocks")
        rounds.append(blocks)
        if blocks.where("nodes > 1").isEmpty():
            return rounds[:-1], blocks.select("tree", F.col("leaf").alias("digest"))


def _witnessed(rounds: list[DataFrame], ends: list[DataFrame], columns: list[str]) -> DataFrame:
    """The first round's rows with the root and the whole witness, found from the last round down.

    `ends` has (tree, block, root, witness) of the trees' own roots, which continue the witnesses.
    """
    above = ends[0]
    for number, nodes in reversed(list(enumerate(rounds))):
        kept = columns if number == 0 else ["tree", "place"]
        nodes = nodes.withColumn("block", F.expr(f"place DIV {BLOCK}"))
        schema = nodes.select(*kept).schema.add(above.schema["root"]).add(above.schema["witness"])
        extended = nodes.groupBy("tree", "block").cogroup(above.groupBy("tree", "block")).applyInArrow(_extend(kept, to_arrow_schema(schema)), schema)
        if number:
            above = stored(extended.withColumnRenamed("place", "block"), "witnesses")
    return extended


def _extend(kept: list[str], schema: pa.Schema):
    """Appends a block's nodes again, this time with witnesses, and continues them with the block's own."""

    def extend(rows: pa.Table, above: pa.Table) -> pa.Table:
        if not len(rows):
            return schema.empty_table()
        rows = rows.sort_by("place")
        tree, witnesses = OpenTree(), []
        for digest in rows["leaf"].to_pylist():
            witnesses.append([])
            tree.append(digest, [witnesses[-1]])
        tree.root(rows["nodes"][0].as_py() > BLOCK)
        beyond = above["witness"][0].as_py()
        roots = pa.chunked_array([pa.repeat(above["root"][0], len(rows))])
        found = pa.array([w + beyond for w in witnesses], schema.field("witness").type)
        return pa.Table.from_arrays([*(rows[c] for c in kept), roots, found], schema=schema)

    return extend


class OpenTree:
    """A tree that grows to the right: for each level, the nodes whose parent isn't complete yet.

    A witness is a list that grows with its leaf's tree: one entry for each level that is complete.
    """

    def __init__(self) -> None:
        self.open: list[list[tuple[str, list[list]]]] = [[]]

    def append(self, digest: str, witnesses: list[list] | None = None, level: int = 0) -> None:
        """Add a node with the witnesses of all leaves below it."""
        if level == len(self.open):
            self.open.append([])
        self.open[level].append((digest, witnesses or []))
        if len(self.open[level]) == FANOUT:
            self._complete(level)

    def _complete(self, level: int) -> None:
        run, self.open[level] = self.open[level], []
        digests, below = [digest for digest, _ in run], []
        for k, (_, witnesses) in enumerate(run):
            if witnesses:
                side = {"before": "".join(digests[:k]), "after": "".join(digests[k + 1 :])}
                for witness in witnesses:
                    witness.append(side)
                below += witnesses
        self.append(sha256("".join(digests).encode()).hexdigest(), below, level + 1)

    def root(self, part: bool = False) -> str:
        """Complete all runs and return the last node; a `part` of a larger tree always has LEVELS levels."""
        level = 0
        while True:
            last = level >= LEVELS if part else level == len(self.open) - 1 and len(self.open[level]) == 1
            if last:
                return self.open[level][0][0]
            if self.open[level]:
                self._complete(level)
            level += 1
