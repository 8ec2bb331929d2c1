"""Hash trees, compared with a plain recursion over small rows that the test makes up."""

import random
from hashlib import sha256

from pyspark.sql import functions as F

from emporium.llm.manifest import digest_of, recomputed_root, with_witnesses


def _h(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _tree(leaves: list[str]) -> tuple[str, list[str]]:
    """The root and, per leaf, all digests beside its path in order."""
    beside, below, nodes = [""] * len(leaves), [[i] for i in range(len(leaves))], leaves
    while len(nodes) > 1:
        runs = [range(i, min(i + 16, len(nodes))) for i in range(0, len(nodes), 16)]
        for run in runs:
            for k in run:
                for leaf in below[k]:
                    beside[leaf] += "".join(nodes[j] for j in run if j != k)
        nodes, below = [_h("".join(nodes[k] for k in run)) for run in runs], [[x for k in run for x in below[k]] for run in runs]
    return nodes[0], beside


def test_witnesses_match_a_plain_tree(spark):
    sizes = {None: 300, "": 1, "é": 16, "a": 17, "Z": 4097, "b": 8500} | {f"s{i}": 2 for i in range(20)}
    rows = [(source, f"text {source} {i}" if i % 7 else None) for source, n in sizes.items() for i in range(n)]
    rows = [(i, *row) for i, row in enumerate(random.Random(1).sample(rows, len(rows)))]
    table = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(7)
    found = with_witnesses(table.withColumn("leaf", digest_of(["doc_id", "source", "text"])), "source", ["doc_id"])
    beside = F.concat_ws("", F.flatten(F.transform("witness", lambda side: F.array(side["before"], side["after"]))))
    found = found.select("doc_id", "leaf", "subroot", "root", beside, recomputed_root(F.col("leaf"), F.col("witness"))).collect()

    field = lambda value: "-" if value is None else f"{len(str(value).encode())}:{value}"
    leaf = {i: _h("".join(map(field, (i, source, text)))) for i, source, text in rows}
    sources = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    members = {s: [i for i, source, _ in rows if source == s] for s in sources}
    trees = {s: _tree([leaf[i] for i in members[s]]) for s in sources}
    root, above = _tree([trees[s][0] for s in sources])
    expected = {
        i: (leaf[i], trees[s][0], root, trees[s][1][k] + above[n], root)
        for n, s in enumerate(sources)
        for k, i in enumerate(members[s])
    }
    assert {r[0]: tuple(r[1:]) for r in found} == expected


def test_one_row_is_its_own_root_and_none_have_none(spark):
    one = spark.createDataFrame([(None, None, "x")], "doc_id long, source string, leaf string")
    (row,) = with_witnesses(one, "source", ["doc_id"]).collect()
    assert (row.leaf, row.subroot, row.root, row.witness) == ("x", "x", "x", [])
    assert with_witnesses(one.limit(0), "source", ["doc_id"]).collect() == []
