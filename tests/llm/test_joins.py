"""Joins between texts, compared with plain loops over small rows that the tests make up."""

import random
import re

from pyspark.sql import functions as F

from emporium.llm import near_duplicates
from emporium.llm.components import _with_lowest, components
from emporium.llm.decontamination import benchmark_quotes
from emporium.llm.near_duplicates import near_duplicate_groups

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def _texts(seed: int) -> list[tuple[int, str | None]]:
    """Random texts with exact copies, copies with a few words changed, and odd ones."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    rows: list[tuple[int, str | None]] = [(0, None), (1, ""), (2, " \n\t"), (3, "Alone"), (4, "alone"), (5, "a b c"), (6, "é É ü")]
    for _ in range(25):
        base = rng.choices(words, k=rng.choice([4, 5, 9, 12, 40, 90, 150]))
        for _ in range(rng.choice([1, 2, 3, 6])):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 1, 2, 4])):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append((len(rows), " ".join(copy)))
    return rows


def _groups(rows: list[tuple[int, str | None]]) -> dict[int, tuple[int, int]]:
    sets = {}
    for i, text in rows:
        w = [x.lower() if x.isascii() else x for x in (text or "").split()]
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[b] = group[a] = min(group[a], group[b])
        if all(group[group[i]] == group[i] for i in sets):
            break
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_near_duplicate_groups_match_all_pairs(spark):
    rows = _texts(7)
    table = spark.createDataFrame([(i, t, i) for i, t in rows], "doc_id long, text string, component_id long")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(table).collect()}
    assert found == _groups(rows)
    assert sum(i != g for i, (_, g) in found.items()) > 10


def test_near_duplicate_groups_of_no_documents(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(10, 60)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 10 for i in range(10, 61)} | {i: 100 for i in range(100, 130)}


def _quotes(text: str | None, items: list[tuple[int, str | None]], window: int) -> set[tuple[int, int, int]]:
    lower = lambda t: [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))]
    words, found = lower(text), set()
    for item, content in items:
        sought = lower(content)
        n = min(window, len(sought))
        for k in range(len(sought) - n + 1 if n else 0):
            found |= {(i, n, item) for i in range(len(words) - n + 1) if words[i : i + n] == sought[k : k + n]}
    return found


def test_benchmark_quotes_match_a_plain_search(spark):
    rng = random.Random(3)
    words = ["The", "of", "Étude", "étude", "a1", "it", "rare", "is"]
    items = [(i, ", ".join(rng.choices(words, k=rng.choice([2, 3, 5, 7])))) for i in range(12)] + [(90, None), (91, "?!")]
    rows = [(i, " ".join(rng.choices(words, k=rng.choice([1, 6, 60]))).upper() if i % 5 == 0 else " ".join(rng.choices(words, k=50))) for i in range(40)]
    rows += [(100, None), (101, ""), (102, items[0][1]), (102, items[0][1])]
    documents = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame([(*i, "x") for i in items], "item_id long, text string, words string")
    found = {r.doc_id: {tuple(q) for q in r.quotes} for r in benchmark_quotes(documents, benchmark, 4).collect()}
    assert found == {i: _quotes(text, items, 4) for i, text in rows}
    assert benchmark_quotes(documents, benchmark.limit(0)).where("size(quotes) > 0").isEmpty()


def test_a_node_with_most_links_is_split_over_tasks(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20000",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20000",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        links = spark.range(60000, numPartitions=8).selectExpr("IF(id % 2 = 0, 0, id) AS node", "id AS other")
        lowest = links.groupBy("node").agg(F.min("other").alias("low"))
        joined = _with_lowest(links, lowest)
        assert len(joined.collect()) == 60000
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_links_grow_with_a_group_of_near_copies_not_with_its_square(spark, monkeypatch):
    searched = []

    def counted(links):
        searched.append(links.count())
        return components(links)

    monkeypatch.setattr(near_duplicates, "components", counted)
    for n in (500, 5000):
        rng = random.Random(5)
        base, rows = [f"w{i}" for i in range(200)], []
        for i in range(n):
            copy = list(base)
            for _ in range(rng.choice([1, 2, 3, 4])):
                copy[rng.randrange(200)] = f"x{rng.randrange(10**6)}"
            rows.append((i, " ".join(copy)))
        searched.clear()
        found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
        assert found.where("component_id = 0").count() == n
        assert max(searched) < 2 * n
