"""URL verdicts, compared with plain loops over small rows that the test makes up."""

from itertools import combinations

from emporium.llm.url_filter import mined_rules, with_verdicts

LISTED = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def test_the_longest_listed_entry_decides(spark):
    urls = {
        "http://A.Example.NET/en/1?x": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://a.example.net/EN/1": ("a.example.net", "/EN/1", "net/", "block"),
        "x://example.com/de/": ("example.com", "/de/", "example.com/de/", "block"),
        "http://myexample.com/de/": ("myexample.com", "/de/", None, None),
        "https://net/#/en": ("net", "/", "net/", "block"),
        "https://net?/en/": ("net", "", None, None),
        "http://b.org/fr/http://c.net/": ("b.org", "/fr/http://c.net/", "org/fr/", "allow"),
        "b.net/en/": ("", "", None, None),
        "": ("", "", None, None),
        None: ("", "", None, None),
    }
    pages = spark.createDataFrame([(u, "x", i) for i, u in enumerate([*urls, *urls])], "url string, verdict string, page_id int")
    found = with_verdicts(pages, LISTED).collect()
    assert len(found) == 2 * len(urls)
    for row in found:
        host, path, rule, verdict = urls[row.url]
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == verdict if verdict else row.verdict in ("allow", "block")


def test_mined_rules_match_all_combinations(spark):
    rows = [(["a", "b"], "block"), (["a", "b", "c"], "block"), (["a"], "allow"), (["c"], "allow"), (["b", "c"], "allow"), ([], "allow")] * 3
    found = {(tuple(r.words), r.verdict): (r.filed_under, round(r.confidence, 9)) for r in mined_rules(spark.createDataFrame(rows, "words array<string>, verdict string"), 0.1, 0.6).collect()}
    times = lambda *words: sum(set(words) <= set(w) for w, _ in rows)
    expected = {}
    for n in (1, 2, 3):
        for words in combinations("abc", n):
            for verdict in ("block", "allow"):
                both = sum(set(words) <= set(w) and v == verdict for w, v in rows)
                if both / len(rows) >= 0.1 and both / times(*words) >= 0.6:
                    expected[words, verdict] = (min(words, key=lambda w: (times(w), w)), round(both / times(*words), 9))
    assert found == expected and expected


def test_rules_judge_sites_that_are_not_listed(spark):
    urls = [f"http://s{i}.net/pills/{i}" for i in range(40)] + [f"http://s{i}.org/fr/news/{i}" for i in range(40)]
    asked = ["http://new.com/pills/7", "http://new.com/news/7", "http://new.com/other"]
    found = with_verdicts(spark.createDataFrame([(u,) for u in urls + asked], "url string"), LISTED)
    assert {r.url: r.verdict for r in found.where("rule IS NULL").collect()} == dict(zip(asked, ["block", "allow", "allow"], strict=True))
    assert with_verdicts(found.limit(0), LISTED).collect() == []


def test_all_words_of_long_urls_are_learned(spark):
    fixed = "/".join(f"part{i}" for i in range(40))
    urls = [f"http://s{i}.net/{fixed}/pills/{i}" for i in range(40)] + [f"http://s{i}.org/fr/{fixed}/news/{i}" for i in range(40)]
    asked = ["http://new.com/pills/7", "http://new.com/news/7"]
    found = with_verdicts(spark.createDataFrame([(u,) for u in urls + asked], "url string"), LISTED)
    assert {r.url: r.verdict for r in found.where("rule IS NULL").collect()} == dict(zip(asked, ["block", "allow"], strict=True))
