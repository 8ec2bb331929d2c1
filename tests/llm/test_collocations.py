"""Phrases, compared with a plain count over small rows that the test makes up."""

import random
import re
from collections import Counter

import pytest

from emporium.llm import collocations as module
from emporium.llm.collocations import collocations


def _expected(rows, least, percent, top):
    words, phrases = {}, {}
    for text, lang in rows:
        w, f = words.setdefault(lang or "und", Counter()), phrases.setdefault(lang or "und", Counter())
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            found = re.findall("[^ \t]+", piece)
            w.update(found)
            f.update(tuple(found[i : i + k]) for k in range(1, 5) for i in range(len(found) - k + 1))
    out = []
    for lang, f in phrases.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = lambda p, q: len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))
        ranked = []
        for p, a in candidates.items():
            if any(inside(p, q) and 100 * b >= percent * a for q, b in candidates.items()):
                continue
            cuts = [(2000000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        n = sum(words[lang].values())
        for i, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            out.append((lang, i, phrase.decode(), -a, left, right, n, -score))
    return sorted(out)


@pytest.mark.parametrize("part", [1 << 20, 500])
def test_phrases_match_a_plain_count(spark, monkeypatch, part):
    monkeypatch.setattr(module, "PART_SUFFIXES", part)
    monkeypatch.setattr(module, "BLOCK_BYTES", 3000)
    rng = random.Random(11)
    words = ["The", "of", "étude", "É", "a-b", "x'y", "(z)", " ", "🙂", "new", "york", "city"]
    rows = [(None, "en"), ("", None), (" \t\n.,", "en"), ("Alone", "xx")]
    for i in range(300):
        text = "".join(rng.choice(words[:9]) + rng.choice([" ", " ", " ", "\t", ". ", ",", "\r\n"]) for _ in range(rng.choice([1, 5, 40])))
        rows.append((text + rng.choice(["", " new york city", " the New York! city new"]), rng.choice(["en", "en", "de", None])))
    rows += [("common pair " + rng.choice(words), "en") for _ in range(400)]
    table = spark.createDataFrame([(t, lang, 1, "x") for t, lang in rows], "text string, lang string, n int, phrase string")
    found = sorted(tuple(r) for r in collocations(table.repartition(5), 6, 80, 60).collect())
    assert found == _expected(rows, 6, 80, 60)
    assert len(found) > 60


def test_no_documents_have_no_phrases(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).collect() == []
