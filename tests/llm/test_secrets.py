"""Keys with headers and long logins. All credentials here are made up."""

import random
import re
import time
from itertools import accumulate

from pyspark.sql import functions as F

from emporium.llm import jobs
from emporium.llm.secret_scan import RULES, TOGETHER, extend_ledger, redacted, scan_new_texts, with_findings


def test_keys_with_hyphens_and_long_logins_are_redacted(spark):
    texts = [
        "a -----BEGIN RSA PRIVATE KEY-----\nProc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00\n\nQUJD\n-----END RSA PRIVATE KEY----- z",
        "a -----BEGIN PGP PRIVATE KEY BLOCK-----\nVersion: x-1\n\nQUJD\n-----END PGP PRIVATE KEY BLOCK----- z",
        "a -----BEGIN PRIVATE KEY-----\n" + "QUJD\n" * 5000 + "-----END PRIVATE KEY----- z",
        "a https://me:" + "Xy" * 90 + "@example.com z",
    ]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = redacted(with_findings(table, scan_new_texts(table))).orderBy("doc_id").collect()
    assert [r.text for r in found] == ["a [SECRET] z"] * 3 + ["a https[SECRET]example.com z"]


def plainly_found(text):
    """(kind, start, end) of all findings, by a plain loop over the rules."""
    found = [
        (m.start(), rank, rule.kind, m.end())
        for rank, rule in enumerate(RULES)
        for m in re.finditer(rule.pattern.replace("(?s:.*?)", r"[\s\S]*?"), text or "", re.ASCII)
        if len(m[rule.group]) >= rule.least
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def plainly_redacted(text):
    spans = plainly_found(text)
    if not spans:
        return text
    ends = [0, *accumulate((end for _, _, end in spans), max)]
    out = [text[at:start] + "[SECRET]" if start >= at else "" for at, (_, start, _) in zip(ends, spans)]
    return "".join(out) + text[ends[-1]:]


def test_findings_and_redaction_equal_a_plain_loop(spark):
    rng = random.Random(4)
    parts = ["é ", "token=", "Secret: '", "abcdef0123456789", "AKIA", "ABCDEFGHIJKLMNOP", " ", "\n", "://me:pw@", "ghp_" + "a1" * 20, "\U0001f600"]
    texts = ["".join(rng.choices(parts, k=rng.choice([3, 20, 5 * TOGETHER]))) for _ in range(60)] + [None, ""]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = with_findings(table, scan_new_texts(table))
    assert {i: [(f.kind, f.start, f.end) for f in fs] for i, fs in found.select("doc_id", "findings").collect()} == {
        i: plainly_found(t) for i, t in enumerate(texts)
    }
    assert {r.doc_id: r.text for r in redacted(found).collect()} == {i: plainly_redacted(t) for i, t in enumerate(texts)}


def test_a_text_of_very_many_secrets_takes_seconds(spark):
    table = spark.range(1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("token = abcdefghijkl; "), F.lit(100_000)).alias("text"))
    begun = time.monotonic()
    found = with_findings(table, scan_new_texts(table))
    assert found.select(F.size("findings")).first()[0] == 100_000
    assert redacted(found).first().text == "[SECRET]; " * 100_000
    assert time.monotonic() - begun < 120


def test_a_kept_ledger_only_grows(spark, tmp_path):
    table = lambda *texts: spark.createDataFrame(list(enumerate(texts)), "path long, text string")
    files = lambda: {f: f.stat().st_mtime_ns for f in tmp_path.rglob("*.parquet")}
    folder = str(tmp_path / "ledger")
    assert extend_ledger(table("a").limit(0), folder).isEmpty()
    assert extend_ledger(table("token = abcdefghijkl", "b", "b"), folder).count() == 2
    first = files()
    ledger = extend_ledger(table("b", "0123456789abcdef", "token = abcdefghijkl"), folder)
    assert ledger.count() == 3 and first.items() <= files().items()
    # A text that two scans at once have added still gives one row a path.
    twice = with_findings(table("token = abcdefghijkl", "b"), ledger.union(ledger))
    assert sorted((r.path, len(r.findings)) for r in twice.collect()) == [(0, 1), (1, 0)]


def test_runs_share_the_ledger_that_the_session_names(spark, odd, tmp_path):
    alone = sorted(jobs.secrets_in_documents(spark, odd).collect())
    spark.conf.set("emporium.secrets.ledger", str(tmp_path))
    try:
        assert sorted(jobs.secrets_in_documents(spark, odd).collect()) == alone
        written = spark.read.parquet(f"{tmp_path}/findings").count()
        assert sorted(jobs.secrets_in_documents(spark, odd).collect()) == alone
        assert spark.read.parquet(f"{tmp_path}/findings").count() == written
    finally:
        spark.conf.unset("emporium.secrets.ledger")
