"""Find credentials in texts, reading every distinct text once per version of the rules.

Texts are content-addressed: a ledger holds, per text hash and rule version, what was
found. A scan reads only texts that the ledger lacks, and findings are joined back to
every document that holds the text, so copies and later runs cost a hash each. A ledger
kept in a folder only ever grows by the findings of new texts, whichever documents, paths
or versions of files they come from.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.llm.stored import stored
from emporium.sources.storage import MissingLayerTableError, read_table, table_path


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, and the group that must have a least length to count."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: In the order in which findings at the same place are listed.
RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("private_key", r"-----BEGIN ([A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?)-----(?s:.*?)-----END \1-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("hub_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("url_login", r"://[^\s/:@]++:[^\s/:@]++@"),
)
#: To be raised with every change of the rules; texts are then scanned again.
RULES_VERSION = 2

FINDINGS = "array<struct<start:int,rank:int,kind:string,end:int>>"
LEDGER = f"blob string, findings {FINDINGS}, rules int"
#: Findings of a text that are gathered into one array before they join the others.
TOGETHER = 256


def scan_new_texts(documents: DataFrame, ledger: DataFrame | None = None) -> DataFrame:
    """The ledger (blob, rules, findings) after a scan of documents (text).

    `findings` lists (start, rank, kind, end) by start, then in the order of the rules;
    positions are code points, the end is exclusive. Matches of one kind don't overlap;
    those of different kinds may. A null text counts as empty.
    """
    found = stored(_scanned(documents, ledger), "secret-ledger")
    return found if ledger is None else ledger.unionByName(found)


def extend_ledger(documents: DataFrame, folder: str) -> DataFrame:
    """The ledger in a folder after it has taken in the texts of documents (text) that it lacked.

    The folder is made by the first scan; later ones add files and change none. A scan that
    stops half-way adds nothing. Two scans at once may both add a text, which does no harm.
    """
    spark = documents.sparkSession
    try:
        ledger = read_table(spark, folder, "findings")
    except MissingLayerTableError:
        ledger = None
    _scanned(documents, ledger).write.mode("append").partitionBy("rules").parquet(table_path(folder, "findings"))
    return spark.read.schema(LEDGER).parquet(table_path(folder, "findings"))


def _scanned(documents: DataFrame, ledger: DataFrame | None) -> DataFrame:
    """Ledger rows of the texts that the ledger lacks under the current rules."""
    texts = documents.select(_blob().alias("blob"), F.coalesce("text", F.lit("")).alias("text"))
    if ledger is not None:
        texts = texts.join(ledger.where(F.col("rules") == RULES_VERSION), "blob", "left_anti")
    return texts.dropDuplicates(["blob"]).select("blob", _findings().alias("findings"), F.lit(RULES_VERSION).alias("rules"))


def with_findings(documents: DataFrame, ledger: DataFrame) -> DataFrame:
    """The documents, and in the column `findings` what the ledger has on their texts."""
    known = ledger.where((F.col("rules") == RULES_VERSION) & (F.size("findings") > 0)).select("blob", "findings").dropDuplicates(["blob"])
    columns = [documents[c] for c in documents.columns if c != "findings"]
    keyed = documents.select(*columns, _blob().alias("_blob"))
    none = F.array().cast(FINDINGS)
    joined = keyed.join(known, keyed["_blob"] == known["blob"], "left").drop("_blob", "blob")
    return joined.withColumn("findings", F.coalesce("findings", none))


def redacted(documents: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """Documents with the text of every finding replaced by a mark; overlapping ones share it."""
    # Every block of findings works on its own part of the text, from where the block before ended.
    parts = f"""aggregate({_block_starts("findings")},
        named_struct('at', 0, 'parts', CAST(array() AS array<string>)),
        (s, b) -> transform(array(named_struct('block', slice(findings, b + 1, {TOGETHER}))), g -> transform(
            array(substring(text, s.at + 1, greatest(0, array_max(g.block.end) - s.at))), piece -> aggregate(g.block,
                named_struct('at', s.at, 'text', ''), (t, f) -> named_struct(
                    'at', greatest(t.at, f.end),
                    'text', IF(f.start < t.at, t.text,
                               concat(t.text, substring(piece, t.at - s.at + 1, f.start - t.at), '{mark}'))),
                t -> named_struct('at', t.at, 'parts', concat(s.parts, array(t.text)))))[0])[0],
        s -> concat(array_join(s.parts, ''), substring(text, s.at + 1)))"""
    return documents.withColumn("text", F.expr(f"IF(size(findings) = 0, text, {parts})"))


def _block_starts(values: str) -> str:
    """Where each block of TOGETHER values starts, from 0, in an array that isn't empty.

    Appending to an array copies it, so texts with very many findings are handled in blocks.
    """
    return f"sequence(0, size({values}) - 1, {TOGETHER})"


def _blob() -> Column:
    return F.sha2(F.coalesce("text", F.lit("")), 256)


def _findings() -> Column:
    """All findings in the column `text`; texts without any match of a rule cost one search for it."""
    return F.array_sort(F.concat(*(_matches(rank, rule) for rank, rule in enumerate(RULES))))


def _matches(rank: int, rule: Rule) -> Column:
    """Findings of one rule: a match starts where the text before it and earlier matches end."""
    pattern = "r'" + rule.pattern.replace("'", r"\x27") + "'"
    found = f"CAST(array() AS {FINDINGS})"
    # Fields `0`, `1` and `2` of a match: all of it, the group that counts, the text before it.
    # The last element has only the text after the last match.
    spans = f"""transform(array(arrays_zip(regexp_extract_all(text, {pattern}, 0),
                                           regexp_extract_all(text, {pattern}, {rule.group}),
                                           split(text, {pattern}))),
        matches -> aggregate({_block_starts("matches")},
            named_struct('at', 0, 'blocks', CAST(array() AS array<{FINDINGS}>)),
            (s, b) -> aggregate(slice(matches, b + 1, {TOGETHER}),
                named_struct('at', s.at, 'found', {found}),
                (t, m) -> named_struct(
                    'at', t.at + length(m.`2`) + coalesce(length(m.`0`), 0),
                    'found', IF(coalesce(length(m.`1`), 0) < {rule.least}, t.found, concat(t.found, array(named_struct(
                        'start', t.at + length(m.`2`), 'rank', {rank}, 'kind', '{rule.kind}',
                        'end', t.at + length(m.`2`) + length(m.`0`)))))),
                t -> named_struct('at', t.at, 'blocks', concat(s.blocks, array(t.found)))),
            s -> flatten(s.blocks)))[0]"""
    return F.expr(f"IF(text RLIKE {pattern}, {spans}, {found})")
