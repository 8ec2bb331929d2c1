"""One job per operator over a folder of tables, each with a compact result per row.

Every function takes (spark, folder) and reads `<folder>/<table>.parquet` whole.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.collocations import collocations
from emporium.llm.decontamination import benchmark_quotes
from emporium.llm.fingerprints import fingerprint, likeness, with_next
from emporium.llm.html_text import with_main_text
from emporium.llm.language import predict_languages
from emporium.llm.licenses import with_licenses
from emporium.llm.manifest import digest_of, recomputed_root, with_witnesses
from emporium.llm.native_words import ascii_lower
from emporium.llm.near_duplicates import near_duplicate_groups
from emporium.llm.quality import quality_scores
from emporium.llm.secret_scan import extend_ledger, with_findings
from emporium.llm.surrogates import with_surrogates
from emporium.llm.tokens import decode, encode
from emporium.llm.url_filter import ALLOW, BLOCK, with_verdicts
from emporium.session import new_run_folder

#: Sites and parts of sites that are crawled or left out.
LISTED_SITES = (("net", "/", BLOCK), ("example.net", "/en/", ALLOW), ("example.com", "/de/", BLOCK), ("org", "/fr/", ALLOW))


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, those inside quoted benchmark windows, and the items quoted."""
    found = benchmark_quotes(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    covered = F.expr("flatten(transform(quotes, q -> sequence(q.start, q.start + q.length - 1)))")
    items = F.expr("array_distinct(transform(quotes, q -> CAST(q.item_id AS STRING)))")
    found = found.select("doc_id", "n_words", F.size(F.array_distinct(covered)).alias("n_hit"), items.alias("items"))
    return found.select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        F.col("n_hit").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its distinct five-word shingles and the first document of its near-duplicate group."""
    return near_duplicate_groups(_table(spark, folder, "documents"))


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many secrets of the basic kinds, a digest of their places, and all places.

    The session's setting `emporium.secrets.ledger` names the folder of a ledger that later
    runs share, so that they scan only texts that are new. Without it a run scans all texts.
    """
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    ledger = spark.conf.get("emporium.secrets.ledger", None) or new_run_folder(spark, "secret-ledger")
    found = with_findings(documents, extend_ledger(documents, ledger)).select("doc_id", "findings")
    basic = ("assign", "access", "hex")
    count = lambda kind: F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda findings: F.array_join(
        F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ","
    )
    base = F.filter("findings", lambda f: f["kind"].isin(*basic))
    return found.select("doc_id", *map(count, basic), F.sha2(listed(base), 256).alias("base_sha256"), listed("findings").alias("spans"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its fingerprint, and how alike an edited copy and the next document are.

    The edited copy has the last third of the text replaced by the start of the next one's.
    """
    documents = _table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    pairs = with_next(documents, "text", kept=fingerprint(F.col("text")))
    size, cut = F.length("text"), F.expr("length(text) DIV 3")
    edited = F.concat(F.substring("text", F.lit(1), size - cut), F.substring("next_text", F.lit(1), cut))
    pairs = pairs.select("doc_id", "kept", "next_kept", size.cast("long").alias("n_chars"), edited.alias("edited"))
    pairs = pairs.withColumn("edited_kept", fingerprint(F.col("edited")))
    written = lambda kept: F.array_join(F.transform(kept, lambda k: F.concat(F.hex(k["hash"]), F.lit(":"), k["position"].cast("string"))), ",")
    return pairs.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        written(F.col("kept")).alias("fingerprint"),
        written(F.col("edited_kept")).alias("edited_fingerprint"),
        likeness(F.col("kept"), F.col("edited_kept")).alias("near_edited"),
        likeness(F.col("kept"), F.col("next_kept")).alias("near_next"),
    )


def documents_without_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with personal data in its text replaced by surrogates.

    The session's setting `emporium.surrogate.key` is the secret key; runs with the same key
    choose the same surrogates. Without it a run makes a key of its own and forgets it.
    """
    key = spark.conf.get("emporium.surrogate.key", None) or secrets.token_hex(32)
    return with_surrogates(_table(spark, folder, "documents"), key)


def _id_hash(parts: int) -> Column:
    """A number from 0 to parts - 1 that the doc_id determines."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: a quality score, learned from two thirds of the labels; the rest is held out."""
    labels = _table(spark, folder, "labels").where(_id_hash(3) != 1)
    scores = quality_scores(_table(spark, folder, "documents"), labels)
    return scores.select(
        "doc_id", (_id_hash(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its language, learned from four fifths of the documents; the rest is held out."""
    documents = _table(spark, folder, "documents")
    found = predict_languages(documents, documents.where(_id_hash(5) != 0))
    return found.select("doc_id", (_id_hash(5) == 0).alias("held_out"), "lang_pred", "score")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the vocabulary pieces of its text, and whether they decode to the same text."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    both = decode(encode(documents, model_file), model_file)
    return both.select("doc_id", F.size("pieces").alias("n_pieces"), "pieces", F.expr("decoded <=> text").alias("restored"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Per page: its main text and that text's length."""
    found = with_main_text(_table(spark, folder, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the licences that it names, and where its plainest licence phrases stand."""
    found = with_licenses(_table(spark, folder, "documents"))
    listed = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    base, more = F.col("places.label"), F.col("detections.label")
    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.start").alias("first_word"),
        F.array_max("places.start").alias("last_word"),
        listed(base).alias("base_labels"),
        listed(F.concat(base, more)).alias("labels"),
        F.coalesce(F.array_max("detections.certainty"), F.when(F.size("places") > 0, 0.5), F.lit(0.0)).alias("score"),
    )


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases whose words stand together most, by language."""
    return collocations(_table(spark, folder, "documents"))


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its digest, the roots above it, and whether it can still be proven against them.

    A fifth of the documents, chosen by id, present their text in lower case instead, as
    documents that someone has changed since the manifest was made.
    """
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    documents = _table(spark, folder, "documents").select(columns)
    changed = digest_of([f"changed.{c}" for c in columns])
    documents = documents.withColumn("changed", F.struct(*columns[:-1], ascii_lower("text").alias("text")))
    presented = F.when(_id_hash(5) == 0, changed).otherwise(digest_of(columns))
    leaves = documents.select("doc_id", "source", digest_of(columns).alias("leaf"), presented.alias("presented"))
    found = with_witnesses(leaves, "source", ["doc_id"])
    beside = F.flatten(F.transform("witness", lambda side: F.array(side["before"], side["after"])))
    found = found.withColumn("folded_root", recomputed_root(F.col("presented"), F.col("witness")))
    proof = F.sha2(F.array_join(beside, ""), 256).alias("proof_sha256")
    return found.select("doc_id", "leaf", "subroot", "root", proof, "folded_root", F.expr("folded_root = root").alias("verified"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Per page: the parts of its URL, the listed entry that covers it, and whether to crawl it."""
    return with_verdicts(_table(spark, folder, "pages"), LISTED_SITES).select("page_id", "host", "path", "rule", "verdict")
