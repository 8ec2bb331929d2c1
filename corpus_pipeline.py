"""Turn a crawled corpus into encoded training documents, one stored stage after another."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.decontamination import benchmark_quotes
from emporium.llm.near_duplicates import near_duplicate_groups
from emporium.llm.quality import quality_scores
from emporium.llm.secret_scan import redacted, scan_new_texts, with_findings
from emporium.llm.stored import stored
from emporium.llm.tokens import encode


def _with_row_key(docs: DataFrame) -> DataFrame:
    """Adds `_row`, the same only for rows of equal doc_id and text; either may be null."""
    return docs.withColumn("_row", F.xxhash64(F.struct(F.col("doc_id").isNull(), "doc_id", F.col("text").isNull(), "text")))


def _as_documents(keyed: DataFrame) -> DataFrame:
    """(doc_id, text) with the row key as id, so that results are by row."""
    return keyed.select(F.col("_row").alias("doc_id"), "text")


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    keyed = _with_row_key(docs)
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "quality")
    labels = keyed.select("doc_id", "_row").distinct().join(labels, "doc_id").select(F.col("_row").alias("doc_id"), "quality")
    rejected = quality_scores(_as_documents(keyed), labels).where("score < 0.5").select(F.col("doc_id").alias("_row"))
    return keyed.join(rejected, "_row", "left_anti").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near duplicates, and one of equal rows."""
    keyed = _with_row_key(docs)
    groups = near_duplicate_groups(_as_documents(keyed)).select(F.col("doc_id").alias("_row"), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    members = groups.distinct().join(keyed.select("doc_id", "_row").distinct(), "_row")
    kept = members.groupBy("component_id").agg(F.min_by("_row", order).alias("_row")).select("_row")
    return keyed.dropDuplicates(["_row"]).join(kept, "_row", "left_semi").select(docs.columns)


def drop_benchmark_quotes(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that quote no benchmark item."""
    keyed = _with_row_key(docs)
    quotes = benchmark_quotes(_as_documents(keyed), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    quoting = quotes.where("size(quotes) > 0").select(F.col("doc_id").alias("_row"))
    return keyed.join(quoting, "_row", "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of every secret."""
    clean = redacted(with_findings(docs, scan_new_texts(docs)))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with the vocabulary pieces of their texts."""
    return encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_quotes),
    ("secret scans", redact_secrets),
    ("SentencePiece encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each reads what the one before has stored."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), "corpus")
    return STAGES[-1][1](spark, docs, sf_dir)
