"""Every job and the whole pipeline over small tables with nulls, repeated rows and repeated keys."""

import pytest

import corpus_pipeline
from emporium.llm import jobs

PER_DOCUMENT = (
    jobs.contaminated_documents, jobs.document_quality, jobs.secrets_in_documents, jobs.document_licenses,
    jobs.document_fingerprints, jobs.document_languages, jobs.document_pieces, jobs.documents_without_personal_data,
    jobs.near_duplicate_documents, jobs.document_manifest,
)


@pytest.mark.parametrize("job", PER_DOCUMENT, ids=lambda job: job.__name__)
def test_one_row_for_each_document(spark, odd, job):
    ids = [r.doc_id for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id").collect()]
    assert sorted(r.doc_id for r in job(spark, odd).select("doc_id").collect()) == sorted(ids)


def test_one_row_for_each_page(spark, odd):
    assert jobs.page_texts(spark, odd).count() == spark.read.parquet(f"{odd}/pages.parquet").count()


def test_pipeline_keeps_columns_and_redacts(spark, odd):
    documents = spark.read.parquet(f"{odd}/documents.parquet")
    out = corpus_pipeline.run(spark, odd)
    assert out.columns == [*documents.columns, "pieces"]
    assert 0 < out.count() < documents.count() and out.where("text RLIKE 'token = \"[0-9a-f]{16}'").isEmpty()


def test_manifest_tells_changed_documents(spark, odd):
    found = jobs.document_manifest(spark, odd).join(spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text"), "doc_id")
    changed = found.where("crc32(CAST(CAST(doc_id AS STRING) AS BINARY)) % 5 = 0 AND text RLIKE '[A-Z]'")
    assert changed.count() > 0 and changed.where("verified").isEmpty()
    assert found.where("NOT verified").count() == changed.count()


def test_one_verdict_for_each_page(spark, odd):
    pages = spark.read.parquet(f"{odd}/pages.parquet")
    found = jobs.page_verdicts(spark, odd)
    assert found.where("verdict IN ('allow', 'block')").count() == pages.count() and found.where("rule IS NOT NULL").count() > 0
