"""Each operator over a whole table: one row per document, also from the odd rows."""

from __future__ import annotations

import os

import pytest

from sublife.llm import language_id, ngram_filter, packing, personal_data, quality_ledger, set_join, token_files


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("query", [
    language_id.document_languages, ngram_filter.document_scores, packing.packed_documents, personal_data.document_spans,
    quality_ledger.document_quality, set_join.near_duplicate_components, token_files.document_tokens],
    ids=lambda q: q.__name__)
def test_every_document_has_a_result(spark, query, sf):
    root = os.path.join(os.environ["TEST_DATA_DIR"], sf)
    docs = sorted(r.doc_id for r in spark.read.parquet(f"{root}/documents.parquet").select("doc_id").collect())
    found = query(spark, root)
    if query is packing.packed_documents:
        found = found.where("start = 0")
    assert sorted(r.doc_id for r in found.select("doc_id").collect()) == docs
