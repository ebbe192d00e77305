"""The corpus pipeline from end to end, and the job over web pages' languages."""

from __future__ import annotations

import corpus_pipeline
from marquee.llm.queries import page_languages


def test_stages_only_drop_documents(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    before = {r.doc_id: tuple(r) for r in docs.collect()}
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.saved(stage(spark, kept, odd), "stage")
        rows = kept.collect()
        assert kept.columns == docs.columns and 0 < len(rows) <= len(before), name
        assert len({r.doc_id for r in rows}) == len(rows), name
        assert all(before[r.doc_id] == tuple(r) for r in rows), name
        before = {r.doc_id: tuple(r) for r in rows}
    assert {r.doc_id for r in corpus_pipeline.run(spark, odd).collect()} <= set(before)


def test_every_page_has_a_language(spark, odd):
    pages = spark.read.parquet(f"{odd}/pages.parquet")
    found = page_languages(spark, odd)
    assert found.count() == pages.count()
    assert {r[0] for r in found.select("page_id").collect()} == {r[0] for r in pages.select("page_id").collect()}
