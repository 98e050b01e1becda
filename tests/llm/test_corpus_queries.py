"""The named corpus jobs and the pipeline over the smallest dataset folder."""

from __future__ import annotations

import corpus_pipeline
from sensorium.llm import queries
from sensorium.sources.tables import read_table


def test_pipeline_keeps_columns_and_ends_in_a_mix(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf001)
        assert kept.columns == docs.columns, name
        assert 0.6 * before < kept.count() <= before
    mix = corpus_pipeline.run(spark, sf001).collect()
    assert sum(r.taken for r in mix) > 0 and len({r.doc_id for r in mix}) == len(mix)


def test_every_job_runs_on_the_smallest_tables(spark, sf001):
    rows = read_table(spark, sf001, "documents").count()
    for job in (queries.near_duplicates, queries.toxicity_scores, queries.source_mix, queries.document_likelihoods):
        assert job(spark, sf001).count() == rows
    assert queries.judged_urls(spark, sf001).count() == read_table(spark, sf001, "pages").count()
    assert queries.benchmark_leaks(spark, sf001).columns[0] == "doc_id"
