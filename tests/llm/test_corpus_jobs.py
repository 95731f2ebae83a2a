"""The corpus jobs over a folder of tables, and the pipeline that chains them."""

import pytest

import corpus_pipeline
from ledgerline.llm import jobs
from ledgerline.llm.jobs import table

#: Columns of the jobs that return one row for each document.
PER_DOCUMENT = {
    jobs.document_shards: "size text_crc32 law shard slot grown_shard",
    jobs.document_languages: "held_out lang_pred score",
    jobs.document_quality: "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept",
    jobs.document_toxicity: "held_out score predicted",
    jobs.document_groups: "fingerprint component_id",
    jobs.infilled_documents: "n form prefix_chars middle_chars output_sha256 restored_sha256",
}


@pytest.mark.parametrize("job", PER_DOCUMENT, ids=lambda job: job.__name__)
def test_one_row_for_each_document(spark, sf0001, job):
    found = job(spark, sf0001)
    columns = ["doc_id", *PER_DOCUMENT[job].split()]
    assert found.columns[: len(columns)] == columns
    ids = [r.doc_id for r in table(spark, sf0001, "documents").select("doc_id").collect()]
    assert sorted(r.doc_id for r in found.collect()) == sorted(ids)


def test_pages_are_judged_as_a_plain_search_over_the_rules_says(spark, sf0001):
    rules = [(r.verdict, *r.pattern.split("/", 1)) for r in jobs.URL_RULES]
    judged = jobs.page_verdicts(spark, sf0001).collect()
    assert len(judged) == table(spark, sf0001, "pages").count()
    for page in judged:
        fits = [
            (len(host + path), f"{host}/{path}", verdict)
            for verdict, host, path in rules
            if f".{page.host}".endswith(f".{host}") and page.path.startswith(f"/{path}")
        ]
        assert (page.rule, page.verdict) == (max(fits)[1:] if fits else (None, page.verdict))


def test_each_stage_works_on_what_the_one_before_kept(spark, sf0001):
    documents = table(spark, sf0001, "documents")
    kept = {r.doc_id: r.text for r in documents.collect()}
    docs = documents
    *filters, (_, pack) = corpus_pipeline.STAGES
    for name, work in filters:
        docs = corpus_pipeline.stage(work(spark, docs, sf0001), "test-corpus")
        left = {r.doc_id: r.text for r in docs.collect()}
        assert docs.columns == documents.columns, name
        assert left.items() < kept.items(), name
        kept = left
    assert len(set(kept.values())) == len(kept)
    items = [r.text for r in table(spark, sf0001, "benchmark").collect() if r.text]
    assert not [i for i, text in kept.items() if any(item in text for item in items)]
    pieces = pack(spark, docs, sf0001).collect()
    assert {p.doc_id for p in pieces} == set(kept)
