"""The chained stages and the queries' own rules on the smallest sample tables."""

import re
import zlib

import corpus_pipeline
from tests.conftest import data_root
from vidlake.llm import queries


def test_stages_hand_on_documents_and_end_in_token_places(spark):
    data_dir = f"{data_root()}/sf0.001"
    docs = queries.table(spark, data_dir, "documents")
    columns, before = docs.columns, docs.count()
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, data_dir).persist()
        kept[name] = docs.count()
        assert docs.columns == columns and 0 < kept[name] <= before
        before = kept[name]
    leaks = {r.doc_id for r in queries.benchmark_leaks(spark, data_dir).collect()}
    assert leaks and not leaks & {r.doc_id for r in docs.select("doc_id").collect()}
    rows = corpus_pipeline.run(spark, data_dir).orderBy("start").collect()
    assert len(rows) >= before and [r.start for r in rows[1:]] == [r.start + r.n_tokens for r in rows[:-1]]


def test_held_out_documents_and_verdicts_follow_their_rules(spark):
    data_dir = f"{data_root()}/sf0.001"
    texts = {r.doc_id: r.text or "" for r in queries.table(spark, data_dir, "documents").collect()}
    scored = queries.quality_predictions(spark, data_dir).collect()
    assert {r.doc_id for r in scored} == set(texts)
    for r in scored:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and r.predicted == (r.score >= 0.7)
    for r in queries.rule_verdicts(spark, data_dir).collect():
        words = re.findall(r"[^ \t-\r]+", texts[r.doc_id])
        assert r.n_words == len(words) and r.base_failed == (len(words) < 50 or 100 * r.n_repeat_words > 50 * len(words))
        assert not (r.base_failed and r.kept)
