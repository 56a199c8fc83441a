"""Empty tables, very long texts, and letters, class names and values that are easily taken for something else.

All pages and credentials here are made up for the tests.
"""

import os
import time
import unicodedata
from string import ascii_letters, digits

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.builders import documents, prose
from vidlake.llm import decontamination, html_text, mixing, quality_model, queries, secrets
from vidlake.llm.tokenizing import TextEncoder

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long", "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string", "pages": "page_id long, url string, html string",
}
QUERIES = (
    queries.benchmark_leaks, queries.token_file_digests, queries.rule_verdicts, queries.near_duplicate_groups, queries.flat_token_counts, queries.document_secrets,
    queries.language_mix, queries.repeated_passages, queries.quality_predictions, queries.page_texts, queries.common_phrases, queries.url_verdicts,
)


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name, schema in TABLES.items():
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_empty_tables_give_no_rows(spark, empty_tables, query):
    assert query(spark, empty_tables).count() == 0


def test_every_letter_before_punctuation_is_encoded_as_in_the_whole_text():
    """Some letters decompose into a mark at their end, which joins the comma behind it."""
    encoder = TextEncoder(TOKENIZER)
    letters = [c for c in map(chr, range(0x3000)) if unicodedata.category(c).startswith("L")]
    texts = [f"wo{c}{mark} {c}{mark} x{c}" for c in letters for mark in ",."]
    ids, starts = encoder.encode(pa.array(texts))
    expected = [e.ids for e in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    wrong = [t for t, a, b, e in zip(texts, starts[:-1], starts[1:], expected) if ids[a:b].tolist() != e]
    assert wrong == []


def test_statistics_don_t_depend_on_where_a_text_is_cut(monkeypatch):
    texts = pa.array(["", prose(1, 500), None, "One two two.", prose(2, 90), ""])
    whole = quality_model.text_statistics(texts)
    monkeypatch.setattr(quality_model, "_PIECE_WORDS", 7)
    assert np.allclose(quality_model.text_statistics(texts), whole)
    assert np.allclose(quality_model.text_statistics(texts.slice(3, 1)), whole[3])


def test_many_secrets_in_one_text_take_time_in_proportion():
    alphabet = ascii_letters + digits
    text = " ".join("".join(alphabet[(i * 7 + k * k * 13 + i * k) % 62] for k in range(32)) for i in range(60_000))
    begin = time.perf_counter()
    assert len(secrets.find_candidates(text)) > 10_000
    assert time.perf_counter() - begin < 20


def test_values_in_many_documents_are_reported_with_their_spread(spark):
    token = "ghp_" + "aB3dE5fG7hJ9kL1mN2pQ"
    rows = documents(spark, [(i, f"use {token} here") for i in range(30)])
    found = secrets.scan_secrets(spark, rows, owner="fingerprint", repository="doc_id").collect()
    assert {(r.spans, tuple(r.owners), tuple(r.repositories), r.n_copied) for r in found} == {("marked:4:28", (1,), (30,), 1)}


@pytest.mark.parametrize("name", ["no-sidebar", "with-sidebar", "has-comments", "main-content header", "sidebar"])
def test_a_wrapper_with_most_of_the_text_is_kept_whatever_its_class(name):
    for wrapper in ("div", "article"):
        html = f'<body><nav>Home</nav><{wrapper} class="{name}"><p>{prose(3, 60)}</p></{wrapper}><div class="post-comments">Nice!</div></body>'
        assert html_text.main_text(html, frozenset()) == " ".join(prose(3, 60).split())


def test_headings_that_articles_share_stay(spark):
    shares = '<div><a href="/s">Share this page</a></div>'
    pages = [(i, f"http://food.example/{i}", f"<article><h1>{prose(i, 4)}</h1><p>{prose(i + 50, 60)}</p><h2>Ingredients</h2><p>{prose(i + 90, 20)}</p>{shares}</article>") for i in range(12)]
    texts = [r.text for r in html_text.extract_text(spark, spark.createDataFrame(pages, "page_id long, url string, html string")).collect()]
    assert all("\nIngredients\n" in t and "Share this" not in t for t in texts)


def test_edited_passages_within_the_limit_are_found(spark):
    """One word in sixty replaced leaves a similarity above 0.8."""
    items = [(i, prose(i, 60)) for i in range(40)]
    edited = [(i, f"{prose(500 + i, 80)} {' '.join(w if k != 30 else 'zebra' for k, w in enumerate(t.split()))} {prose(700 + i, 40)}") for i, t in items]
    found = decontamination.find_leaks(spark, documents(spark, edited), spark.createDataFrame(items, "item_id int, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} >= {(i, i) for i, _ in items}


def test_items_at_both_ends_of_a_long_text_are_found():
    items = [prose(1, 30), prose(2, 30)]
    text = f"{items[0]} {' '.join(f'w{i}' for i in range(400_000))} {items[1]}"
    found = decontamination.BenchmarkIndex(items).leaks(pa.array([text]))
    assert [(item, similarity) for _, item, similarity, _ in found] == [(0, 1.0), (1, 1.0)]


def test_targets_out_of_reach_are_reported(spark):
    docs = spark.createDataFrame([(i, prose(i, 100), "en") for i in range(20)], "doc_id long, text string, lang string")
    with pytest.warns(UserWarning, match="not reached"):
        mix, _ = mixing.fit_mix(spark, docs, "lang", {"en": 0.5, "de": 0.5}, TOKENIZER)
    assert mix.reached["en"] > 0.9
