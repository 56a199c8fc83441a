"""Phrase mining against a plain count on small made-up texts."""

import re
from collections import Counter, defaultdict
from string import ascii_lowercase, ascii_uppercase

import pytest

from tests.llm.builders import ODD, prose
from vidlake.llm import phrases


def _expected(rows, most, support):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    found = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= support}
        scored = []
        for phrase, a in frequent.items():
            around = [b for p, b in frequent.items() if len(p) > len(phrase) and phrase in (p[:2], p[1:])]
            if any(100 * b >= 50 * a for b in around):
                continue
            score, k = min((1_000_000 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase)))
            scored.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:most], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(found)


@pytest.mark.parametrize("most", [5, 1_000])
def test_phrases_equal_a_plain_count(spark, most):
    rows = [("en" if i % 3 else None, prose(i, 400)) for i in range(12)] + [("x", t) for _, t in ODD]
    rows += [("en", "É Été. ÉTÉ a\tb\vA b\r a  B"), ("", "a b " * 9), ("few", "only once"), (None, None)]
    docs = spark.createDataFrame([(lang, text, "clash") for lang, text in rows], "lang string, text string, phrase string").repartition(7)
    found = phrases.collocations(spark, docs, most, filter_bits=12)
    assert sorted(map(tuple, found.collect())) == _expected(rows, most, 10)


def test_a_full_filter_loses_nothing(spark):
    rows = [("en", prose(i, 300)) for i in range(6)]
    docs = spark.createDataFrame(rows, "lang string, text string")
    assert sorted(map(tuple, phrases.collocations(spark, docs, 50, support=3, shards=2, filter_bits=7).collect())) == _expected(rows, 50, 3)


def test_products_beyond_64_bits_are_exact(spark):
    many = 3_000_000_019
    counts = spark.createDataFrame([("en", 2, "a b", many), ("en", 1, "a", many + 7), ("en", 1, "b", many + 9)], "lang string, size int, phrase string, f long")
    row = phrases._scored(counts.where("size = 2"), counts).first()
    assert row.score == 1_000_000 * many * many // ((many + 7) * (many + 9))


def test_no_documents_no_phrases(spark):
    assert phrases.collocations(spark, spark.createDataFrame([], "lang string, text string"), 10, filter_bits=10).count() == 0
