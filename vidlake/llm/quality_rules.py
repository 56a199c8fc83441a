"""Quality rules with a ledger: every rule is evaluated once per document.

The ledger keeps the measurements and one bit for each failed rule.  A policy is a
named set of rules, so a new version, or the effect of leaving a rule out, comes
from the stored bits without reading a text again.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidlake.llm.words import chunks, split_words

SYMBOLS = "#*$%&|<>"

# Each rule is the SQL condition under which a document fails it; the order gives the bits.
RULES = {
    "few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "duplicate_lines": "2 * n_dup_lines > n_lines and n_dup_lines > 2",
    "shouting": "10 * n_upper_words > 3 * n_words",
    "few_letters": "10 * n_letter_words < 7 * n_words",
    "word_length": "word_chars < 2 * n_words or word_chars > 20 * n_words",
}
BASE_RULES = ("few_words", "repeated_phrases")

POLICIES = {
    "base": BASE_RULES,
    "v1": tuple(RULES),
}

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper_words", "n_letter_words")


def repeated_window_words(codes: np.ndarray, width: int = 3) -> int:
    """Words that lie in a ``width``-word window found twice or more."""
    if len(codes) <= width:
        return 0
    windows = codes[: len(codes) - width + 1].astype(np.int64)
    for step in range(1, width):
        known, windows = np.unique(windows, return_inverse=True)
        following = codes[step : len(codes) - width + 1 + step].astype(np.int64)
        windows = windows * (int(codes.max()) + 1) + following
    _, places, counts = np.unique(windows, return_inverse=True, return_counts=True)
    twice = counts[places] > 1
    covered = np.zeros(len(codes), bool)
    for step in range(width):
        covered[step : len(twice) + step] |= twice
    return int(covered.sum())


def duplicate_lines(text: str) -> tuple[int, int]:
    """Lines with a word, and how many of them equal an earlier one."""
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    return len(lines), len(lines) - len(set(lines))


def measure(docs: DataFrame) -> DataFrame:
    """Measurements of ``docs`` (doc_id, text); a null text has no words and no lines."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, "text"):
            texts = pc.fill_null(chunk.column("text"), "")
            codes, starts, vocabulary = split_words(texts)
            per_word = np.array([(len(w), sum(map(w.count, SYMBOLS)), w.isupper() and len(w) > 1, any(map(str.isalpha, w))) for w in vocabulary], np.int64)
            sums = np.concatenate((np.zeros((1, 4), np.int64), np.cumsum(per_word.reshape(-1, 4)[codes], axis=0)))
            chars, symbols, upper, letters = (sums[starts[1:]] - sums[starts[:-1]]).T
            repeats = [repeated_window_words(codes[a:b]) for a, b in zip(starts[:-1], starts[1:], strict=True)]
            lines, same = zip(*map(duplicate_lines, texts.to_pylist()), strict=True)
            columns = (np.diff(starts), chars, symbols, same, repeats, lines, upper, letters)
            yield pa.RecordBatch.from_arrays([chunk.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns)], ["doc_id", *_COUNTS])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(count, "doc_id long, " + ", ".join(f"{c} long" for c in _COUNTS))


def rule_ledger(docs: DataFrame, rules: Mapping[str, str] = RULES) -> DataFrame:
    """One row per row of ``docs`` with its measurements and ``failed``, a bit for each failed rule."""
    bits = [F.when(F.expr(condition), F.lit(1 << k)).otherwise(F.lit(0)).cast("long") for k, condition in enumerate(rules.values())]
    mask = bits[0]
    for bit in bits[1:]:
        mask = mask.bitwiseOR(bit)
    return measure(docs).withColumn("failed", mask)


def policy_mask(names: tuple[str, ...], rules: Mapping[str, str] = RULES) -> int:
    """The bits of the named rules."""
    return sum(1 << list(rules).index(name) for name in names)


def passes(names: tuple[str, ...], failed: str = "failed") -> Column:
    """Whether a ledger row passes a policy made of the named rules."""
    return F.col(failed).bitwiseAND(F.lit(policy_mask(names)).cast("long")) == 0


def ablation(ledger: DataFrame, policy: str = "v1") -> DataFrame:
    """For each rule of a policy: documents that fail it, that only it rejects, and kept without it."""
    masks = ledger.groupBy("failed").agg(F.count("*").alias("n"))  # at most one row for each set of rules
    whole = policy_mask(POLICIES[policy])
    rules = F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(policy_mask((r,))).cast("long").alias("bit")) for r in POLICIES[policy])))
    each = masks.select("failed", "n", rules.alias("r")).select("failed", "n", "r.rule", "r.bit")
    rest = F.col("failed").bitwiseAND(F.lit(whole).cast("long").bitwiseXOR(F.col("bit"))) == 0
    fails = F.col("failed").bitwiseAND(F.col("bit")) != 0
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))
    return each.groupBy("rule").agg(total(fails).alias("failed"), total(fails & rest).alias("only_this"), total(rest).alias("kept_without"))
