"""Mix documents so that domains reach target shares of the tokens.

A classifier learned from labelled documents gives each document a soft membership in
every domain.  Projected-gradient least squares then finds a rate for each document,
how often it is to be used, so that the expected tokens of each domain match the
targets.  A round's gradient needs only sums over the domains, which Spark computes.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidlake.llm.sums import sum_arrays
from vidlake.llm.tokenizing import text_encoder
from vidlake.llm.words import chunks
from vidlake.session import fresh_work_dir

BUCKETS = 1 << 13
EVIDENCE = 60.0  # character trigrams that a text's average counts for, which keeps memberships soft
SAMPLE_ROWS = 8_000  # labelled documents used for the fit, at most
ROUNDS = 40
MOST_GAP = 0.01


class Mix(NamedTuple):
    """``steps`` moves a document's rate away from one, by its memberships; ``reached`` holds the domains' token shares."""

    classifier: np.ndarray
    steps: np.ndarray
    least_rate: float
    reached: Mapping[str, float] = {}


def trigrams(text: str | None) -> np.ndarray:
    """Hashed byte trigrams of a text in lower case."""
    data = np.frombuffer((text or "").lower().encode("utf-8", "replace"), np.uint8).astype(np.uint16)
    return (data[:-2] * np.uint16(961) + data[1:-1] * np.uint16(31) + data[2:]) & np.uint16(BUCKETS - 1)


def memberships(classifier: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Posterior of each domain for each text; texts of under three bytes get the domains' prior."""
    scores = np.empty((len(texts), classifier.shape[1]))
    weights = np.ascontiguousarray(classifier[:-1].T)
    for row, text in enumerate(texts.to_pylist()):
        found = trigrams(text)
        scores[row] = weights @ np.bincount(found, minlength=BUCKETS).astype(float) * (EVIDENCE / max(1, len(found)))
    scores += classifier[-1]
    likely = np.exp(scores - scores.max(1, keepdims=True))
    return likely / likely.sum(1, keepdims=True)


def fit_classifier(docs: DataFrame, domain: str, domains: list[str], sample_rows: int = SAMPLE_ROWS) -> np.ndarray:
    """Log-probabilities of trigrams by domain, and the prior as last row, from rows labelled in column ``domain``.

    At most ``sample_rows`` labelled documents are used, chosen by a hash of the id.
    """
    labelled = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(domain).cast("string").alias("domain")).where(F.col("domain").isin(domains)).dropna()
    sample = F.broadcast(labelled.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(domain).cast("string").alias("domain"), F.col("text").cast("string").alias("text"))
    rows = rows.where(F.col("domain").isin(domains)).join(sample, "doc_id").select("domain", "text")

    def count(batch: pa.RecordBatch) -> np.ndarray:
        total = np.zeros((BUCKETS + 1, len(domains)))
        for name, text in zip(batch.column("domain").to_pylist(), batch.column("text").to_pylist(), strict=True):
            total[:-1, domains.index(name)] += np.bincount(trigrams(text), minlength=BUCKETS)
            total[-1, domains.index(name)] += 1
        return total.ravel()

    counts = sum_arrays(rows, count)
    counts = np.zeros((BUCKETS + 1, len(domains))) if counts is None else counts.reshape(BUCKETS + 1, len(domains))
    smooth = counts[:-1] + 0.5
    return np.log(np.vstack((smooth / smooth.sum(0), (counts[-1] + 1) / (counts[-1] + 1).sum())))


def rates(members: np.ndarray, mix: Mix) -> np.ndarray:
    return np.maximum(mix.least_rate, 1 - members @ mix.steps)


def fit_mix(spark: SparkSession, docs: DataFrame, domain: str, targets: Mapping[str, float], tokenizer_path: str, least_rate: float = 0.0, tokens: float | None = None) -> tuple[Mix, DataFrame]:
    """Fit document rates of ``least_rate`` or more for target token shares ``targets`` by domain.

    ``tokens`` is the size of the mixed corpus; by default it is the smallest for which
    no domain has to lose tokens.  Returns the fit and, for each row of ``docs``
    (doc_id, text and column ``domain``), doc_id, n_tokens and members.  Targets that the
    documents can't reach, such as a language that none is in, give a warning, and the fit
    says what is reached.  Null texts have no tokens; rows of unknown domain take part by their text alone.
    """
    domains = sorted(targets)
    shares = np.array([targets[d] for d in domains], float) / sum(targets.values())
    classifier = fit_classifier(docs, domain, domains)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_path)
        for chunk in chunks(batches, "text"):
            sizes = encoder.count(chunk.column("text"))
            members = memberships(classifier, chunk.column("text"))
            yield pa.RecordBatch.from_arrays([chunk.column("doc_id"), pa.array(sizes), pa.array(members.tolist(), pa.list_(pa.float64()))], ["doc_id", "n_tokens", "members"])

    path = fresh_work_dir(spark, "memberships")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows.mapInArrow(describe, "doc_id long, n_tokens long, members array<double>").write.parquet(path)
    described = spark.read.schema("doc_id long, n_tokens long, members array<double>").parquet(path)

    mix = Mix(classifier, np.zeros(len(domains)), least_rate)
    wanted = None
    for _ in range(ROUNDS):

        def gradient(batch: pa.RecordBatch, mix: Mix = mix) -> np.ndarray:
            members = np.array(batch.column("members").to_pylist())
            weights = batch.column("n_tokens").to_numpy() * 1.0
            current = rates(members, mix)
            free = weights * (current > mix.least_rate) if mix.steps.any() else weights
            return np.concatenate(((members.T @ (weights * current)), ((members.T * free) @ members).ravel()))

        sums = sum_arrays(described.select("n_tokens", "members"), gradient)
        if sums is None or not sums[: len(domains)].sum():
            break
        mix = mix._replace(reached=dict(zip(domains, (sums[: len(domains)] / sums[: len(domains)].sum()).tolist())))
        reached, curvature = sums[: len(domains)], sums[len(domains) :].reshape(len(domains), -1)
        if wanted is None:
            wanted = shares * (tokens or (reached / np.maximum(shares, 1e-9)).max())
        if np.abs(reached - wanted).max() <= 1e-6 * wanted.sum():
            break
        scale = np.trace(curvature) / len(domains) + 1e-9
        mix = mix._replace(steps=mix.steps + np.linalg.solve(curvature + 1e-6 * scale * np.eye(len(domains)), reached - wanted))
    missed = {d: round(r, 4) for (d, r), share in zip(mix.reached.items(), shares, strict=False) if abs(r - share) > MOST_GAP}
    if missed:
        warnings.warn(f"target shares not reached, only {missed}", stacklevel=2)
    return mix, described


def copies(rate: np.ndarray, doc_ids: pa.Array) -> np.ndarray:
    """Whole copies for each rate: rounded up for as many documents as its fraction says, by a hash of the id."""
    ids = np.array([i or 0 for i in doc_ids.to_pylist()], np.int64).view(np.uint64)
    chance = ((ids + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(11)) / float(1 << 53)
    return np.floor(rate + chance).astype(np.int64)


def document_rates(described: DataFrame, mix: Mix) -> DataFrame:
    """doc_id, n_tokens, members, rate and n_copies for rows that ``fit_mix`` described."""

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = rates(np.array(batch.column("members").to_pylist()), mix)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found), pa.array(copies(found, batch.column("doc_id")))], [*batch.schema.names, "rate", "n_copies"])

    return described.mapInArrow(rate, "doc_id long, n_tokens long, members array<double>, rate double, n_copies long")


def mixed_documents(docs: DataFrame, mix: Mix) -> DataFrame:
    """Rows of ``docs``, with all their columns, each as often as its rate says."""

    def repeat(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, "text"):
            times = copies(rates(memberships(mix.classifier, chunk.column("text")), mix), chunk.column("doc_id"))
            for k in range(int(times.max(initial=0))):  # no batch grows beyond its input
                yield chunk.filter(pa.array(times > k))

    return docs.mapInArrow(repeat, docs.schema)
