"""Secrets in texts, with the spread of each value over the corpus.

Patterns find candidates; counting the distinct owners and repositories of each
value then tells an example that is copied everywhere from a credential that one owner
uses.  Every span is reported, those of widely copied values too, with these counts beside it.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidlake.llm.words import chunks
from vidlake.session import fresh_work_dir

ASSIGN = re.compile(r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ASSIGN_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
# Looser candidates: private key blocks, prefixed service keys, signed web tokens, and long mixed strings.
# A block reaches to its end line unless prose lies between; a cut one to the end of its base64 text.
KEY_BLOCK = re.compile(
    r"""-----BEGIN\ [A-Z ]*PRIVATE\ KEY-----
    (?:(?:(?!-----(?:BEGIN|END)\ |\b[a-z]{1,12}\ [a-z]{1,12}\ ).)*+-----END\ [A-Z ]*PRIVATE\ KEY-----
    |(?:BREAK(?:(?:Proc-Type|DEK-Info):[^\n\\]*+|[A-Za-z0-9+/]{16,}+={0,2}(?:BREAK[A-Za-z0-9+/]{1,15}={1,2}(?!\w))?))*+)""".replace("BREAK", r"(?:\\+[nrt]|[^A-Za-z0-9/=\\-])*+"),
    re.VERBOSE | re.DOTALL,
)
MARKED = re.compile(r"\b(?:gh[pousr]_|glpat-|xox[abprs]-|sk[-_]|AIza|eyJ)[A-Za-z0-9_.-]{16,}")
MIXED = re.compile(r"[A-Za-z0-9+/_=-]{24,}")
KINDS = ("assign", "access", "hex", "marked", "mixed")
MIXED_BITS = 4.0  # Shannon entropy a character; words and paths have less


def _random_looking(value: str) -> bool:
    if not (re.search(r"\d", value) and re.search("[a-z]", value) and re.search("[A-Z]", value)):
        return False
    return -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values()) >= MIXED_BITS


def _key_body(block: str) -> str:
    """Letters and digits of a private key, however its lines are broken or quoted; the block itself if it has none."""
    return re.sub(r"-----(?:BEGIN|END) [A-Z ]*-----|\\+[nrt]|[\W_]", "", block) or block


def find_candidates(text: str) -> list[tuple[int, int, int, int]]:
    """(start, kind, end, hash of the value) of all candidates, by start and then kind."""
    found = []
    lowered = text.lower()
    if any(name in lowered for name in ASSIGN_NAMES):
        found += [(m.start(), 0, m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= 18]
    found += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
    # A plain pattern may match within a key, which is reported all the same.
    blocks = [(m.start(), 3, m.end(), _key_body(m[0])) for m in KEY_BLOCK.finditer(text)] if "PRIVATE KEY-----" in text else []
    found += blocks
    taken = bytearray(len(text))  # marks the characters of all spans, so that a further one is checked in one look
    for start, _, end, _ in found:
        taken[start:end] = b"\1" * (end - start)
    for kind, pattern in ((3, MARKED), (4, MIXED)):
        for m in pattern.finditer(text):
            if (kind == 3 or _random_looking(m[0])) and taken.find(1, *m.span()) < 0:
                taken[m.start() : m.end()] = b"\1" * (m.end() - m.start())
                found.append((m.start(), kind, m.end(), m[0]))
    return [(start, kind, end, xxhash.xxh64_intdigest(value) - (1 << 63)) for start, kind, end, value in sorted(found)]


def join_spans(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def scan_secrets(spark: SparkSession, docs: DataFrame, owner: str, repository: str, most_owners: int = 2, most_repositories: int = 20) -> DataFrame:
    """Secret spans of every row of ``docs`` (doc_id, text and the two columns named).

    Returns doc_id, n_assign, n_access, n_hex, base_sha256 (digest of the plain
    patterns' spans), spans (``kind:start:end`` in code points), owners and repositories (how many have the value of each span, in the
    same order), n_specific and n_copied: values that at most ``most_owners``
    owners have in at most ``most_repositories`` repositories, and the others.  A null
    text has no spans; rows without an owner or repository count as one unnamed owner each.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, "text"):
            found = [find_candidates(text or "") for text in chunk.column("text").to_pylist()]
            rows = [[{"start": s, "kind": k, "end": e, "value": v} for s, k, e, v in spans] for spans in found]
            counts = [pa.array([sum(k == kind for _, k, _, _ in spans) for spans in found], pa.int64()) for kind in range(3)]
            digests = [hashlib.sha256(join_spans([(s, k, e) for s, k, e, _ in spans if k < 3]).encode()).hexdigest() for spans in found]
            kept = [chunk.column(c) for c in ("doc_id", "owner", "repository")]
            yield pa.RecordBatch.from_arrays([*kept, *counts, pa.array(digests), pa.array(rows, _SPANS)], [*kept_names, "n_assign", "n_access", "n_hex", "base_sha256", "found"])

    kept_names = ["doc_id", "owner", "repository"]
    named = lambda c, name: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), named(owner, "owner"), named(repository, "repository"), F.col("text").cast("string").alias("text"))
    schema = "doc_id long, owner string, repository string, n_assign long, n_access long, n_hex long, base_sha256 string, found array<struct<start: long, kind: int, end: long, value: long>>"
    path = fresh_work_dir(spark, "secret-candidates")
    # The written rows keep their numbers below, whatever happens to the tasks that read them.
    rows.mapInArrow(scan, schema).withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    scanned = spark.read.parquet(path)

    each = scanned.select("row", "owner", "repository", F.explode("found").alias("f")).select("row", "owner", "repository", "f.*")
    spread = each.groupBy("value", "owner", "repository").agg(F.count("*")).groupBy("value", "owner").agg(F.count("*").alias("repositories"))
    spread = spread.groupBy("value").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
    judged = each.drop("owner", "repository").join(spread, "value").withColumn("copied", (F.col("owners") > most_owners) | (F.col("repositories") > most_repositories))
    spans = judged.groupBy("row").agg(
        F.array_sort(F.collect_list(F.struct("start", "kind", "end", "owners", "repositories"))).alias("reported"),
        F.count(F.when(~F.col("copied"), 1)).alias("n_specific"),
        F.count(F.when(F.col("copied"), 1)).alias("n_copied"),
    )
    kinds = F.array(*map(F.lit, KINDS))
    name = lambda s: F.concat_ws(":", F.element_at(kinds, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))
    return scanned.join(spans, "row", "left").select(
        "doc_id", "n_assign", "n_access", "n_hex", "base_sha256",
        F.coalesce(F.array_join(F.transform("reported", name), ","), F.lit("")).alias("spans"),
        *(F.coalesce(F.col("reported")[c], F.array().cast("array<long>")).alias(c) for c in ("owners", "repositories")),
        *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_specific", "n_copied")),
    )


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64()), ("value", pa.int64())]))
