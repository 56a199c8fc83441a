"""The operators applied to a folder of Parquet tables, with production parameters.

Each function takes (spark, data_dir) and covers every row of its table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vidlake.llm import decontamination, html_text, mixing, phrases, quality_model, quality_rules, repeats, secrets, simhash, token_counts, token_files, url_reputation
from vidlake.llm.url_reputation import Rule
from vidlake.session import fresh_work_dir

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
SEPARATOR_ID = 49407  # the tokenizer's end-of-text id, which no text encodes to
GOOD_SCORE = 0.7
BEST_PHRASES = 2_000
LANGUAGE_SHARES = {"en": 0.60, "de": 0.15, "fr": 0.15, "es": 0.10}
TITLE_LENGTH = 60  # page titles are cut there
# Words of host names whose pages count as labelled bad.
UNWANTED_WORDS = ("ads", "adult", "bet", "bets", "casino", "pills", "poker", "porn", "spam", "xxx")
URL_RULES = (
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
)


def tokenizer_path() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names, which every machine must have."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Documents that no model learns from: a quarter, by a checksum of the id."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2, F.lit(False))


def quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "labels").where(~held_out()).select("doc_id", F.col("quality").alias("label"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents, one row per document and item."""
    return decontamination.find_leaks(spark, table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token-id files and describe each from what the files hold."""
    path = fresh_work_dir(spark, "token-files")
    token_files.write_token_files(table(spark, data_dir, "documents"), path, tokenizer_path(), END_ID)
    return token_files.read_documents(spark, path)


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements, failed rules and verdict of the current quality policy for each document."""
    ledger = quality_rules.rule_ledger(table(spark, data_dir, "documents"))
    base = quality_rules.passes(quality_rules.POLICIES["base"])
    kept = base & quality_rules.passes(quality_rules.POLICIES["v1"])
    measured = ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return ledger.select(*measured, (~base).alias("base_failed"), kept.alias("kept"), F.col("failed").alias("failed_rules"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    found = simhash.near_duplicates(spark, table(spark, data_dir, "documents"), shingle_words=3, radius=2)
    return found.select("doc_id", "fingerprint", "component_id")


def flat_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as flat token files and count each one's tokens by its separator."""
    path = fresh_work_dir(spark, "flat-tokens")
    token_counts.write_flat_tokens(table(spark, data_dir, "documents"), path, tokenizer_path(), SEPARATOR_ID)
    return token_counts.document_token_counts(spark, path, SEPARATOR_ID)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secret spans of each document; a source is an owner and each document a repository."""
    return secrets.scan_secrets(spark, table(spark, data_dir, "documents"), owner="source", repository="doc_id")


def language_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often to use each document for the target language shares."""
    fitted, described = mixing.fit_mix(spark, table(spark, data_dir, "documents"), "lang", LANGUAGE_SHARES, tokenizer_path())
    return mixing.document_rates(described, fitted)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 400 bytes that occur elsewhere."""
    return repeats.remove_repeats(spark, table(spark, data_dir, "documents"), length=400)


def quality_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of each document."""
    docs = table(spark, data_dir, "documents")
    model = quality_model.fit_quality_model(docs, quality_labels(spark, data_dir))
    scored = quality_model.score_documents(docs, model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of each web page."""
    return html_text.extract_text(spark, table(spark, data_dir, "pages"))


def common_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrases.collocations(spark, table(spark, data_dir, "documents"), BEST_PHRASES)


def labelled_page_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled and bad pages per host and title: (host, n, bad).

    Pages of a host with an unwanted word in its name are bad.  Any other page is labelled if its title
    is how a labelled document begins, and bad if most such documents are of low quality or toxic.
    """
    labels = table(spark, data_dir, "labels").select("doc_id", ((F.col("quality") == 0) | (F.col("toxic") == 1)).cast("double").alias("bad"))
    openings = table(spark, data_dir, "documents").select("doc_id", _one_line(F.substring("text", 1, TITLE_LENGTH)).alias("title"))
    openings = openings.join(labels.dropna(), "doc_id").where("title != ''").groupBy("title").agg((F.avg("bad") > 0.5).cast("long").alias("bad"))
    title = _one_line(F.regexp_extract("html", r"(?i)<title[^>]*>([^<]*)", 1))
    pages = table(spark, data_dir, "pages").select(url_reputation.host_of(F.col("url")).alias("host"), title.alias("title"))
    unwanted = F.arrays_overlap(F.split("host", r"[.-]"), F.array(*map(F.lit, UNWANTED_WORDS)))
    pages = pages.groupBy("host", F.when(~unwanted, F.col("title")).alias("title"), unwanted.alias("unwanted")).agg(F.count("*").alias("n"))
    known = pages.where("not unwanted").join(openings, "title").select("host", "n", (F.col("n") * F.col("bad")).alias("bad"))
    return known.union(pages.where("unwanted").select("host", "n", "n"))


def _one_line(text: Column) -> Column:
    return F.trim(F.regexp_replace(text, r"\s+", " "))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to keep each web page by its URL."""
    return url_reputation.judge_urls(table(spark, data_dir, "pages"), URL_RULES, labelled_page_outcomes(spark, data_dir))
