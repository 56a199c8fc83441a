"""From raw documents to token files: filter, de-duplicate, decontaminate, mix, encode.

Every stage takes (spark, docs, data_dir) and works on all rows that the one before
it kept; ``run`` writes each stage's rows to the shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vidlake.llm import decontamination, mixing, quality_model, queries, simhash, token_files
from vidlake.session import fresh_work_dir


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = quality_model.fit_quality_model(docs, queries.quality_labels(spark, data_dir))
    return quality_model.keep_good_documents(docs, model, queries.GOOD_SCORE)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.first_of_each_group(spark, docs, shingle_words=3, radius=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    return decontamination.without_leaks(spark, docs, queries.table(spark, data_dir, "benchmark"))


def mix_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents of languages that are short of their target share; none is left out."""
    fitted, _ = mixing.fit_mix(spark, docs, "lang", queries.LANGUAGE_SHARES, queries.tokenizer_path(), least_rate=1.0)
    return mixing.mixed_documents(docs, fitted)


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the token files and return each document's place in them."""
    path = fresh_work_dir(spark, "token-files")
    token_files.write_token_files(docs, path, queries.tokenizer_path(), queries.END_ID)
    return token_files.read_documents(spark, path)


STAGES = [
    ("quality classifier", filter_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("language mix", mix_languages),
    ("token files", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the last one's rows."""
    docs = queries.table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = fresh_work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
