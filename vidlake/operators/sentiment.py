"""Binary sentiment model over short texts, trained and applied with Spark ML.

Texts are lower-cased and split into word tokens (emoji and non-Latin words
included) and hashed into a sparse term-frequency vector.  An L1-regularised
logistic regression then keeps the few words that carry sentiment and ignores
the filler, which generalises well from small labelled sets.  Training,
scoring and evaluation all run as Spark jobs.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidlake.functions.parsing import utc_day

POSITIVE_LABEL = 4


def labelled_examples(texts: DataFrame) -> DataFrame:
    """Distinct labelled rows with a 0/1 ``label`` (positive label 4, all else 0)."""
    rows = texts.distinct()
    return rows.withColumn("label", F.when(F.col("target") == POSITIVE_LABEL, 1).otherwise(0).cast("int"))


def held_out(examples: DataFrame, folds: int = 5) -> tuple[DataFrame, DataFrame]:
    """(training rows, test rows): ids divisible by ``folds`` are held out."""
    test = F.pmod(F.col("id"), F.lit(folds)) == 0
    return examples.where(~test), examples.where(test)


def sentiment_pipeline(num_features: int = 1 << 16, reg: float = 0.02) -> Pipeline:
    return Pipeline(stages=[
        SQLTransformer(statement="SELECT *, coalesce(text, '') AS _text FROM __THIS__"),
        RegexTokenizer(inputCol="_text", outputCol="_words", pattern=r"[\s\p{Punct}]+", toLowercase=True),
        HashingTF(inputCol="_words", outputCol="features", numFeatures=num_features),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, elasticNetParam=1.0, maxIter=50),
    ])


def train(examples: DataFrame) -> PipelineModel:
    return sentiment_pipeline().fit(examples.withColumn("label", F.col("label").cast("double")))


def predict(model: PipelineModel, rows: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns plus ``probability`` of the positive class and a 0/1 ``prediction``."""
    scored = model.transform(rows)
    p = vector_to_array(F.col("probability"))[1]
    return scored.select(*keep, p.alias("probability")).withColumn(
        "prediction", (F.col("probability") >= 0.5).cast("int")
    )


def accuracy(predictions: DataFrame) -> float:
    row = predictions.agg(F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("a")).first()
    return float(row["a"]) if row["a"] is not None else float("nan")


def comment_sentiment_by_video_day(model: PipelineModel, comments: DataFrame) -> DataFrame:
    """Score comments and summarise per video and posting day (UTC)."""
    rows = comments.where(F.col("video_id").isNotNull() & F.col("published_at").isNotNull())
    scored = predict(model, rows, ["video_id", "published_at"])
    per_day = scored.groupBy("video_id", utc_day("published_at").alias("posted_date")).agg(
        F.count(F.lit(1)).alias("comments"),
        F.sum("prediction").cast("bigint").alias("positive"),
        F.avg("probability").alias("mean_probability"),
    )
    return per_day.withColumn("positive_share", F.col("positive") / F.col("comments"))
