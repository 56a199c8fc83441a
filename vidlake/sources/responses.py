"""API responses as the JSON documents that the platform returned.

A landed document carries what was asked for (``endpoint``, ``request_key``, ``page_no``,
``page_token``, ``snapshot_date``) and the response's text (``document``).  Ingesting turns
documents into page rows of the shape that :mod:`vidlake.sources.pages` and the daily jobs
read.  A document without a list of items, such as a cut-off or an error reply, is kept aside with its text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidlake.functions.codec import is_json_object
from vidlake.session import path_exists
from vidlake.sources.pages import ENDPOINT_TABLES

DOCUMENT_SCHEMA = "endpoint string, request_key string, page_no int, page_token string, snapshot_date date, document string"

# Fields of an item per endpoint, named and nested as the platform returns them.
ITEM_FIELDS = {
    "channels": """id: string,
        snippet: struct<title: string, description: string, publishedAt: string, country: string>,
        statistics: struct<viewCount: string, subscriberCount: string, hiddenSubscriberCount: boolean, videoCount: string>,
        contentDetails: struct<relatedPlaylists: struct<uploads: string>>""",
    "playlist_items": """snippet: struct<publishedAt: string, title: string, position: int,
        resourceId: struct<kind: string, videoId: string>>""",
    "videos": """id: string,
        snippet: struct<publishedAt: string, channelId: string, title: string, description: string>,
        statistics: struct<viewCount: string, likeCount: string, commentCount: string>""",
    "comment_threads": """id: string,
        snippet: struct<videoId: string,
            topLevelComment: struct<id: string, snippet: struct<authorDisplayName: string, textDisplay: string,
                publishedAt: string, updatedAt: string, likeCount: bigint>>,
            totalReplyCount: bigint>""",
}
PAGE_COLUMNS = ["request_key", "page_no", "page_token", "next_page_token", "items", "snapshot_date"]


def parse_responses(documents: DataFrame, endpoint: str) -> DataFrame:
    """Page columns of one endpoint's documents, ``readable`` and, where it is false, the ``document``.

    Unknown fields are ignored, absent ones are NULL, and so is a value of another type.
    """
    response = F.from_json("document", f"nextPageToken string, items array<struct<{ITEM_FIELDS[endpoint]}>>")
    parsed = documents.where(F.col("endpoint") == endpoint).withColumn("_response", response)
    readable = F.coalesce(is_json_object(F.col("document")) & F.col("_response.items").isNotNull(), F.lit(False))
    return parsed.withColumn("readable", readable).select(
        "request_key", "page_no", "page_token",
        F.when(F.col("readable"), F.col("_response.nextPageToken")).alias("next_page_token"),
        F.when(F.col("readable"), F.col("_response.items")).alias("items"),
        "snapshot_date", F.when(~F.col("readable"), F.col("document")).alias("document"), "readable")


def ingest_responses(spark: SparkSession, documents_path: str, root: str) -> None:
    """Read all landed documents that no earlier run has read into the page tables below ``root``.

    Each endpoint's stream remembers the files that it has read, and its table lists the files of
    finished batches only.  So a stopped run is completed by the next one, and a rerun adds nothing.
    """
    queries = []
    for endpoint, table in ENDPOINT_TABLES.items():
        documents = spark.readStream.schema(DOCUMENT_SCHEMA).parquet(documents_path)
        queries.append(
            parse_responses(documents, endpoint).writeStream.format("parquet")
            .option("path", f"{root}/{table}").option("checkpointLocation", f"{root}/_ingested/{table}")
            .partitionBy("readable").trigger(availableNow=True).start())
    for query in queries:
        query.awaitTermination()


def _table(spark: SparkSession, root: str, endpoint: str) -> DataFrame:
    path = f"{root}/{ENDPOINT_TABLES[endpoint]}"
    schema = (f"request_key string, page_no int, page_token string, next_page_token string, items array<struct<{ITEM_FIELDS[endpoint]}>>, "
              "snapshot_date date, document string, readable boolean")
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def ingested_pages(spark: SparkSession, root: str, endpoint: str) -> DataFrame:
    """The endpoint's page table; a page that was landed more than once has a row for each copy."""
    return _table(spark, root, endpoint).where("readable").select(*PAGE_COLUMNS)


def unreadable_responses(spark: SparkSession, root: str) -> DataFrame:
    """Documents set aside, with what was asked for and their text."""
    out = None
    for endpoint in ENDPOINT_TABLES:
        rows = _table(spark, root, endpoint).where("not readable").select(
            F.lit(endpoint).alias("endpoint"), "request_key", "page_no", "page_token", "snapshot_date", "document")
        out = rows if out is None else out.unionByName(rows)
    return out
