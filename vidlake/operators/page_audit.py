"""Checks on landed pages before they are loaded.

Duplicate landings, broken token chains, oversized counters and unparsable
counter texts are reported per item or per feed, so incomplete or suspicious
landings are found before they reach the lake.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidlake.functions.parsing import counter_or_zero, is_integer_text
from vidlake.session import checkpoint_root, stored
from vidlake.sources.pages import (
    CHANNEL_FIELDS, COMMENT_FIELDS, PAGE_KEY, PLAYLIST_FIELDS, VIDEO_FIELDS, fields, page_items, page_keys,
)

INT32_MIN, INT32_MAX = -2_147_483_648, 2_147_483_647

# Counters reported per endpoint: (endpoint, API field names).
COUNTER_FIELDS = {
    "channels": ("viewCount", "subscriberCount", "videoCount"),
    "videos": ("viewCount", "likeCount", "commentCount"),
}


# One small leaf per endpoint whose array has one entry per item: item counts are
# taken from it, so counting items never reads the item payloads.
_COUNT_LEAF = {
    "channels": CHANNEL_FIELDS["id"], "playlist_items": PLAYLIST_FIELDS["videoId"],
    "videos": VIDEO_FIELDS["id"], "comment_threads": COMMENT_FIELDS["id"],
}


def landed_page_duplicates(pages_by_endpoint: dict[str, DataFrame]) -> DataFrame:
    """Per endpoint and day: landed rows, distinct pages, extra copies and items."""
    out = None
    for endpoint, pages in pages_by_endpoint.items():
        per_page = pages.groupBy(*PAGE_KEY).agg(
            F.count(F.lit(1)).alias("_copies"), F.max(F.size(F.col(f"items.{_COUNT_LEAF[endpoint]}"))).alias("_items")
        )
        per_day = per_page.groupBy("snapshot_date").agg(
            F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("pages"), F.sum("_items").cast("bigint").alias("items")
        )
        rows = per_day.select(
            F.lit(endpoint).alias("endpoint"), "snapshot_date", "rows", "pages",
            (F.col("rows") - F.col("pages")).alias("extra_copies"), "items",
        )
        out = rows if out is None else out.unionByName(rows)
    return out


def counter_cells(pages: DataFrame, endpoint: str) -> DataFrame:
    """One row per item and counter with the raw text (landed copies once)."""
    catalog = CHANNEL_FIELDS if endpoint == "channels" else VIDEO_FIELDS
    items = page_items(pages, fields(catalog, "id", *COUNTER_FIELDS[endpoint]))
    cells = F.array(*[
        F.struct(F.lit(f).alias("counter"), F.col(f"item.{f}").alias("raw_text"))
        for f in COUNTER_FIELDS[endpoint]
    ])
    return items.select(
        F.lit(endpoint).alias("endpoint"), "snapshot_date", "request_key", "page_no", "pos",
        F.col("item.id").alias("item_id"), F.inline(cells),
    )


def counter_overflow_report(channel_pages: DataFrame, video_pages: DataFrame) -> DataFrame:
    """Counters outside the 32-bit range that legacy INT columns silently stored as NULL."""
    cells = counter_cells(channel_pages, "channels").unionByName(counter_cells(video_pages, "videos"))
    valued = cells.withColumn("value", counter_or_zero("raw_text"))
    return valued.where((F.col("value") > INT32_MAX) | (F.col("value") < INT32_MIN)).select(
        "endpoint", "snapshot_date", "request_key", "page_no", "pos", "counter", "item_id", "value"
    )


def counter_parse_failures(channel_pages: DataFrame, video_pages: DataFrame) -> DataFrame:
    """Counter texts that are present but not whole 64-bit numbers, unchanged."""
    cells = counter_cells(channel_pages, "channels").unionByName(counter_cells(video_pages, "videos"))
    bad = F.col("raw_text").isNotNull() & ~is_integer_text("raw_text")
    return cells.where(bad).select(
        "endpoint", "snapshot_date", "request_key", "page_no", "pos", "counter", "raw_text"
    )


FEED_KEY = ["endpoint", "snapshot_date", "request_key"]


def _chain_pages(pages_by_endpoint: dict[str, DataFrame]) -> DataFrame:
    out = None
    for endpoint, pages in pages_by_endpoint.items():
        rows = page_keys(pages, "page_token", "next_page_token").select(
            F.lit(endpoint).alias("endpoint"), "snapshot_date", "request_key", "page_no", "page_token", "next_page_token"
        )
        out = rows if out is None else out.unionByName(rows)
    return out


def page_chain_order(pages_by_endpoint: dict[str, DataFrame], checkpoint: bool = True) -> DataFrame:
    """Position of each page in its feed's token chain, walked from the first page.

    Well-formed feeds (one first page, consecutive page numbers, each token
    leading to the next page) are recognised with one join and one aggregation
    and need no walk.  The rest are ranked in parallel by pointer doubling: each
    page knows the page 2^j steps ahead, and the set of reached pages doubles
    its reach each round, keeping the smallest position per page.  Rounds grow
    with the logarithm of the longest irregular feed; no feed is ever gathered
    into one task.
    """
    order, _, held = _rank_chains(_chain_pages(pages_by_endpoint), checkpoint)
    return _stored_and_released(order, held)


def _stored_and_released(result: DataFrame, held: list[DataFrame]) -> DataFrame:
    """Write the result, then free the cached tables that it came from."""
    out = stored(result, "page-chains")
    for df in held:
        df.unpersist()
    return out


def _rank_chains(
    pages: DataFrame, checkpoint: bool, checkpoint_every: int = 3
) -> tuple[DataFrame, DataFrame, list[DataFrame]]:
    """(chain positions, pages, tables cached for them)."""
    key = FEED_KEY + ["page_no"]
    if checkpoint:
        checkpoint_root(pages.sparkSession)
    pages = pages.persist()
    # A token leads to a page only when exactly one page of the feed carries it.
    carriers = pages.where(F.col("page_token").isNotNull()).groupBy(*FEED_KEY, "page_token").agg(
        F.count(F.lit(1)).alias("_carriers"), F.min("page_no").alias("_to")
    )
    unique = carriers.where(F.col("_carriers") == 1).select(*FEED_KEY, F.col("page_token").alias("next_page_token"), "_to")
    step = pages.join(unique, on=FEED_KEY + ["next_page_token"], how="inner").select(*key, "_to").persist()

    # Fast path: a feed whose single first page has its lowest page_no, whose page
    # numbers are consecutive and whose every token leads to page_no + 1 is a
    # well-formed chain, and its chain position is simply page_no - first page_no.
    linked = pages.join(step, on=key, how="left")
    feeds = linked.groupBy(*FEED_KEY).agg(
        F.count(F.lit(1)).alias("_n"), F.min("page_no").alias("_lo"), F.max("page_no").alias("_hi"),
        F.count_if(F.col("page_token").isNull()).alias("_firsts"),
        F.min(F.when(F.col("page_token").isNull(), F.col("page_no"))).alias("_first_no"),
        F.count_if(F.col("_to") == F.col("page_no") + 1).alias("_good_steps"),
    )
    well_formed = (
        (F.col("_firsts") == 1) & (F.col("_first_no") == F.col("_lo"))
        & (F.col("_hi") - F.col("_lo") + 1 == F.col("_n")) & (F.col("_good_steps") == F.col("_n") - 1)
    )
    feeds = feeds.withColumn("_simple", well_formed).persist()
    simple = pages.join(feeds.where("_simple").select(*FEED_KEY, "_lo"), on=FEED_KEY, how="inner").select(
        *key, (F.col("page_no") - F.col("_lo")).alias("chain_pos"))
    other_feeds = feeds.where(~F.col("_simple")).select(*FEED_KEY)
    other = pages.join(other_feeds, on=FEED_KEY, how="left_semi")
    longest = feeds.where(~F.col("_simple")).agg(F.max("_n")).first()[0] or 0

    # Other feeds: parallel list ranking by pointer doubling.
    jump = step.join(other_feeds, on=FEED_KEY, how="left_semi").persist()
    reached = other.where(F.col("page_token").isNull()).select(*key, F.lit(0).alias("chain_pos")).persist()
    held = [jump, reached]
    span, round_no = 1, 0
    while span < longest:
        round_no += 1
        ahead = reached.withColumnRenamed("page_no", "_from").join(
            jump.withColumnRenamed("page_no", "_from"), on=FEED_KEY + ["_from"], how="inner"
        ).select(*FEED_KEY, F.col("_to").alias("page_no"), (F.col("chain_pos") + span).alias("chain_pos"))
        reached = reached.unionByName(ahead).groupBy(*key).agg(F.min("chain_pos").alias("chain_pos"))
        span *= 2
        if span < longest:
            second = jump.select(*FEED_KEY, F.col("page_no").alias("_to"), F.col("_to").alias("_to2"))
            jump = jump.join(second, on=FEED_KEY + ["_to"], how="inner").select(
                *FEED_KEY, "page_no", F.col("_to2").alias("_to"))
        if checkpoint and round_no % checkpoint_every == 0:
            # Written to the shared checkpoint folder: lineage and recovery work stay short,
            # and the cached rounds before it can be released.
            reached, jump = reached.checkpoint(), jump.checkpoint()
            for df in held:
                df.unpersist()
            held = []
        else:
            reached, jump = reached.persist(), jump.persist()
            held += [reached, jump]
    order = simple.unionByName(reached).select(*key, F.col("chain_pos").cast("int"))
    return order, pages, [pages, step, feeds, *held]


def broken_page_chains(pages_by_endpoint: dict[str, DataFrame], checkpoint: bool = True) -> DataFrame:
    """Feeds whose pages do not form exactly one complete token chain."""
    order, pages, held = _rank_chains(_chain_pages(pages_by_endpoint), checkpoint)
    tokens = pages.where(F.col("page_token").isNotNull()).select(
        *FEED_KEY, F.col("page_token").alias("next_page_token")
    ).distinct().withColumn("_matched", F.lit(True))
    flagged = (
        pages.join(order, on=FEED_KEY + ["page_no"], how="left")
        .join(tokens, on=FEED_KEY + ["next_page_token"], how="left")
    )
    dangling = F.col("chain_pos").isNotNull() & F.col("next_page_token").isNotNull() & F.col("_matched").isNull()
    per_feed = flagged.groupBy(*FEED_KEY).agg(
        F.count(F.lit(1)).alias("pages"),
        F.count("chain_pos").alias("reached"),
        F.count_if(F.col("page_token").isNull()).alias("first_pages"),
        F.max(F.when(dangling, 1).otherwise(0)).cast("int").alias("dangling"),
    )
    broken = (F.col("first_pages") != 1) | (F.col("reached") < F.col("pages")) | (F.col("dangling") == 1)
    return _stored_and_released(per_feed.where(broken), held)
