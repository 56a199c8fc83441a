"""Words that comments begin to use, and comments that share nearly all of theirs."""

from __future__ import annotations

from math import comb

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidlake.functions.parsing import author_key, has_author_key, utc_day
from vidlake.functions.words import distinct_words
from vidlake.operators.linking import connected_components
from vidlake.operators.ranking import top_k_per_group
from vidlake.session import fresh_work_dir, stored

DAY = ["channel_id", "posted_date"]
COMMON_WORDS = 256
MOST_WORDS_IN_KEY = 4
MOST_KEYS = 256  # of a set, where keys join more than one word


def trending_words(comments: DataFrame, k: int = 10) -> DataFrame:
    """Per channel and day, the ``k`` words whose share of comments rose most against the day before.

    Within a channel's day all rises have the same denominator, so they are ranked by their
    numerators, which are whole numbers, and never by rounded fractions.
    """
    rows = comments.where("channel_id is not null and text is not null and published_at is not null")
    rows = rows.select("channel_id", utc_day("published_at").alias("posted_date"), "text")

    def with_day_before(counts: DataFrame, *keys: str) -> DataFrame:
        """Each count (n) beside that of the day before, 0 where there is none."""
        now = counts.withColumn("before", F.lit(0).cast("bigint"))
        earlier = counts.select(*[F.date_add(c, 1).alias(c) if c == "posted_date" else c for c in keys], F.lit(0).cast("bigint").alias("n"), F.col("n").alias("before"))
        return now.select(*keys, "n", "before").union(earlier).groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("before").alias("before")).where("n > 0")

    totals = with_day_before(rows.groupBy(*DAY).agg(F.count("*").alias("n")), *DAY).where("before > 0")
    used = rows.select(*DAY, F.explode(distinct_words("text")).alias("word")).groupBy(*DAY, "word").agg(F.count("*").alias("n"))
    used = with_day_before(used, *DAY, "word").withColumnsRenamed({"n": "comments", "before": "comments_before"})
    risen = used.join(totals, DAY).withColumn("_rise", F.col("comments") * F.col("before") - F.col("comments_before") * F.col("n")).where("_rise > 0")
    top = top_k_per_group(risen, DAY, [F.col("_rise").desc(), F.col("word")], k)
    return top.select(*DAY, "rank", "word", "comments", (F.col("comments") / F.col("n")).alias("share"),
                      (F.col("_rise") / (F.col("n") * F.col("before"))).alias("rise"))


def _words_in_key(size: Column, percent: int) -> Column:
    """How many common words a key joins for sets of this size: as many as leave the set few keys."""
    needed = F.ceil(size * percent / 100).cast("int")
    most = F.lit(1)
    for k in range(2, MOST_WORDS_IN_KEY + 1):
        spare = max(e for e in range(MOST_KEYS) if comb(e + k, k) <= MOST_KEYS)
        most = F.when(size - needed <= spare, k).otherwise(most)
    return F.least(most, F.greatest(needed, F.lit(1)))


def _keys(hashes: Column, k: int) -> Column:
    """One hash for every choice of ``k`` of the words, in their order."""
    chosen = F.array(F.struct(F.lit(0).alias("at"), F.lit(k).cast("long").alias("key")))
    for _ in range(k):
        chosen = F.flatten(F.transform(chosen, lambda c: F.transform(
            F.slice(hashes, c["at"] + 1, F.size(hashes)), lambda h, i: F.struct((c["at"] + i + 1).alias("at"), F.xxhash64(c["key"], h).alias("key")))))
    return chosen["key"]


def word_sets_to_compare(sets: DataFrame, percent: int = 80) -> DataFrame:
    """Pairs (a, b) of ``sets`` (set_id, words) among which are all that share ``percent`` of their words or more.

    With the words of every set in one order, the first k words that two such sets share are among the
    first few of each: at most k more than a set can have without the other.  So only sets that
    have k words in common there are compared, which few others do, however many sets use each word.
    The most common words are put last, which keeps them out of those places; the result is the same in any order.
    """
    counts = sets.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    common = [r.word for r in counts.orderBy(F.col("n").desc(), "word").limit(COMMON_WORDS).collect()][::-1]
    places = F.array(*map(F.lit, common)) if common else F.array().cast("array<string>")
    ordered = F.array_sort(F.transform("words", lambda w: F.struct(F.array_position(places, w).alias("place"), F.xxhash64(w).alias("hash"))))
    size = F.col("size")
    needed = F.ceil(size * percent / 100).cast("int")
    sized = sets.select("set_id", F.size("words").alias("size"), ordered["hash"].alias("hashes")).where("size > 0")
    # Two sets use the keys of the smaller one's size, so a set has keys for all sizes down to the least that can be like it.
    ks = F.array_distinct(F.transform(F.sequence(F.greatest(needed, F.lit(1)), size), lambda n: _words_in_key(n, percent)))
    sized = sized.select("set_id", "size", "hashes", F.explode(ks).alias("k"))
    first = F.slice("hashes", 1, size - needed + F.col("k"))
    sized = sized.select("set_id", "size", "k", first.alias("first"))
    keys = F.lit(None).cast("array<bigint>")
    for k in range(1, MOST_WORDS_IN_KEY + 1):
        keys = F.when(F.col("k") == k, _keys(F.col("first"), k)).otherwise(keys)
    keyed = sized.select("set_id", "size", F.explode(keys).alias("key"))
    a, b = keyed.alias("a"), keyed.alias("b")
    near = (
        (F.col("a.key") == F.col("b.key")) & (F.col("a.set_id") < F.col("b.set_id"))
        & (F.col("a.size") * 100 >= F.col("b.size") * percent) & (F.col("b.size") * 100 >= F.col("a.size") * percent)
    )
    return a.join(b, near).select(F.col("a.set_id").alias("a"), F.col("b.set_id").alias("b")).distinct()


def similar_word_sets(sets: DataFrame, percent: int = 80) -> DataFrame:
    """Links (a, b) between all ``sets`` (set_id, words) that share ``percent`` of their words or more."""
    pairs = word_sets_to_compare(sets, percent)
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("set_id").alias(side), F.col("words").alias(f"words_{side}")), side)
    shared, both = F.size(F.array_intersect("words_a", "words_b")), F.size("words_a") + F.size("words_b")
    return pairs.where(shared * (100 + percent) >= both * percent).select("a", "b")


def spam_campaigns(comments: DataFrame, min_words: int = 6, percent: int = 80) -> DataFrame:
    """Groups of comments with nearly the same words that stand under at least two names.

    Comments with equal words are one set, so a text that is posted a million times is compared once.
    """
    rows = comments.withColumns({"author_key": author_key("author"), "words": F.array_sort(distinct_words("text"))})
    rows = rows.where(F.col("text").isNotNull() & has_author_key("author_key") & (F.size("words") >= min_words))
    rows = stored(rows.select("comment_id", "author_key", "video_id", "published_at", F.array_join("words", " ").alias("key")), "comment-words")
    spark = rows.sparkSession
    path = fresh_work_dir(spark, "word-sets")
    # The written sets keep their numbers, whatever happens to the tasks that read them.
    rows.select("key").distinct().withColumn("set_id", F.monotonically_increasing_id()).write.parquet(path)
    sets = spark.read.parquet(path)
    links = stored(similar_word_sets(sets.select("set_id", F.split("key", " ").alias("words")), percent), "word-set-links")
    roots = connected_components(spark, links)
    named = sets.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").select("key", F.coalesce("root", "set_id").alias("root"))
    return rows.join(named, "key").groupBy("root").agg(
        F.min("comment_id").alias("campaign"), F.count("*").alias("comments"), F.count_distinct("author_key").alias("authors"),
        F.count_distinct("video_id").alias("videos"), F.min("published_at").alias("first_posted"), F.max("published_at").alias("last_posted"),
    ).where("authors >= 2").drop("root")
