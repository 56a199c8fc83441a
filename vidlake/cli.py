"""Command-line entry for the daily jobs and the query runners.

Examples (any Spark deployment; the session comes from ``spark-submit`` or the
local defaults)::

    python -m vidlake videos --pages /landing --root hdfs:///vidlake --database analytics --date 2025-03-11
    python -m vidlake backfill-comments --pages /landing --root hdfs:///vidlake --database analytics \\
        --first 2025-03-03 --last 2025-03-16
    python -m vidlake query daily_comment_volume --data /landing --output /reports/daily_comment_volume
    python -m vidlake sql "SELECT channel_id, count(*) AS n FROM video_data_analytics WHERE date >= :since \
        GROUP BY 1" --root hdfs:///vidlake --database analytics --param since=2025-03-10 \
        --output /reports/videos_per_channel

``--pages`` is a folder holding ``channel_pages``, ``playlist_pages``,
``video_pages`` and ``comment_pages`` as Parquet; ``--root`` the shared folder
for topics, lake, checkpoints and warehouse files.  A daily job runs all its
stages unless ``--stage`` names one to run, or retry, alone; only ``extract``
reads pages.  With ``--kafka-servers`` messages travel over Kafka topics.
"""

from __future__ import annotations

import argparse
from datetime import date

from pyspark.sql import SparkSession

from vidlake.entities import CHANNEL, COMMENT, VIDEO
from vidlake.plans import adhoc, daily, runs
from vidlake.plans.layout import Layout
from vidlake.session import read_table


# Per daily command: its entity, its extract stage and the page tables that stage reads.
DAILY_JOBS = {
    "channels": (CHANNEL, daily.extract_channels, ("channel_pages",)),
    "videos": (VIDEO, daily.extract_videos, ("channel_pages", "playlist_pages", "video_pages")),
    "comments": (COMMENT, daily.extract_comments, ("channel_pages", "playlist_pages", "comment_pages")),
}


def _pages(spark: SparkSession, folder: str, *names: str):
    return [read_table(spark, folder, n) for n in names]


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="vidlake", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("channels", "videos", "comments", "backfill-comments"):
        p = sub.add_parser(name)
        p.add_argument("--pages", help="needed by every stage but load and publish")
        p.add_argument("--root", required=True)
        p.add_argument("--database", required=True)
        p.add_argument("--strict", action="store_true")
        if name == "backfill-comments":
            p.add_argument("--first", type=date.fromisoformat, required=True)
            p.add_argument("--last", type=date.fromisoformat, required=True)
        else:
            p.add_argument("--date", type=date.fromisoformat, required=True)
            p.add_argument("--mode", choices=("overwrite", "append"), default="overwrite")
            p.add_argument("--stage", choices=("all", "extract", "load", "publish"), default="all")
            p.add_argument("--kafka-servers", help="host:port list; without it topics are folders below --root")
            p.add_argument("--starting-offsets", default="earliest", help="where the first load of a Kafka topic starts")
            p.add_argument("--fail-on-data-loss", action="store_true", help="stop when Kafka messages expired unread")
    q = sub.add_parser("query")
    q.add_argument("name")
    q.add_argument("--data", required=True)
    q.add_argument("--output", required=True)
    s = sub.add_parser("sql", help="run SQL over the published channel, video and comment tables")
    s.add_argument("statement")
    s.add_argument("--root", help="the daily jobs' folder, with --database")
    s.add_argument("--database")
    s.add_argument("--data", help="instead: a folder with channel_lake, video_lake and comment_lake to publish first")
    s.add_argument("--param", action="append", default=[], help="name=value, used as :name in the statement")
    s.add_argument("--output", required=True)
    args = parser.parse_args(argv)
    if args.command == "sql" and not args.data and not (args.root and args.database):
        parser.error("sql needs --root and --database, or --data")
    if "pages" in args and not args.pages and getattr(args, "stage", "all") in ("all", "extract"):
        parser.error("--pages is missing")

    spark = SparkSession.builder.appName(f"vidlake-{args.command}").getOrCreate()
    if args.command == "query":
        # The output folder must not exist yet: nothing the user already has is replaced.
        getattr(runs, args.name)(spark, args.data).write.parquet(args.output)
        return
    if args.command == "sql":
        params = dict(p.split("=", 1) for p in args.param)
        if args.data:
            result = runs.sql_over_lakes(spark, args.data, args.statement, params)
        else:
            result = adhoc.run_sql(spark, args.statement, Layout(args.root, args.database), params)
        result.write.parquet(args.output)
        return
    if args.command == "backfill-comments":
        pages = _pages(spark, args.pages, "channel_pages", "playlist_pages", "comment_pages")
        daily.backfill_comments(spark, *pages, args.first, args.last, Layout(args.root, args.database), args.strict)
        return
    layout = Layout(args.root, args.database, args.kafka_servers, args.starting_offsets, args.fail_on_data_loss)
    entity, extract, tables = DAILY_JOBS[args.command]
    if args.stage in ("all", "extract"):
        extract(spark, *_pages(spark, args.pages, *tables), args.date, layout, args.strict)
    if args.stage in ("all", "load"):
        daily.load_day(spark, entity, layout, args.date)
    if args.stage in ("all", "publish"):
        daily.publish_lake_day(spark, entity, layout, args.date, args.mode)


if __name__ == "__main__":
    main()
