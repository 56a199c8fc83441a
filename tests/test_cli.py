"""The command-line entry runs jobs with the active session."""

from tests.conftest import data_root
from vidlake.cli import main
from vidlake.entities import CHANNEL
from vidlake.session import fresh_database_name


def test_query_command_writes_the_result(spark, scratch):
    data = data_root() + "/sf0.01"
    main(["query", "label_counts", "--data", data, "--output", f"{scratch}/out"])
    row = spark.read.parquet(f"{scratch}/out").first()
    assert row["total"] == row["label_0"] + row["label_2"] + row["label_4"] + row["unlabelled"] + row["other"]


def test_channels_command_publishes_the_day(spark, scratch):
    db = fresh_database_name("cli")
    main(["channels", "--pages", data_root() + "/sf0.001", "--root", scratch, "--database", db,
          "--date", "2025-03-11"])
    published = spark.table(f"`{db}`.`{CHANNEL.table}`")
    assert published.count() > 0
    assert {(r["year"], r["month"], r["day"]) for r in published.collect()} == {(2025, 3, 11)}


def test_sql_command_runs_a_parameterised_statement(spark, scratch):
    data = data_root() + "/sf0.01"
    main(["sql", "SELECT count(*) AS n FROM video_data_analytics WHERE day >= :d", "--data", data,
          "--param", "d=12", "--output", f"{scratch}/sql"])
    expected = spark.read.parquet(data + "/video_lake.parquet").where("day >= 12").count()
    assert spark.read.parquet(f"{scratch}/sql").first()["n"] == expected


def test_stages_run_alone_and_sql_reads_the_published_table(spark, scratch):
    db = fresh_database_name("cli")
    job = ["channels", "--root", f"{scratch}/root", "--database", db, "--date", "2025-03-11"]
    main([*job, "--stage", "extract", "--pages", data_root() + "/sf0.001"])
    main([*job, "--stage", "load"])
    main([*job, "--stage", "publish"])
    main(["sql", "SELECT count(*) AS n FROM channel_data_analytics", "--root", f"{scratch}/root", "--database", db,
          "--output", f"{scratch}/sql"])
    assert spark.read.parquet(f"{scratch}/sql").first()["n"] == spark.table(f"`{db}`.`{CHANNEL.table}`").count() > 0
