import os

import pytest
from pyspark.sql import functions as F

from tagtrends.sinks.catalog import (
    TableMismatch,
    drop_table,
    publish_table,
    quote_name,
    read_partitions,
    register_partitions,
    register_table,
    write_partitions,
)

SCHEMA = "date int, genre_id int, genre_name string, vote_count double, vote_average double, year int"


def _rows(spark, years, bump=0.0):
    data = [(y * 10000 + 101 + d, g, f"g{g}", float(d) + bump, None if d == 0 else 5.0, y) for y in years for g in (1, 2) for d in range(3)]
    return spark.createDataFrame(data, SCHEMA)


def _files(path):
    out = {}
    for folder in sorted(os.listdir(path)):
        if folder.startswith("year="):
            out[folder] = len([f for f in os.listdir(os.path.join(path, folder)) if f.endswith(".parquet")])
    return out


def test_publish_reads_back_by_name_with_partitions_last(spark, scratch):
    path = os.path.join(scratch, "it's a \"quoted\" folder")
    publish_table(_rows(spark, [2019, 2020]), "pub_one", path)
    back = spark.read.table("pub_one")
    assert back.columns == ["date", "genre_id", "genre_name", "vote_count", "vote_average", "year"]
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, _rows(spark, [2019, 2020]).collect()))
    assert _files(path) == {"year=2019": 1, "year=2020": 1}


def test_republish_replaces_only_present_years(spark, scratch):
    path = os.path.join(scratch, "out")
    publish_table(_rows(spark, [2019, 2020]), "pub_two", path)
    before = sorted(os.listdir(os.path.join(path, "year=2019")))
    publish_table(_rows(spark, [2020, 2021], bump=100.0), "pub_two", path)
    assert sorted(os.listdir(os.path.join(path, "year=2019"))) == before
    got = {r["year"]: r["m"] for r in spark.read.table("pub_two").groupBy("year").agg(F.max("vote_count").alias("m")).collect()}
    assert got == {2019: 2.0, 2020: 102.0, 2021: 102.0}


def test_file_cap_per_partition(spark, scratch):
    path = os.path.join(scratch, "capped")
    rows = _rows(spark, [2019, 2020]).repartition(7)
    write_partitions(rows, path, ["year"], max_files=4)
    assert all(1 <= n <= 4 for n in _files(path).values())
    assert spark.read.parquet(path).count() == rows.count()


def test_mismatched_table_is_rejected_before_writing(spark, scratch):
    path = os.path.join(scratch, "a")
    publish_table(_rows(spark, [2019]), "pub_three", path)
    with pytest.raises(TableMismatch):
        publish_table(_rows(spark, [2020]), "pub_three", os.path.join(scratch, "b"))
    assert not os.path.exists(os.path.join(scratch, "b"))
    with pytest.raises(TableMismatch):
        publish_table(_rows(spark, [2020]).withColumn("extra", F.lit(1)), "pub_three", path)
    assert _files(path) == {"year=2019": 1}


def test_register_late_folders_twice_and_drop_keeps_files(spark, scratch):
    path = os.path.join(scratch, "reg")
    rows = _rows(spark, [2019, 2020, 2021])
    write_partitions(rows.filter("year < 2021"), path, ["year"])
    register_table(spark, "pub_four", rows.schema, path, ["year"])
    register_partitions(spark, "pub_four")
    write_partitions(rows.filter("year = 2021"), path, ["year"])
    register_partitions(spark, "pub_four")
    register_partitions(spark, "pub_four")
    assert spark.read.table("pub_four").count() == rows.count()
    assert read_partitions(spark, "pub_four", "year", [2021]).count() == 6
    drop_table(spark, "pub_four")
    assert not spark.catalog.tableExists(quote_name("pub_four"))
    assert spark.read.parquet(path).count() == rows.count()


def test_unknown_table_is_an_error(spark):
    with pytest.raises(Exception):
        read_partitions(spark, "no_such_table_here", "year", [2020]).count()


def test_year_filter_prunes_partitions(spark, scratch):
    path = os.path.join(scratch, "prune")
    publish_table(_rows(spark, [2019, 2020, 2021]), "pub_five", path)
    plan = read_partitions(spark, "pub_five", "year", [2020])._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan and "year" in plan


def test_a_table_can_be_named_after_its_database(spark, scratch):
    spark.sql("CREATE DATABASE IF NOT EXISTS ratings_db")
    rows = spark.createDataFrame([(1, 2020), (2, 2021)], "v int, year int")
    publish_table(rows, "ratings_db.qualified", f"{scratch}/out")
    publish_table(rows, "ratings_db.qualified", f"{scratch}/out")
    assert {tuple(r) for r in read_partitions(spark, "ratings_db.qualified", values=[2021]).collect()} == {(2, 2021)}
    assert spark.catalog.tableExists("ratings_db.qualified") and not spark.catalog.tableExists("qualified")
    drop_table(spark, "ratings_db.qualified")
    assert not spark.catalog.tableExists("ratings_db.qualified")
