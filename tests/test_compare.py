from pyspark.sql import functions as F

from tagtrends.operators.compare import merge_into_latest, merge_latest, read_latest, reconcile_tables


def test_reconcile_counts_unmatched_rows_with_repeats_and_nulls(spark):
    left = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (3, None), (4, "d")], "k int, v string")
    right = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b"), (3, None), (5, "e")], "k int, v string")
    row = reconcile_tables(left, right, ["k", "v"]).first()
    assert (row["only_left"], row["only_right"]) == (2, 2)
    same = reconcile_tables(left.filter("v IS NOT NULL"), left.filter("v IS NOT NULL"), ["k", "v"]).first()
    assert (same["only_left"], same["only_right"]) == (0, 0)


def test_merge_latest_is_order_free_and_idempotent(spark):
    rows = [("1", 1, "a"), ("1", 3, "c"), ("1", 2, "b"), ("2", 5, None), ("2", 4, "x")]
    df = spark.createDataFrame(rows, "id string, exported_at int, v string")
    batches = [df.filter(F.col("exported_at") == t) for t in (3, 1, 5, 2, 4)]
    stored = None
    for b in batches:
        stored = merge_latest(stored, b)
    stored = merge_latest(stored, batches[0])
    assert sorted(map(tuple, stored.collect())) == [("1", 3, "c"), ("2", 5, None)]


def test_merging_into_a_stored_table_writes_only_newer_rows(spark, scratch):
    rows = [("1", 1, "a"), ("1", 3, "c"), ("1", 2, "b"), ("2", 5, None), ("2", 4, "x")]
    df = spark.createDataFrame(rows, "id string, exported_at int, v string")
    for t in (3, 1, 4, 2, 5, 3, 5):
        merge_into_latest(f"{scratch}/latest", df.filter(F.col("exported_at") == t))
    assert sorted(map(tuple, read_latest(spark, f"{scratch}/latest").collect())) == [("1", 3, "c"), ("2", 5, None)]
    assert spark.read.parquet(f"{scratch}/latest").count() == 3
