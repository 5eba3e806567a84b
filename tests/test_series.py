import datetime as dt
import os
import random
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from tagtrends.functions import tags as T
from tagtrends.operators import series
from tagtrends.plans.films import with_measures
from tagtrends.plans.ratings import genre_ratings, tagged_rows

A = '{"id":1,"name":"Alpha"}'
B = '{"id":2,"name":"Beta"}'

# Hand-checkable film records, made up for the test; every cell is text.
FILMS = [
    (f"[{A}]", "2019-12-30", "8", "10"),
    (f"[{B}]", "2019-12-31", "5", "0"),
    (f"[{A},{B}]", "2020-01-02", "4", "30"),
    (f"[{B}]", "2020-01-03", None, "10"),
    (f"[{A}]", "2020-01-01", "9", None),
    ("[]", "2020-02-01", "9", "99"),
    (f"[{A}]", None, "1", "99"),
]


def _films(spark, rows=FILMS):
    return spark.createDataFrame(rows, "genres string, release_date string, vote_average string, vote_count string")


def test_hand_checked_series(spark):
    got = {(r["date"], r["genre_name"]): (r["vote_count"], r["vote_average"], r["year"]) for r in genre_ratings(_films(spark)).collect()}
    want = {
        (20191230, "Alpha"): (10.0, 8.0, 2019),
        (20191231, "Alpha"): (10.0, 8.0, 2019),
        (20200101, "Alpha"): (10.0, 8.0, 2020),
        (20200102, "Alpha"): (40.0, 5.0, 2020),
        (20200103, "Alpha"): (40.0, 5.0, 2020),
        (20191231, "Beta"): (0.0, None, 2019),
        (20200101, "Beta"): (0.0, None, 2020),
        (20200102, "Beta"): (30.0, 4.0, 2020),
        (20200103, "Beta"): (40.0, 3.0, 2020),
    }
    assert got == want


def test_votes_missing_start_the_series_with_nulls(spark):
    rows = [(f"[{A}]", "2020-01-01", "9", "n/a"), (f"[{A}]", "2020-01-03", "6", "10")]
    got = sorted((r["date"], r["vote_count"], r["vote_average"]) for r in genre_ratings(_films(spark, rows)).collect())
    assert got == [(20200101, None, None), (20200102, None, None), (20200103, 10.0, 6.0)]


def test_explicit_horizon_ignores_later_records(spark):
    got = genre_ratings(_films(spark), "2020-01-01").collect()
    assert max(r["date"] for r in got) == 20200101
    assert {r["genre_name"] for r in got} == {"Alpha", "Beta"}


def _brute_force(records):
    """Expand-first computation in plain Python over (tag, day, votes, rating)."""
    horizon = max(d for _, d, _, _ in records)
    first = {}
    for tag, d, _, _ in records:
        first[tag] = min(first.get(tag, d), d)
    out = {}
    for tag, start in first.items():
        d = start
        while d <= horizon:
            w = vw = None
            for t, rd, v, r in records:
                if t == tag and rd <= d and v is not None:
                    w = (w or Decimal(0)) + Decimal(str(v))
                    if r is not None:
                        vw = (vw or Decimal(0)) + Decimal(str(v)) * Decimal(str(r))
            avg = None if (w is None or w == 0 or vw is None) else float(vw) / float(w)
            out[(tag, int(d.strftime("%Y%m%d")))] = (None if w is None else float(w), avg)
            d += dt.timedelta(days=1)
    return out


def test_aggregate_first_equals_expand_first(spark):
    rnd = random.Random(5)
    records = []
    for _ in range(80):
        tag = rnd.choice(["a", "b", "c"])
        day = dt.date(2020, 1, 1) + dt.timedelta(days=rnd.randint(0, 40))
        votes = rnd.choice([None, 0, 1, 5, 120])
        rating = rnd.choice([None, 0.0, 3.5, 7.2, 9.9])
        records.append((tag, day, votes, rating))
    df = spark.createDataFrame(
        [(t, d, None if v is None else float(v), r) for t, d, v, r in records],
        "tag string, day date, votes double, rating double",
    )
    got = {(r["tag"], r["date"]): (r["vote_count"], r["vote_average"]) for r in series.cumulative_daily(df, ["tag"]).collect()}
    want = _brute_force(records)
    assert got.keys() == want.keys()
    for k, (w, a) in want.items():
        gw, ga = got[k]
        assert gw == w
        assert (ga is None and a is None) or abs(ga - a) <= 1e-12 * max(1.0, abs(a))


def test_series_has_no_gaps_and_unique_keys(spark, data_dir):
    films = spark.read.parquet(f"{data_dir}/odd/films.parquet")
    out = genre_ratings(films)
    keys = ["genre_id", "genre_name"]
    stats = out.groupBy(*keys).agg(
        F.count("*").alias("n"),
        F.countDistinct("date").alias("d"),
        F.min(F.to_date(F.col("date").cast("string"), "yyyyMMdd")).alias("lo"),
        F.max(F.to_date(F.col("date").cast("string"), "yyyyMMdd")).alias("hi"),
    )
    bad = stats.filter((F.col("n") != F.col("d")) | (F.datediff("hi", "lo") + 1 != F.col("n")))
    assert bad.count() == 0
    assert out.select("date").distinct().agg(F.max("date")).first()[0] == out.groupBy(*keys).agg(F.max("date").alias("m")).agg(F.min("m")).first()[0]


def test_plan_has_no_python_udf_and_fills_after_aggregating(spark, data_dir):
    films = spark.read.parquet(f"{data_dir}/sf0.001/films.parquet")
    plan = genre_ratings(films)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    generate_at = plan.find("Generate explode(sequence")
    aggregate_at = plan.find("HashAggregate(keys=[genre_id")
    assert 0 <= generate_at < aggregate_at  # the tree prints the day filling above the aggregation


def test_fill_days_repeats_each_row_until_the_horizon(spark):
    rows = tagged_rows(_films(spark), T.GENRES, keep=["vote_count", "day"])
    filled = series.fill_days(rows, "day")
    counts = filled.groupBy("vote_count", "genre_name").count().collect()
    per = {(r["vote_count"], r["genre_name"]): r["count"] for r in counts}
    assert per[("10", "Alpha")] == 5  # 2019-12-30 .. 2020-01-03
    assert per[("30", "Beta")] == 2
    assert with_measures(_films(spark)).filter(F.col("day").isNull()).count() == 1


def test_no_vote_count_is_too_large_and_no_rating_too_fine(spark):
    rows = [(f"[{A}]", "2020-01-01", "0.0000004", "1500000000000"), (f"[{A}]", "2020-01-01", "0.0000004", "1500000000000000")]
    got = genre_ratings(_films(spark, rows)).collect()
    assert [(r["vote_count"], round(r["vote_average"] * 1e7, 6)) for r in got] == [(1501500000000000.0, 4.0)]


def test_a_busy_group_is_spread_over_several_tasks(spark):
    rows = spark.range(20_000).select(
        F.to_date(F.lit("2020-01-01")).alias("day"), F.lit(1).alias("genre_id"), F.col("id").cast("double").alias("votes")
    )
    kept = {name: spark.conf.get(name) for name in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        shares = series.share_of_total(rows, ["genre_id"])
        per_task = [r["count"] for r in shares.groupBy(F.spark_partition_id()).count().collect()]
        total = shares.agg(F.sum("share")).first()[0]
    finally:
        for name, value in kept.items():
            spark.conf.set(name, value)
    assert len(per_task) >= 3 and max(per_task) < 0.7 * 20_000 and abs(total - 1) < 1e-9


def test_filled_days_take_little_room_in_files(spark, scratch):
    starts = spark.range(300).select(F.date_add(F.lit("2000-01-01").cast("date"), (F.col("id") * 7).cast("int")).alias("day"), "id")
    filled = series.fill_days(starts, "day", F.lit("2016-01-01").cast("date"))
    filled.write.parquet(f"{scratch}/filled")
    files = [os.path.join(scratch, "filled", name) for name in os.listdir(f"{scratch}/filled") if name.endswith(".parquet")]
    rows = spark.read.parquet(f"{scratch}/filled").count()
    assert rows == sum(5845 - 7 * i for i in range(300))
    assert sum(map(os.path.getsize, files)) < 0.6 * rows


def test_cumulated_days_take_little_room_in_files(spark, scratch):
    first = F.date_add(F.lit("2000-01-01").cast("date"), (F.col("id") * 7).cast("int"))
    daily = spark.range(300).select("id", first.alias("day"), F.col("id").cast("double").alias("w"), F.lit(1.0).alias("vw"))
    series.cumulate_days(daily, ["id"], "day", F.lit("2016-01-01").cast("date")).write.parquet(f"{scratch}/series")
    files = [os.path.join(scratch, "series", name) for name in os.listdir(f"{scratch}/series") if name.endswith(".parquet")]
    rows = spark.read.parquet(f"{scratch}/series").count()
    assert rows == sum(5845 - 7 * i for i in range(300))
    assert sum(map(os.path.getsize, files)) < 0.8 * rows
