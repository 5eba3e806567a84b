import os

from pyspark.sql import functions as F

from helpers import assert_same_rows
from tagtrends.operators.compare import merge_latest
from tagtrends.plans.films import read_films
from tagtrends.plans.ratings import genre_ratings
from tagtrends.streaming import films as S


def _replay(spark, films, base, start, parts=4):
    """Append chunks of ``films`` in order, running the stream after each half."""
    ordered = films.withColumn("_k", F.monotonically_increasing_id())
    keys = sorted(r["_k"] for r in ordered.select("_k").collect())
    bounds = [keys[i * len(keys) // parts] for i in range(parts)] + [keys[-1] + 1]
    source = os.path.join(base, "incoming")
    for half in (range(0, parts // 2), range(parts // 2, parts)):
        for i in half:
            chunk = ordered.filter((F.col("_k") >= bounds[i]) & (F.col("_k") < bounds[i + 1])).drop("_k")
            chunk.coalesce(1).write.mode("append").parquet(source)
        start(S.read_film_stream(spark, source, films.schema), base).awaitTermination()


def test_streamed_genre_rating_equals_batch_after_restart(spark, data_dir, scratch):
    films = read_films(spark, f"{data_dir}/sf0.001")

    def start(stream, base):
        return S.genre_rating_stream(
            stream, os.path.join(base, "state"), os.path.join(base, "out"), "streamed_rating", os.path.join(base, "ckpt")
        )

    _replay(spark, films, scratch, start)
    got = spark.read.table("streamed_rating")
    # Weighted ratings are added in another order here, so their last digits may differ.
    assert_same_rows(got.toPandas(), genre_ratings(films).toPandas())


def test_streamed_latest_state_equals_batch_merge(spark, data_dir, scratch):
    films = read_films(spark, f"{data_dir}/odd")

    def start(stream, base):
        return S.latest_state_stream(stream, os.path.join(base, "state"), os.path.join(base, "ckpt"))

    _replay(spark, films, scratch, start)
    got = S.read_latest_state(spark, os.path.join(scratch, "state"))
    want = merge_latest(None, films)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_changelog_snapshots_keep_reads_exact(spark, scratch):
    from tagtrends.streaming.changelog import Changelog

    log = Changelog(os.path.join(scratch, "log"), ["k"], snapshot_every=2)
    batches = [
        [("a", 1), ("b", 1)],
        [("a", 2)],
        [("c", 3)],
        [("b", 4), ("a", 4)],
        [("c", 5)],
    ]
    for i, rows in enumerate(batches):
        log.write(spark.createDataFrame(rows, "k string, v int"), i)
    log.write(spark.createDataFrame(batches[2], "k string, v int"), 2)  # a replayed batch
    assert sorted(map(tuple, log.read(spark).collect())) == [("a", 4), ("b", 4), ("c", 5)]
    assert sorted(map(tuple, log.read(spark, 2).collect())) == [("a", 2), ("b", 1), ("c", 3)]
    assert sorted(map(tuple, log.read(spark, 1).collect())) == [("a", 2), ("b", 1)]
    assert os.path.isdir(os.path.join(scratch, "log", "_snapshots", "upto=2"))
