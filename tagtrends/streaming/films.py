"""Keeping film results current while export records arrive as a stream.

Each builder takes a streaming DataFrame of film records and returns a
started :class:`~pyspark.sql.streaming.StreamingQuery`.  Progress (source
offsets and aggregation state) lives in ``checkpoint``; restarting a builder
with the same checkpoint resumes after the last committed micro-batch, and a
batch that ran partly before a stop is rerun with the same input and
overwrites its own earlier output, so no record is lost or counted twice.
Late records need no watermark: every aggregation keeps its keys, which is
what lets an old record still correct a result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tagtrends.functions import tags as T
from tagtrends.operators import series
from tagtrends.plans.films import RECORD_COLUMNS
from tagtrends.plans.ratings import tagged_rows
from tagtrends.sinks.catalog import check_table, register_partitions, register_table, write_partitions
from tagtrends.streaming.changelog import Changelog

GENRE_KEYS = T.GENRES.names


def read_film_stream(spark: SparkSession, path: str, schema: StructType, files_per_batch: int = 1) -> DataFrame:
    """Film record files under ``path`` as a stream, oldest files first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", False)
        .parquet(path)
    )


def _start(updates: DataFrame, checkpoint: str, handler, available_now: bool) -> StreamingQuery:
    writer = updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(handler)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def genre_rating_stream(
    stream: DataFrame,
    state_path: str,
    output_path: str,
    table: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Maintain the published daily cumulative genre rating from a record stream.

    The stream keeps exact per-(genre, day) sums in its state.  Each batch
    stores the sums it changed, recomputes the series from all stored sums
    (one row per genre and release day, tiny next to the records) and
    rewrites whole only the years the batch can change: from its earliest
    changed day's year (or the old horizon's year if the horizon moved)
    through the new horizon's year.
    """
    rows = tagged_rows(stream, T.GENRES)
    daily = series.daily_totals(rows, GENRE_KEYS)
    log = Changelog(state_path, [*GENRE_KEYS, "day"])

    def publish(updates: DataFrame, batch_id: int) -> None:
        spark = updates.sparkSession
        updates = updates.persist()
        try:
            changed = updates.agg(F.min("day"), F.max("day")).first()
            if changed[0] is None:
                return
            log.write(updates, batch_id)
        finally:
            updates.unpersist()
        before = log.read(spark, batch_id - 1).agg(F.max("day")).first()[0] if batch_id > 0 else None
        totals = log.read(spark, batch_id)
        horizon = max(changed[1], before) if before is not None else changed[1]
        start = changed[0].year
        if before is not None and horizon > before:
            start = min(start, before.year)
        out = series.cumulate_days(totals, GENRE_KEYS, "day", F.lit(horizon))
        out = out.filter(F.col("year").between(start, horizon.year))
        check_table(spark, table, out.schema, output_path, ["year"])
        write_partitions(out, output_path, ["year"])
        register_table(spark, table, out.schema, output_path, ["year"])
        register_partitions(spark, table)

    return _start(daily, checkpoint, publish, available_now)


def latest_state_stream(
    stream: DataFrame, state_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Upsert streamed records into a latest-record-per-film table."""
    others = [c for c in RECORD_COLUMNS if c not in ("id", "exported_at")]
    latest = stream.groupBy("id").agg(F.max(F.struct("exported_at", *others)).alias("r"))
    updates = latest.select("id", *[F.col("r")[c].alias(c) for c in ["exported_at", *others]])
    log = Changelog(state_path, ["id"])
    return _start(updates, checkpoint, log.write, available_now)


def read_latest_state(spark: SparkSession, state_path: str) -> DataFrame:
    return Changelog(state_path, ["id"]).read(spark).select(*RECORD_COLUMNS)


def first_appearance_stream(
    stream: DataFrame, state_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Announce each film's first export; an earlier late record corrects it."""
    first = stream.groupBy("id").agg(
        F.min(F.struct("exported_at", "title", "release_date", "source_file")).alias("r")
    )
    updates = first.select(
        "id",
        F.col("r.exported_at").alias("first_export"),
        F.col("r.title").alias("title"),
        F.col("r.release_date").alias("release_date"),
        F.col("r.source_file").alias("source_file"),
    )
    log = Changelog(state_path, ["id"])
    return _start(updates, checkpoint, log.write, available_now)


def read_first_appearance(spark: SparkSession, state_path: str) -> DataFrame:
    return Changelog(state_path, ["id"]).read(spark)


def export_volume_stream(
    stream: DataFrame, state_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Hourly record counts per film, kept for late records of any age."""
    # Truncated as text so the hour does not depend on the session time zone.
    hour = F.to_timestamp_ntz(F.date_format("exported_at", "yyyy-MM-dd HH:00:00"))
    per_film = stream.groupBy(hour.alias("window_start"), "id").agg(
        F.count(F.lit(1)).alias("records")
    )
    log = Changelog(state_path, ["window_start", "id"])
    return _start(per_film, checkpoint, log.write, available_now)


def read_export_volume(spark: SparkSession, state_path: str) -> DataFrame:
    """Hourly volume: records (repeats included) and distinct films."""
    per_film = Changelog(state_path, ["window_start", "id"]).read(spark)
    return per_film.groupBy("window_start").agg(
        F.sum("records").alias("records"), F.count(F.lit(1)).alias("films")
    )
