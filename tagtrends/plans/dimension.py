"""A history of what the catalogue said about each film, kept from export batches.

A folder holds two Parquet tables, both divided by the calendar month of the
export.  ``records`` has each delivered record's state (title, status, release
day and genre ids), and ``runs`` the records at which the state of a film
changed within the month.  A batch rewrites only the months that it brings
records of; since the states of a month are all there, a late record can split
a period, extend it or come before it, and a repeated batch changes nothing.
:func:`film_periods` joins the runs of all months into validity periods without
reading the records.

Both tables are written one after the other.  If a merge stops in between,
merging the same batch again completes it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtrends.functions import sql as Q
from tagtrends.functions import tags as T
from tagtrends.operators.lineage import cut
from tagtrends.operators.ordering import with_previous
from tagtrends.operators.tags import with_tags
from tagtrends.plans.films import with_measures
from tagtrends.sinks.catalog import read_existing, write_partitions

STATE = ["title", "status", "release_day", "genre_ids"]
MONTH = "month"


def film_states(films: DataFrame) -> DataFrame:
    """``id``, ``exported_at``, the state and the export month of each film record."""
    parsed = with_tags(with_measures(films), T.GENRES)
    ids = F.array_sort(F.array_distinct(F.transform(F.col("_tags.tags"), lambda tag: tag["genre_id"])))
    return parsed.select(
        "id",
        "exported_at",
        "title",
        F.col("status"),
        F.col("day").alias("release_day"),
        F.coalesce(ids, F.array().cast("array<int>")).alias("genre_ids"),
        (F.year("exported_at") * 100 + F.month("exported_at")).alias(MONTH),
    )


def state_changes(rows: DataFrame, bucket: Column) -> DataFrame:
    """The rows whose state differs from that of the film's row before; NULL equals only NULL."""
    before = with_previous(rows, "id", "exported_at", bucket, STATE, "_before")
    same = F.struct(*STATE).eqNullSafe(F.struct(*[F.col("_before")[c].alias(c) for c in STATE]))
    return before.filter(F.col("_before").isNull() | ~same).select(*rows.columns)


def merge_exports(spark: SparkSession, folder: str, batch: DataFrame, max_files: int = 8) -> None:
    """Merges film records, exported at any time, into the history in ``folder``."""
    states = film_states(batch)
    months = [row[0] for row in states.select(MONTH).distinct().collect()]
    if not months:
        return
    stored = read_existing(spark, f"{folder}/records")
    if stored is not None:
        states = states.unionByName(stored.filter(F.col(MONTH).isin(months)))
    # Stored before it replaces the months that it was read from.
    merged = cut(states.dropDuplicates(["id", "exported_at"]))
    write_partitions(merged, f"{folder}/records", [MONTH], max_files)
    write_partitions(state_changes(merged, F.to_date("exported_at")), f"{folder}/runs", [MONTH], max_files)


def film_periods(spark: SparkSession, folder: str) -> DataFrame:
    """One row per film and period: the state, ``valid_from`` and ``valid_to``, NULL for the period that still holds.

    Periods of a film neither overlap nor leave gaps.  A period is closed by
    the change after it, which looks up the one before, so a film with very
    many changes is spread over its months.
    """
    changes = state_changes(spark.read.parquet(f"{folder}/runs"), F.col(MONTH))
    followed = with_previous(changes, "id", "exported_at", F.col(MONTH), STATE, "_before").filter("_before IS NOT NULL")
    closed = followed.select("id", "_before.*", F.col("exported_at").alias("valid_to"))
    last = changes.groupBy("id").agg(F.max(F.struct("exported_at", *STATE)).alias("_last"))
    still = last.select("id", "_last.*", F.lit(None).cast(changes.schema["exported_at"].dataType).alias("valid_to"))
    return closed.unionByName(still).select("id", *STATE, F.col("exported_at").alias("valid_from"), "valid_to")


# Reference SQL (DuckDB, tables registered as views under their names).

FILM_PERIODS_SQL = f"""
WITH g AS (
  SELECT id, exported_at, list_sort(list_distinct(list(genre_id))) AS ids
  FROM ({Q.tag_rows_sql(T.GENRES, "films", "id, exported_at")}) GROUP BY ALL),
r AS (
  SELECT DISTINCT f.id, title, status, {Q.day_sql("release_date")} AS release_day, coalesce(ids, []) AS genre_ids, f.exported_at
  FROM films f LEFT JOIN g ON f.id = g.id AND f.exported_at = g.exported_at),
c AS (
  SELECT * FROM r WINDOW w AS (PARTITION BY id ORDER BY exported_at)
  QUALIFY row_number() OVER w = 1 OR title IS DISTINCT FROM lag(title) OVER w OR status IS DISTINCT FROM lag(status) OVER w
    OR release_day IS DISTINCT FROM lag(release_day) OVER w OR genre_ids IS DISTINCT FROM lag(genre_ids) OVER w)
SELECT id, title, status, release_day, genre_ids, exported_at AS valid_from,
  lead(exported_at) OVER (PARTITION BY id ORDER BY exported_at) AS valid_to FROM c
"""
