"""What the catalogue said in the past: gains per week and figures as once known."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagtrends.functions import sql as Q
from tagtrends.functions import tags as T
from tagtrends.functions.text import date_key
from tagtrends.operators import series
from tagtrends.operators.ordering import sums_before
from tagtrends.plans.films import read_films, with_measures
from tagtrends.plans.ratings import tagged_rows


def weekly_vote_gainers(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """The films that gained the most votes in each calendar week, Monday to Sunday.

    A film's votes at the end of a week are those of its latest record so
    far; only weeks with a new record can bring a gain.  Records are first
    reduced to one per film and week, so the window over a film's weeks is as
    long as the calendar, however often the film was exported.
    """
    films = with_measures(read_films(spark, tables_dir).select("id", "exported_at", "vote_count")).filter("votes is not null")
    weekly = films.groupBy("id", F.trunc(F.to_date("exported_at"), "week").alias("week_start")).agg(
        F.max(F.struct("exported_at", "votes"))["votes"].alias("votes")
    )
    before = F.lag("votes").over(Window.partitionBy("id").orderBy("week_start"))
    gains = weekly.withColumn("gain", F.col("votes") - before).filter("gain > 0")
    best = Window.partitionBy("week_start").orderBy(F.desc("gain"), "id")
    ranked = gains.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)
    return ranked.select("week_start", "rank", "id", "gain", "votes")


def genre_rating_by_export_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each genre's cumulative rating on its release days, as known on every export day.

    Records are summed per genre, release day and export day.  A first running
    sum over the export days gives what was known of each release day, filled
    to the export days in between; a second one over the release days gives
    the cumulative figures.  No intermediate is larger than the result.
    """
    films = read_films(spark, tables_dir).withColumn("export_day", F.to_date("exported_at"))
    # One row per export day, numbered, so that gaps between them cost nothing.
    calendar = films.select("export_day").distinct().withColumn("_n", F.row_number().over(Window.orderBy("export_day")))
    rows = tagged_rows(films, T.GENRES, ["export_day", "day", "votes", "rating"])
    keys = T.GENRES.names
    daily = rows.groupBy(*keys, "day", "export_day").agg(*series.weighted_sums("votes", "rating")).join(calendar, "export_day")
    exports = Window.partitionBy(*keys, "day").orderBy("_n")
    known = daily.select(
        *keys,
        "day",
        F.sum("w").over(exports).alias("w"),
        F.sum("vw").over(exports).alias("vw"),
        "_n",
        F.coalesce(F.lead("_n").over(exports) - 1, calendar.agg(F.max("_n")).scalar()).alias("_until"),
    )
    known = known.select(*keys, "day", "w", "vw", F.explode(F.sequence("_n", "_until")).alias("_n"))
    releases = Window.partitionBy("_n", *keys).orderBy("day")
    summed = known.select("_n", *keys, "day", F.sum("w").over(releases).alias("w"), F.sum("vw").over(releases).alias("vw"))
    return summed.join(calendar, "_n").select(
        "export_day", date_key("day").alias("date"), *keys, F.col("w").alias("vote_count"), series.mean_rating("vw", "w").alias("vote_average")
    )


def rating_at_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each film record, its genres' cumulative votes and rating as they were known when it was exported.

    Only records exported before it count, whatever their release day.
    Copies of a record are summed up first, so each record is joined once.
    """
    keys = T.GENRES.names
    rows = tagged_rows(read_films(spark, tables_dir), T.GENRES, ["id", "exported_at", "day", "votes", "rating"])
    records = rows.groupBy("id", "exported_at", *keys).agg(*series.weighted_sums("votes", "rating"))
    known = sums_before(records, keys, "exported_at", F.to_date("exported_at"), ["w", "vw"])
    return records.select("id", "exported_at", *keys).join(known, ["exported_at", *keys]).select(
        "id", "exported_at", *keys, F.col("w").alias("known_vote_count"), series.mean_rating("vw", "w").alias("known_vote_average")
    )


# --- reference SQL (DuckDB, tables registered as views under their names) --

WEEKLY_GAINERS_SQL = f"""
WITH f AS (SELECT DISTINCT id, exported_at, votes FROM ({Q.MEASURED_FILMS_SQL}) WHERE votes IS NOT NULL),
w AS (SELECT DISTINCT id, CAST(date_trunc('week', exported_at) AS DATE) AS week_start FROM f),
v AS (
  SELECT id, week_start,
    (SELECT arg_max(votes, exported_at) FROM f WHERE f.id = w.id AND exported_at < week_start + INTERVAL 7 DAY) AS votes,
    (SELECT arg_max(votes, exported_at) FROM f WHERE f.id = w.id AND exported_at < week_start) AS earlier
  FROM w)
SELECT week_start, CAST(rank AS INTEGER) AS rank, id, gain, votes FROM (
  SELECT *, votes - earlier AS gain, row_number() OVER (PARTITION BY week_start ORDER BY votes - earlier DESC, id) AS rank
  FROM v WHERE votes > earlier)
WHERE rank <= 10
"""

RATING_BY_EXPORT_DAY_SQL = f"""
WITH tr AS (
  SELECT * FROM ({Q.tag_rows_sql(T.GENRES, f"({Q.MEASURED_FILMS_SQL})", "CAST(exported_at AS DATE) AS e, day, votes, rating")})
  WHERE day IS NOT NULL),
s AS (SELECT genre_id, genre_name, day, e, sum(votes) AS w, sum(votes * rating) AS vw FROM tr GROUP BY ALL),
x AS (SELECT DISTINCT CAST(exported_at AS DATE) AS export_day FROM films),
k AS (SELECT export_day, genre_id, genre_name, day, sum(w) AS w, sum(vw) AS vw FROM x JOIN s ON e <= export_day GROUP BY ALL)
SELECT export_day, CAST(strftime(day, '%Y%m%d') AS INTEGER) AS date, genre_id, genre_name,
  sum(w) OVER p AS vote_count, sum(vw) OVER p / NULLIF(sum(w) OVER p, 0) AS vote_average
FROM k WINDOW p AS (PARTITION BY export_day, genre_id, genre_name ORDER BY day)
"""

RATING_AT_EXPORT_SQL = f"""
WITH tr AS (
  SELECT * FROM ({Q.tag_rows_sql(T.GENRES, f"({Q.MEASURED_FILMS_SQL})", "id, exported_at, day, votes, rating")}) WHERE day IS NOT NULL)
SELECT DISTINCT id, exported_at, genre_id, genre_name, sum(votes) OVER p AS known_vote_count,
  sum(votes * rating) OVER p / NULLIF(sum(votes) OVER p, 0) AS known_vote_average
FROM tr WINDOW p AS (PARTITION BY genre_id, genre_name ORDER BY exported_at
  RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
"""
