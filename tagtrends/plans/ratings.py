"""Daily cumulative ratings of film tags.

For a tag kind (genres, keywords, companies, countries, spoken languages,
original language, cast members...) and every calendar day, the total votes
and the vote-weighted mean rating of all film records released up to that
day, one gap-free series per tag from its first release day to a horizon.
Every record counts, re-exports and repeats included; see
:mod:`tagtrends.plans.latest` for the once-per-film variants.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tagtrends.functions import sql as Q
from tagtrends.functions import tags as T
from tagtrends.functions.text import date_key
from tagtrends.operators import series
from tagtrends.operators.lineage import cut
from tagtrends.operators.median import running_median
from tagtrends.operators.tags import explode_tags, observe_invalid, with_tags
from tagtrends.plans.films import read_films, with_measures

SERIES_COLUMNS = ["date", "vote_count", "vote_average", "year"]


def tagged_rows(
    films: DataFrame,
    source: T.TagSource,
    keep: Sequence[str] = ("day", "votes", "rating"),
    observe: bool = False,
    observation: Observation | None = None,
) -> DataFrame:
    """Dated, measured film records, one row per valid tag of ``source``.

    With ``observe`` (or an ``observation`` to fill) the number of records
    with invalid tag text is recorded as an observed metric of the query
    (``invalid_records``), gathered by its first action at no extra pass.
    """
    parsed = with_tags(with_measures(films), source)
    if observe or observation is not None:
        parsed, _ = observe_invalid(parsed, source, observation=observation)
    rows = explode_tags(parsed, keep)
    return rows.filter(F.col("day").isNotNull()) if "day" in keep else rows


def tag_series(
    films: DataFrame,
    source: T.TagSource,
    horizon: dt.date | str | None = None,
    observation: Observation | None = None,
) -> DataFrame:
    """The gap-free cumulative series of each tag of ``source``.

    The horizon defaults to the latest release day of any tagged record.
    """
    rows = tagged_rows(films, source, observe=True, observation=observation)
    end = None if horizon is None else F.lit(str(horizon)).cast("date")
    out = series.cumulative_daily(rows, source.names, horizon=end)
    return out.select("date", *source.names, "vote_count", "vote_average", "year")


def genre_ratings(
    films: DataFrame,
    horizon: dt.date | str | None = None,
    observation: Observation | None = None,
) -> DataFrame:
    """Daily cumulative votes and weighted rating per genre (id and exact name)."""
    return tag_series(films, T.GENRES, horizon, observation)


# --- queries over a folder of tables -------------------------------------


def flatten_genres(spark: SparkSession, tables_dir: str, observation: Observation | None = None) -> DataFrame:
    """One row per film record and genre tag, text fields copied as they are.

    Records with NULL or empty genres, or text without any id, give no rows;
    records whose genres text is invalid are dropped.  Their number is in
    ``observation.get["invalid_records"]`` once the result has been computed.
    """
    films = read_films(spark, tables_dir)
    parsed, _ = observe_invalid(with_tags(films, T.GENRES), T.GENRES, observation=observation)
    return explode_tags(parsed, ["release_date", "vote_average", "vote_count"])


def genre_median_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily vote-weighted median rating per genre, over all films released up to each day."""
    rows = tagged_rows(read_films(spark, tables_dir), T.GENRES)
    medians = cut(running_median(rows, T.GENRES.names, "day", "rating", "votes").withColumnRenamed("median", "median_rating"))
    return series.hold_values(medians, T.GENRES.names, "day", series.latest_day(medians))


def genre_days_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each dated genre row repeated on every day up to the latest release day.

    This is the expand-first intermediate of the cumulative rating, kept as
    its own query to inspect and test; its size is rows x days.
    """
    films = read_films(spark, tables_dir)
    rows = tagged_rows(
        films, T.GENRES, keep=["vote_average", "vote_count", "day"]
    )
    filled = series.fill_days(rows, "day")
    return filled.select("vote_average", "vote_count", "genre_id", "genre_name", "date")


def genre_daily_weighted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total votes and weighted mean rating per release day and genre."""
    rows = tagged_rows(read_films(spark, tables_dir), T.GENRES)
    return series.weighted_rating(rows, T.GENRES.names)


def genre_vote_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each genre row's share of its release day and genre's total votes."""
    rows = tagged_rows(read_films(spark, tables_dir), T.GENRES)
    return series.share_of_total(rows, T.GENRES.names)


def genre_ratings_until(spark: SparkSession, tables_dir: str, horizon: str = "2024-06-30") -> DataFrame:
    """The genre series up to a fixed horizon day, as rows."""
    return genre_ratings(read_films(spark, tables_dir), horizon)


def genre_ratings_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The genre series up to the latest release day of any tagged record."""
    return genre_ratings(read_films(spark, tables_dir))


def keyword_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily cumulative series per plot keyword."""
    return tag_series(read_films(spark, tables_dir), T.KEYWORDS)


def company_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily cumulative series per production company."""
    return tag_series(read_films(spark, tables_dir), T.COMPANIES)


def country_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily cumulative series per production country."""
    return tag_series(read_films(spark, tables_dir), T.COUNTRIES)


def spoken_language_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily cumulative series per spoken language."""
    return tag_series(read_films(spark, tables_dir), T.LANGUAGES)


def original_language_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily cumulative series per original language code (one tag per record)."""
    films = with_measures(read_films(spark, tables_dir))
    rows = films.filter(F.col("day").isNotNull() & F.col("original_language").isNotNull())
    out = series.cumulative_daily(rows.select("original_language", "day", "votes", "rating"), ["original_language"])
    return out


def genre_country_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily cumulative series per genre within each production country.

    A record's tags are all (genre, country) pairs of its valid genre and
    country tags; the pairs are built per record from two short arrays.
    """
    films = with_measures(read_films(spark, tables_dir)).select(
        "day", "votes", "rating", "genres", "production_countries"
    )
    parsed = with_tags(with_tags(films, T.GENRES, "g"), T.COUNTRIES, "c").filter(
        F.col("day").isNotNull()
        & (F.col("g.status") == T.VALID)
        & (F.col("c.status") == T.VALID)
    )
    rows = (
        parsed.select("day", "votes", "rating", F.inline("g.tags"), "c")
        .select("day", "votes", "rating", "genre_id", "genre_name", F.inline("c.tags"))
        .drop("country_name")
    )
    keys = ["genre_id", "genre_name", "country_code"]
    return series.cumulative_daily(rows, keys).select("date", *keys, *SERIES_COLUMNS[1:])


def genre_rating_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each genre's cumulative values on its release days, with the previous ones.

    The running sums are taken over the per-day totals only, so no day
    filling happens; ``lag`` over the same window brings the previous change.
    """
    rows = tagged_rows(read_films(spark, tables_dir), T.GENRES)
    keys = T.GENRES.names
    daily = series.daily_totals(rows, keys)
    by_day = Window.partitionBy(*keys).orderBy("day")
    running = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = daily.select(
        *keys,
        date_key("day").alias("date"),
        F.sum("w").over(running).alias("cw"),
        F.sum("vw").over(running).alias("cvw"),
    ).select(
        "date",
        *keys,
        F.col("cw").cast("double").alias("vote_count"),
        series.mean_rating("cvw", "cw").alias("vote_average"),
    )
    by_date = Window.partitionBy(*keys).orderBy("date")
    previous = [F.lag(c).over(by_date).alias(f"prev_{c}") for c in ("date", "vote_count", "vote_average")]
    return cum.select("*", *previous)


# --- reference SQL (DuckDB, tables registered as views under their names) --

_MEASURED = f"({Q.MEASURED_FILMS_SQL})"


def _tag_series_sql(source: T.TagSource, horizon: str | None = None) -> str:
    return Q.cumulative_sql(Q.tag_rows_sql(source, _MEASURED, "day, votes, rating"), source.names, horizon)


FLATTENED_GENRES_SQL = Q.tag_rows_sql(T.GENRES, "films", "release_date, vote_average, vote_count")

GENRE_DAYS_FILLED_SQL = f"""
WITH tr AS ({Q.tag_rows_sql(T.GENRES, _MEASURED, "day, vote_average, vote_count")}),
dated AS (SELECT * FROM tr WHERE day IS NOT NULL),
filled AS (
  SELECT vote_average, vote_count, genre_id, genre_name,
    CAST(unnest(generate_series(CAST(day AS TIMESTAMP), CAST((SELECT max(day) FROM dated) AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS d
  FROM dated)
SELECT vote_average, vote_count, genre_id, genre_name, CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date FROM filled
"""

GENRE_DAILY_WEIGHTED_SQL = f"""
WITH tr AS ({Q.tag_rows_sql(T.GENRES, _MEASURED, "day, votes, rating")})
SELECT CAST(strftime(day, '%Y%m%d') AS INTEGER) AS date, genre_id, genre_name,
  CAST(sum(votes) AS DOUBLE) AS vote_count,
  CAST(sum(votes * rating) AS DOUBLE) / NULLIF(CAST(sum(votes) AS DOUBLE), 0) AS vote_average
FROM tr WHERE day IS NOT NULL GROUP BY day, genre_id, genre_name
"""

GENRE_VOTE_SHARES_SQL = f"""
WITH tr AS ({Q.tag_rows_sql(T.GENRES, _MEASURED, "day, votes")}),
t AS (SELECT *, sum(votes) OVER (PARTITION BY day, genre_id, genre_name) AS total FROM tr WHERE day IS NOT NULL)
SELECT CAST(strftime(day, '%Y%m%d') AS INTEGER) AS date, genre_id, genre_name, votes AS vote_count,
  CAST(total AS DOUBLE) AS total,
  CAST(votes AS DOUBLE) / NULLIF(CAST(total AS DOUBLE), 0) AS share
FROM t
"""

GENRE_RATINGS_SQL = _tag_series_sql(T.GENRES)
GENRE_RATINGS_UNTIL_SQL = _tag_series_sql(T.GENRES, "2024-06-30")
KEYWORD_RATINGS_SQL = _tag_series_sql(T.KEYWORDS)
COMPANY_RATINGS_SQL = _tag_series_sql(T.COMPANIES)
COUNTRY_RATINGS_SQL = _tag_series_sql(T.COUNTRIES)
SPOKEN_LANGUAGE_RATINGS_SQL = _tag_series_sql(T.LANGUAGES)
ORIGINAL_LANGUAGE_RATINGS_SQL = Q.cumulative_sql(
    f"SELECT original_language, day, votes, rating FROM {_MEASURED} WHERE original_language IS NOT NULL",
    ["original_language"],
)
GENRE_COUNTRY_RATINGS_SQL = Q.cumulative_sql(
    f"""
    WITH f AS (SELECT row_number() OVER () AS rid, * FROM {_MEASURED}),
    g AS ({Q.tag_rows_sql(T.GENRES, "f", "rid, day, votes, rating")}),
    c AS ({Q.tag_rows_sql(T.COUNTRIES, "f", "rid")})
    SELECT g.genre_id, g.genre_name, c.country_code, g.day, g.votes, g.rating FROM g JOIN c USING (rid)
    """,
    ["genre_id", "genre_name", "country_code"],
)

GENRE_RATING_CHANGES_SQL = f"""
WITH tr AS ({Q.tag_rows_sql(T.GENRES, _MEASURED, "day, votes, rating")}),
daily AS (
  SELECT genre_id, genre_name, day, sum(votes) AS w,
    sum(votes * rating) AS vw
  FROM tr WHERE day IS NOT NULL GROUP BY ALL),
cum AS (
  SELECT genre_id, genre_name, day,
    CAST(sum(w) OVER s AS DOUBLE) AS vote_count,
    CAST(sum(vw) OVER s AS DOUBLE) / NULLIF(CAST(sum(w) OVER s AS DOUBLE), 0) AS vote_average
  FROM daily
  WINDOW s AS (PARTITION BY genre_id, genre_name ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT CAST(strftime(day, '%Y%m%d') AS INTEGER) AS date, genre_id, genre_name, vote_count, vote_average,
  CAST(strftime(lag(day) OVER p, '%Y%m%d') AS INTEGER) AS prev_date,
  lag(vote_count) OVER p AS prev_vote_count, lag(vote_average) OVER p AS prev_vote_average
FROM cum WINDOW p AS (PARTITION BY genre_id, genre_name ORDER BY day)
"""

GENRE_MEDIANS_SQL = f"""
WITH tr AS (SELECT * FROM ({Q.tag_rows_sql(T.GENRES, f"({Q.MEASURED_FILMS_SQL})", "day, votes, rating")}) WHERE day IS NOT NULL),
d AS (SELECT DISTINCT genre_id, genre_name, day FROM tr),
v AS (SELECT genre_id, genre_name, day, rating, sum(votes) AS n FROM tr WHERE rating IS NOT NULL AND votes > 0 GROUP BY ALL),
c AS (
  SELECT d.genre_id, d.genre_name, d.day, v.rating, sum(v.n) AS n FROM d
  JOIN v ON v.genre_id = d.genre_id AND v.genre_name = d.genre_name AND v.day <= d.day GROUP BY ALL),
u AS (
  SELECT *, sum(n) OVER (PARTITION BY genre_id, genre_name, day ORDER BY rating) AS upto,
    sum(n) OVER (PARTITION BY genre_id, genre_name, day) AS total FROM c),
m AS (
  SELECT d.*, median_rating FROM d LEFT JOIN (
    SELECT genre_id, genre_name, day, min(rating) AS median_rating FROM u WHERE upto >= total / 2 GROUP BY ALL)
  USING (genre_id, genre_name, day)),
days AS (
  SELECT genre_id, genre_name, median_rating, unnest(generate_series(CAST(day AS TIMESTAMP), CAST(coalesce(
    lead(day) OVER (PARTITION BY genre_id, genre_name ORDER BY day) - 1, (SELECT max(day) FROM d)) AS TIMESTAMP), INTERVAL 1 DAY)) AS t FROM m)
SELECT CAST(strftime(t, '%Y%m%d') AS INTEGER) AS date, genre_id, genre_name, median_rating, CAST(year(t) AS INTEGER) AS year FROM days
"""
