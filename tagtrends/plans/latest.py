"""Questions that count each film once, by its latest delivered record.

A film's latest record is the one with the greatest ``exported_at``
(:func:`tagtrends.plans.films.latest_films`).  Within one record a tag
listed twice counts once.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tagtrends.functions import sql as Q
from tagtrends.functions import tags as T
from tagtrends.functions.text import date_key, month_key, whole_or_null
from tagtrends.operators import series
from tagtrends.operators.tags import with_tags
from tagtrends.plans.films import latest_films, read_films, read_table
from tagtrends.plans.ratings import genre_ratings, tagged_rows


def _fold(titles: pd.Series) -> pd.Series:
    return titles.map(lambda t: None if t is None else " ".join(t.split()).casefold())


def distinct_tag_rows(
    films: DataFrame, source: T.TagSource, keep: Sequence[str], name: str = "_tags"
) -> DataFrame:
    """One row per record and distinct valid tag of ``source``.

    Over latest records (one per id) the rows are unique per (id, tag), so
    per-tag film counts are plain row counts, with no distinct aggregation.
    """
    parsed = with_tags(films, source, name).filter(F.col(f"{name}.status") == T.VALID)
    return parsed.select(*keep, F.inline(F.array_distinct(F.col(f"{name}.tags"))))


def distinct_tag_pairs(films: DataFrame, first: T.TagSource, second: T.TagSource, keep: Sequence[str]) -> DataFrame:
    """One row per record and pair of distinct valid tags of two kinds; both lists are parsed once per record."""
    parsed = with_tags(with_tags(films, first, "_a"), second, "_b")
    parsed = parsed.filter((F.col("_a.status") == T.VALID) & (F.col("_b.status") == T.VALID))
    firsts = parsed.select(*keep, F.array_distinct("_b.tags").alias("_b"), F.inline(F.array_distinct("_a.tags")))
    return firsts.select(*keep, *first.names, F.inline("_b"))


def genre_ratings_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily cumulative genre series over each film's latest record only."""
    return genre_ratings(latest_films(spark, tables_dir, "genres", "day", "votes", "rating"))


def release_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Films by release year, genre and production country, with every subtotal; NULL stands for all films.

    A film enters each cell that it belongs to once, those that leave columns
    open included, so cells are counted without telling films apart again,
    and the counts are combined before the shuffle.
    """
    films = latest_films(spark, tables_dir, "genres", "production_countries", "day")
    parsed = with_tags(with_tags(films, T.GENRES, "_genres"), T.COUNTRIES, "_countries")

    def with_all(values: Column, kind: str) -> Column:
        """The distinct values and a NULL that stands for all."""
        return F.array_distinct(F.concat(F.array(F.lit(None).cast(kind)), F.coalesce(values, F.array().cast(f"array<{kind}>"))))

    cells = parsed.select(
        F.explode(with_all(F.array(F.year("day")), "int")).alias("year"),
        with_all(F.transform("_genres.tags", lambda tag: tag["genre_id"]), "int").alias("_genres"),
        with_all(F.transform("_countries.tags", lambda tag: tag["country_code"]), "string").alias("_countries"),
    )
    cells = cells.select("year", F.explode("_genres").alias("genre_id"), "_countries")
    cells = cells.select("year", "genre_id", F.explode("_countries").alias("country_code"))
    return cells.groupBy("year", "genre_id", "country_code").agg(F.count(F.lit(1)).alias("films"))


def genre_yearly(films_latest: DataFrame) -> DataFrame:
    """Per release year and genre: films, total votes and weighted rating."""
    rows = distinct_tag_rows(
        films_latest.filter(F.col("day").isNotNull()), T.GENRES, ["id", "day", "votes", "rating"]
    )
    keys = ["year", *T.GENRES.names]
    agg = rows.withColumn("year", F.year("day")).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("films"), *series.weighted_sums("votes", "rating")
    )
    return agg.select(
        *keys,
        "films",
        F.col("w").cast("double").alias("vote_count"),
        series.mean_rating("vw", "w").alias("vote_average"),
    )


def genre_yearly_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per release year and genre, films, votes and weighted rating, films once."""
    return genre_yearly(latest_films(spark, tables_dir, "genres", "day", "votes", "rating"))


def top_genres_per_year(spark: SparkSession, tables_dir: str, top: int = 3) -> DataFrame:
    """The genres whose films released in each year gathered the most votes."""
    yearly = genre_yearly(latest_films(spark, tables_dir, "genres", "day", "votes", "rating")).filter(F.col("vote_count").isNotNull())
    order = Window.partitionBy("year").orderBy(
        F.col("vote_count").desc(), F.col("genre_id").asc(), F.col("genre_name").asc()
    )
    ranked = yearly.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return ranked.select("year", F.col("rank").cast("int"), "genre_id", "genre_name", "vote_count")


def tags_per_film(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many films list 0, 1, 2... distinct genres in their latest record."""
    latest = with_tags(latest_films(spark, tables_dir, "genres"), T.GENRES)
    counts = latest.select(
        "id",
        F.coalesce(
            F.size(F.array_distinct(F.transform("_tags.tags", lambda t: t["genre_id"]))),
            F.lit(0),
        ).alias("tags"),
    )
    # A NULL array has size -1 in legacy mode and NULL otherwise.
    counts = counts.withColumn("tags", F.greatest(F.col("tags"), F.lit(0)).cast("int"))
    return counts.groupBy("tags").agg(F.count(F.lit(1)).alias("films"))


def genre_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Films carrying each unordered pair of distinct genre ids together.

    Pairs are built inside each film's own (short) genre list, never across
    films, then counted with a partially aggregated group-by.
    """
    latest = with_tags(latest_films(spark, tables_dir, "genres"), T.GENRES)
    ids = latest.filter(F.col("_tags.status") == T.VALID).select(
        "id", F.array_sort(F.array_distinct(F.transform("_tags.tags", lambda t: t["genre_id"]))).alias("g")
    )
    pairs = ids.select(
        "id",
        F.explode(
            F.flatten(
                F.transform(
                    "g",
                    lambda x, i: F.transform(
                        F.slice("g", i + 2, F.greatest(F.size("g") - i - 1, F.lit(0))),
                        lambda y: F.struct(x.alias("genre_a"), y.alias("genre_b")),
                    ),
                )
            )
        ).alias("p"),
    )
    return pairs.groupBy(F.col("p.genre_a").alias("genre_a"), F.col("p.genre_b").alias("genre_b")).agg(
        F.count(F.lit(1)).alias("films")
    )


def release_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly releases per genre, months without releases filled as zero."""
    latest = latest_films(spark, tables_dir, "genres", "day").filter(F.col("day").isNotNull())
    rows = distinct_tag_rows(latest, T.GENRES, ["id", "day"])
    keys = T.GENRES.names
    monthly = rows.groupBy(*keys, F.trunc("day", "month").alias("m")).agg(
        F.count(F.lit(1)).alias("films")
    )
    last = series.latest_total_day(monthly, "m")
    by_month = Window.partitionBy(*keys).orderBy("m")
    segments = monthly.select(
        *keys,
        "m",
        "films",
        F.coalesce(F.add_months(F.lead("m").over(by_month), -1), last).alias("_to"),
    )
    filled = segments.select(
        *keys,
        "m",
        "films",
        F.explode(F.sequence("m", "_to", F.expr("INTERVAL 1 MONTH"))).alias("_m"),
    )
    return filled.select(
        month_key("_m").alias("month"),
        *keys,
        F.when(F.col("_m") == F.col("m"), F.col("films")).otherwise(F.lit(0)).cast("bigint").alias("films"),
    )


def genre_financials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per release year and genre, budgets and revenues of films reporting both."""
    latest = latest_films(spark, tables_dir, "genres", "day", "budget", "revenue").filter(F.col("day").isNotNull())
    money = latest.withColumns(
        {"_budget": whole_or_null("budget"), "_revenue": whole_or_null("revenue")}
    ).filter((F.col("_budget") > 0) & (F.col("_revenue") > 0))
    rows = distinct_tag_rows(money, T.GENRES, ["id", "day", "_budget", "_revenue"])
    keys = ["year", *T.GENRES.names]
    agg = rows.withColumn("year", F.year("day")).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("films"),
        F.sum("_budget").alias("budget"),
        F.sum("_revenue").alias("revenue"),
    )
    return agg.withColumn("ratio", F.col("revenue").cast("double") / F.col("budget").cast("double"))


def runtime_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per genre, mean and exact median running time of its films."""
    latest = latest_films(spark, tables_dir, "genres", "runtime")
    timed = latest.withColumn("_runtime", whole_or_null("runtime")).filter(F.col("_runtime") > 0)
    rows = distinct_tag_rows(timed, T.GENRES, ["id", "_runtime"])
    return rows.groupBy(*T.GENRES.names).agg(
        F.count(F.lit(1)).alias("films"),
        F.avg("_runtime").alias("mean_runtime"),
        F.percentile(F.col("_runtime").cast("double"), 0.5).alias("median_runtime"),
    )


def language_share_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each original language among each year's released films."""
    latest = latest_films(spark, tables_dir, "original_language", "day").filter(F.col("day").isNotNull())
    counts = latest.groupBy(F.year("day").alias("year"), "original_language").agg(
        F.count(F.lit(1)).alias("films")
    )
    # One row per (year, language) here, so the window holds a year's languages.
    total = F.sum("films").over(Window.partitionBy("year"))
    return counts.withColumn("share", F.col("films") / total)


def keyword_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Films released per year for each plot keyword."""
    latest = latest_films(spark, tables_dir, "keywords", "day").filter(F.col("day").isNotNull())
    rows = distinct_tag_rows(latest, T.KEYWORDS, ["id", "day"])
    return rows.groupBy(F.year("day").alias("year"), *T.KEYWORDS.names).agg(
        F.count(F.lit(1)).alias("films")
    )


def top_keywords_per_genre(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """The plot keywords most often attached to each genre's films.

    ``row_number() <= top`` lets Spark insert a partial per-group limit
    before the shuffle, so each task sends at most ``top`` keywords per genre.
    """
    latest = latest_films(spark, tables_dir, "genres", "keywords")
    pairs = distinct_tag_pairs(latest, T.GENRES, T.KEYWORDS, ["id"])
    counts = pairs.groupBy(*T.GENRES.names, "keyword_id").agg(F.count_distinct("id").alias("films"))
    order = Window.partitionBy(*T.GENRES.names).orderBy(F.col("films").desc(), F.col("keyword_id").asc())
    ranked = counts.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return ranked.select(*T.GENRES.names, F.col("rank").cast("int"), "keyword_id", "films")


def genre_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every spelling under which a genre id appears, and whether it is canonical."""
    films = read_films(spark, tables_dir).select("genres")
    rows = distinct_tag_rows(films, T.GENRES, [])
    counts = rows.groupBy(*T.GENRES.names).agg(F.count(F.lit(1)).alias("records"))
    canonical = read_table(spark, tables_dir, "genres").select(
        F.col("genre_id").cast("int").alias("genre_id"),
        F.col("name").alias("genre_name"),
        F.lit(True).alias("canonical"),
    )
    joined = counts.join(canonical, T.GENRES.names, "left")
    return joined.select(*T.GENRES.names, "records", F.coalesce("canonical", F.lit(False)).alias("canonical"))


def genre_year_end_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each genre's cumulative votes and rating at the end of every year."""
    rows = tagged_rows(read_films(spark, tables_dir), T.GENRES)
    out = series.year_end_values(rows, T.GENRES.names)
    return out.select("year", *T.GENRES.names, "date", "vote_count", "vote_average")


def genre_daily_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The genres ranked on every day by cumulative weighted rating.

    Ties (after rounding to six places) share a rank and the next rank skips.
    """
    daily = genre_ratings(read_films(spark, tables_dir)).filter(F.col("vote_average").isNotNull())
    rounded = daily.withColumn("vote_average", F.round("vote_average", 6))
    order = Window.partitionBy("date").orderBy(F.col("vote_average").desc())
    return rounded.select(
        "date",
        *T.GENRES.names,
        "vote_average",
        "vote_count",
        F.rank().over(order).cast("int").alias("rank"),
    )


def rating_at_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each film and genre, the genre's standing the day before release.

    The film's latest record is looked up in the gap-free series over all
    records by an equi-join on (genre, day before release).
    """
    films = read_films(spark, tables_dir)
    latest = latest_films(spark, tables_dir, "genres", "day").filter(F.col("day").isNotNull())
    tagged = distinct_tag_rows(latest, T.GENRES, ["id", "day"]).withColumn(
        "date", date_key(F.date_sub("day", 1))
    )
    history = genre_ratings(films).select(
        "date",
        *T.GENRES.names,
        F.col("vote_count").alias("prior_vote_count"),
        F.col("vote_average").alias("prior_vote_average"),
    )
    joined = tagged.join(history, ["date", *T.GENRES.names], "left")
    return joined.select(
        "id", *T.GENRES.names, F.col("day").alias("release_day"), "prior_vote_count", "prior_vote_average"
    )


# --- reference SQL (DuckDB, tables registered as views under their names) --

_LATEST = f"({Q.LATEST_FILMS_SQL})"
_LATEST_GENRES = Q.tag_rows_sql(T.GENRES, _LATEST, "id, day, votes, rating, budget, revenue, runtime", distinct=True)

GENRE_RATINGS_LATEST_SQL = Q.cumulative_sql(
    Q.tag_rows_sql(T.GENRES, _LATEST, "day, votes, rating"), T.GENRES.names
)

GENRE_YEARLY_SQL = f"""
WITH tr AS ({_LATEST_GENRES})
SELECT CAST(year(day) AS INTEGER) AS year, genre_id, genre_name, count(DISTINCT id) AS films,
  CAST(sum(votes) AS DOUBLE) AS vote_count,
  CAST(sum(votes * rating) AS DOUBLE) / NULLIF(CAST(sum(votes) AS DOUBLE), 0) AS vote_average
FROM tr WHERE day IS NOT NULL GROUP BY ALL
"""

TOP_GENRES_PER_YEAR_SQL = f"""
SELECT year, CAST(rank AS INTEGER) AS rank, genre_id, genre_name, vote_count FROM (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY vote_count DESC, genre_id, genre_name) AS rank
  FROM ({GENRE_YEARLY_SQL}) WHERE vote_count IS NOT NULL)
WHERE rank <= 3
"""

TAGS_PER_FILM_SQL = f"""
WITH l AS (SELECT id, genres FROM {_LATEST}),
n AS (
  SELECT l.id, count(DISTINCT t.genre_id) AS tags
  FROM l LEFT JOIN ({Q.tag_rows_sql(T.GENRES, "l", "id")}) t USING (id) GROUP BY l.id)
SELECT CAST(tags AS INTEGER) AS tags, count(*) AS films FROM n GROUP BY tags
"""

GENRE_PAIR_COUNTS_SQL = f"""
WITH g AS (SELECT DISTINCT id, genre_id FROM ({_LATEST_GENRES}))
SELECT a.genre_id AS genre_a, b.genre_id AS genre_b, count(DISTINCT a.id) AS films
FROM g a JOIN g b ON a.id = b.id AND a.genre_id < b.genre_id GROUP BY ALL
"""

RELEASE_CALENDAR_SQL = f"""
WITH tr AS (SELECT * FROM ({_LATEST_GENRES}) WHERE day IS NOT NULL),
m AS (SELECT genre_id, genre_name, date_trunc('month', day) AS m, count(DISTINCT id) AS films FROM tr GROUP BY ALL),
cal AS (
  SELECT genre_id, genre_name, CAST(unnest(generate_series(lo, (SELECT max(m) FROM m), INTERVAL 1 MONTH)) AS DATE) AS m
  FROM (SELECT genre_id, genre_name, CAST(min(m) AS TIMESTAMP) AS lo FROM m GROUP BY ALL))
SELECT CAST(strftime(cal.m, '%Y%m') AS INTEGER) AS month, cal.genre_id, cal.genre_name, coalesce(m.films, 0) AS films
FROM cal LEFT JOIN m ON cal.genre_id = m.genre_id AND cal.genre_name = m.genre_name AND cal.m = m.m
"""

GENRE_FINANCIALS_SQL = f"""
WITH tr AS (
  SELECT *, {Q.whole_sql('budget')} AS b, {Q.whole_sql('revenue')} AS r FROM ({_LATEST_GENRES}) WHERE day IS NOT NULL)
SELECT CAST(year(day) AS INTEGER) AS year, genre_id, genre_name, count(DISTINCT id) AS films,
  CAST(sum(b) AS BIGINT) AS budget, CAST(sum(r) AS BIGINT) AS revenue, CAST(sum(r) AS DOUBLE) / CAST(sum(b) AS DOUBLE) AS ratio
FROM tr WHERE b > 0 AND r > 0 GROUP BY ALL
"""

RUNTIME_BY_GENRE_SQL = f"""
WITH tr AS (SELECT *, {Q.whole_sql('runtime')} AS rt FROM ({_LATEST_GENRES}))
SELECT genre_id, genre_name, count(DISTINCT id) AS films, avg(rt) AS mean_runtime,
  quantile_cont(CAST(rt AS DOUBLE), 0.5) AS median_runtime
FROM tr WHERE rt > 0 GROUP BY ALL
"""

LANGUAGE_SHARE_SQL = f"""
WITH l AS (SELECT id, original_language, CAST(year(day) AS INTEGER) AS year FROM {_LATEST} WHERE day IS NOT NULL),
c AS (SELECT year, original_language, count(DISTINCT id) AS films FROM l GROUP BY ALL)
SELECT year, original_language, films,
  films / (SELECT count(DISTINCT id) FROM l WHERE l.year = c.year) AS share
FROM c
"""

KEYWORD_TRENDS_SQL = f"""
WITH tr AS ({Q.tag_rows_sql(T.KEYWORDS, _LATEST, "id, day", distinct=True)})
SELECT CAST(year(day) AS INTEGER) AS year, keyword_id, keyword_name, count(DISTINCT id) AS films
FROM tr WHERE day IS NOT NULL GROUP BY ALL
"""

TOP_KEYWORDS_PER_GENRE_SQL = f"""
WITH g AS (SELECT DISTINCT id, genre_id, genre_name FROM ({_LATEST_GENRES})),
k AS (SELECT DISTINCT id, keyword_id FROM ({Q.tag_rows_sql(T.KEYWORDS, _LATEST, "id")})),
c AS (SELECT genre_id, genre_name, keyword_id, count(DISTINCT id) AS films FROM g JOIN k USING (id) GROUP BY ALL)
SELECT genre_id, genre_name, CAST(rank AS INTEGER) AS rank, keyword_id, films FROM (
  SELECT *, row_number() OVER (PARTITION BY genre_id, genre_name ORDER BY films DESC, keyword_id) AS rank FROM c)
WHERE rank <= 10
"""

GENRE_NAME_VARIANTS_SQL = f"""
WITH f AS (SELECT row_number() OVER () AS rid, genres FROM films),
tr AS (SELECT DISTINCT rid, genre_id, genre_name FROM ({Q.tag_rows_sql(T.GENRES, "f", "rid")}))
SELECT tr.genre_id, tr.genre_name, count(*) AS records,
  bool_or(g.genre_id IS NOT NULL) AS canonical
FROM tr LEFT JOIN genres g ON g.genre_id = tr.genre_id AND g.name = tr.genre_name
GROUP BY tr.genre_id, tr.genre_name
"""

GENRE_YEAR_END_SQL = f"""
SELECT year, genre_id, genre_name, date, vote_count, vote_average FROM (
  SELECT *, row_number() OVER (PARTITION BY genre_id, genre_name, year ORDER BY date DESC) AS k
  FROM ({Q.cumulative_sql(Q.tag_rows_sql(T.GENRES, f"({Q.MEASURED_FILMS_SQL})", "day, votes, rating"), T.GENRES.names)}))
WHERE k = 1
"""

GENRE_DAILY_RANK_SQL = f"""
WITH s AS (
  SELECT date, genre_id, genre_name, round(vote_average, 6) AS vote_average, vote_count
  FROM ({Q.cumulative_sql(Q.tag_rows_sql(T.GENRES, f"({Q.MEASURED_FILMS_SQL})", "day, votes, rating"), T.GENRES.names)})
  WHERE vote_average IS NOT NULL)
SELECT date, genre_id, genre_name, vote_average, vote_count,
  CAST(rank() OVER (PARTITION BY date ORDER BY vote_average DESC) AS INTEGER) AS rank
FROM s
"""

RATING_AT_RELEASE_SQL = f"""
WITH s AS ({Q.cumulative_sql(Q.tag_rows_sql(T.GENRES, f"({Q.MEASURED_FILMS_SQL})", "day, votes, rating"), T.GENRES.names)}),
l AS (SELECT DISTINCT id, genre_id, genre_name, day FROM ({_LATEST_GENRES}) WHERE day IS NOT NULL)
SELECT l.id, l.genre_id, l.genre_name, l.day AS release_day,
  s.vote_count AS prior_vote_count, s.vote_average AS prior_vote_average
FROM l LEFT JOIN s ON s.genre_id = l.genre_id AND s.genre_name = l.genre_name
  AND s.date = CAST(strftime(l.day - INTERVAL 1 DAY, '%Y%m%d') AS INTEGER)
"""


def title_key(title):
    """Trimmed title with inner white space collapsed and Unicode full case folding.

    Spark has no built-in full case folding (``lower(upper(x))`` differs
    from it, for instance on a Greek final sigma), so this one step runs as an
    Arrow-batched pandas function; everything around it stays in Spark.
    """
    return pandas_udf(_fold, "string")(title)


def title_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of distinct films sharing a normalised title and release year."""
    latest = latest_films(spark, tables_dir, "title", "day").filter(F.col("title").isNotNull() & F.col("day").isNotNull())
    keyed = latest.select("id", title_key(F.col("title")).alias("title_key"), F.year("day").alias("year"))
    groups = keyed.groupBy("title_key", "year").agg(F.array_sort(F.collect_set("id")).alias("ids"))
    return groups.withColumn("films", F.size("ids").cast("bigint")).filter(F.col("films") >= 2)

_LATEST_SQL = f"({Q.LATEST_FILMS_SQL})"
RELEASE_CUBE_SQL = f"""
WITH f AS (SELECT id, CAST(year(day) AS INTEGER) AS year FROM {_LATEST_SQL}),
g AS (SELECT DISTINCT id, genre_id FROM ({Q.tag_rows_sql(T.GENRES, _LATEST_SQL, "id")})),
c AS (SELECT DISTINCT id, country_code FROM ({Q.tag_rows_sql(T.COUNTRIES, _LATEST_SQL, "id")}))
SELECT year, genre_id, country_code, count(DISTINCT id) AS films
FROM f LEFT JOIN g USING (id) LEFT JOIN c USING (id)
GROUP BY CUBE (year, genre_id, country_code)
HAVING (grouping(year) = 1 OR year IS NOT NULL) AND (grouping(genre_id) = 1 OR genre_id IS NOT NULL)
  AND (grouping(country_code) = 1 OR country_code IS NOT NULL)
"""
