"""Estimates and samples: sketches where exact answers would be costly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtrends.functions import sql as Q
from tagtrends.functions import tags as T
from tagtrends.operators.tags import with_tags
from tagtrends.plans.films import latest_films, read_films, with_measures
from tagtrends.plans.latest import distinct_tag_pairs, distinct_tag_rows


def approx_distinct_keywords(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct plot keywords per release year and genre.

    ``approx_count_distinct`` keeps one HyperLogLog++ sketch per group,
    merged across tasks, so memory per group is fixed whatever the number of
    records (relative standard deviation ``rsd``; small counts are exact).
    """
    films = with_measures(read_films(spark, tables_dir)).filter(F.col("day").isNotNull())
    films = films.select("day", "genres", "keywords")
    pairs = distinct_tag_pairs(films, T.GENRES, T.KEYWORDS, ["day"])
    return pairs.groupBy(F.year("day").alias("year"), *T.GENRES.names).agg(
        F.approx_count_distinct("keyword_id", rsd).alias("keywords")
    )


def approx_rating_quantiles(
    spark: SparkSession, tables_dir: str, accuracy: int = 10000
) -> DataFrame:
    """Estimated median and 90th percentile of film ratings per genre.

    Each film counts once (latest record) and only if it has votes and a
    rating.  ``percentile_approx`` returns actual ratings whose rank error
    is at most ``1/accuracy`` of the group size.
    """
    latest = latest_films(spark, tables_dir, "genres", "votes", "rating")
    rated = latest.filter((F.col("votes") > 0) & F.col("rating").isNotNull())
    rows = distinct_tag_rows(rated, T.GENRES, ["id", "rating"])
    q = F.percentile_approx("rating", [0.5, 0.9], accuracy)
    return rows.groupBy(*T.GENRES.names).agg(F.count(F.lit(1)).alias("films"), q.alias("_q")).select(
        *T.GENRES.names, "films", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


def top_keywords(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The keywords carried by the most film records, with their counts.

    Counting per keyword is a partially aggregated group-by (one row per
    keyword per task crosses the network) and the top ``n`` is a per-task
    top-n merged once, so the counts can be exact at no extra cost; they are
    well within any estimate's error bound.
    """
    films = read_films(spark, tables_dir).select("keywords")
    rows = keyword_ids_per_record(films)
    counts = rows.groupBy("keyword_id").agg(F.count(F.lit(1)).alias("estimate"))
    return counts.orderBy(F.col("estimate").desc(), F.col("keyword_id").asc()).limit(n)


def keyword_ids_per_record(films: DataFrame) -> DataFrame:
    """One row per record and distinct keyword id (names ignored)."""
    parsed = with_tags(films, T.KEYWORDS, "_k").filter(F.col("_k.status") == T.VALID)
    ids = F.array_distinct(F.transform("_k.tags", lambda t: t["keyword_id"]))
    return parsed.select(F.explode(ids).alias("keyword_id"))


def film_sample_by_genre(
    spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 42
) -> DataFrame:
    """A reproducible Bernoulli sample of the (genre, film) pairs of each genre.

    Each pair is kept when a seeded 64-bit hash of the pair falls below
    ``fraction``: independent per pair, identical for the same seed on any
    partitioning or rerun (unlike ``rand``, which depends on row order).
    """
    latest = latest_films(spark, tables_dir, "genres")
    pairs = distinct_tag_rows(latest, T.GENRES, ["id"]).select("genre_id", "id").distinct()
    buckets = 1 << 40
    u = F.pmod(F.xxhash64(F.lit(seed), "genre_id", "id"), F.lit(buckets)) / F.lit(float(buckets))
    return pairs.filter(u < fraction)


# --- reference SQL (DuckDB, tables registered as views under their names) --

TOP_KEYWORDS_SQL = f"""
WITH k AS (
  SELECT DISTINCT rid, keyword_id
  FROM ({Q.tag_rows_sql(T.KEYWORDS, "(SELECT row_number() OVER () AS rid, keywords FROM films)", "rid")}))
SELECT keyword_id, count(*) AS estimate FROM k GROUP BY keyword_id
ORDER BY estimate DESC, keyword_id LIMIT 20
"""
