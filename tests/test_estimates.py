import math

from pyspark.sql import functions as F

from tagtrends.functions import tags as T
from tagtrends.plans import estimates
from tagtrends.plans.films import latest_films, read_films, with_measures
from tagtrends.plans.latest import distinct_tag_rows


def test_distinct_keyword_estimates_within_bounds(spark, data_dir):
    tables = f"{data_dir}/odd"
    films = with_measures(read_films(spark, tables)).filter(F.col("day").isNotNull())
    g = distinct_tag_rows(films.select("day", "genres", "keywords"), T.GENRES, ["day", "keywords"], "_g")
    k = distinct_tag_rows(g, T.KEYWORDS, ["day", "genre_id", "genre_name"], "_k")
    exact = {
        (r["year"], r["genre_id"], r["genre_name"]): r["n"]
        for r in k.groupBy(F.year("day").alias("year"), "genre_id", "genre_name").agg(F.countDistinct("keyword_id").alias("n")).collect()
    }
    got = {(r["year"], r["genre_id"], r["genre_name"]): r["keywords"] for r in estimates.approx_distinct_keywords(spark, tables).collect()}
    assert got.keys() == exact.keys()
    for key, n in exact.items():
        assert abs(got[key] - n) <= max(1, 0.06 * n)


def test_rating_quantiles_are_ratings_with_small_rank_error(spark, data_dir):
    tables = f"{data_dir}/odd"
    latest = latest_films(spark, tables, "genres", "votes", "rating")
    rated = latest.filter((F.col("votes") > 0) & F.col("rating").isNotNull())
    rows = distinct_tag_rows(rated, T.GENRES, ["id", "rating"])
    values = {}
    for r in rows.collect():
        values.setdefault((r["genre_id"], r["genre_name"]), []).append(r["rating"])
    for r in estimates.approx_rating_quantiles(spark, tables).collect():
        vs = sorted(values[(r["genre_id"], r["genre_name"])])
        n = len(vs)
        assert r["films"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            assert v in vs
            lo, hi = vs.index(v), n - 1 - vs[::-1].index(v)
            assert min(abs(lo - q * n), abs(hi - q * n), 0 if lo <= q * n <= hi else math.inf) <= 0.01 * n + 1


def test_sample_is_reproducible_and_sized(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    a = {tuple(r) for r in estimates.film_sample_by_genre(spark, tables).collect()}
    b = {tuple(r) for r in estimates.film_sample_by_genre(spark, tables).collect()}
    assert a == b
    latest = latest_films(spark, tables, "genres")
    pairs = distinct_tag_rows(latest, T.GENRES, ["id"]).select("genre_id", "id").distinct()
    sizes = {r["genre_id"]: r["n"] for r in pairs.groupBy("genre_id").agg(F.count("*").alias("n")).collect()}
    all_pairs = {tuple(r) for r in pairs.collect()}
    assert a <= all_pairs
    for g, n in sizes.items():
        k = sum(1 for gg, _ in a if gg == g)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1
