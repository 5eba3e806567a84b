import math

from pyspark.sql import functions as F

from tagtrends.functions import tags as T
from tagtrends.operators.tags import with_tags
from tagtrends.plans import learning
from tagtrends.plans.films import latest_films


def _held(col="id"):
    return F.pmod(F.col(col).cast("bigint"), F.lit(5)) == 0


def test_rating_regression_beats_the_mean(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    pred = learning.rating_regression(spark, tables)
    data = learning.rating_features(latest_films(spark, tables, "genres", "day", "votes", "rating", "runtime", "budget", "original_language")).filter((F.col("votes") >= 10) & F.col("label").isNotNull())
    mean = data.filter(~_held()).agg(F.avg("label")).first()[0]
    held = data.filter(_held()).select("id", "label")
    assert pred.count() == held.count()
    r = pred.join(held, "id").agg(
        F.sqrt(F.avg((F.col("prediction") - F.col("label")) ** 2)).alias("rmse"),
        F.sqrt(F.avg((F.lit(mean) - F.col("label")) ** 2)).alias("base"),
        F.min("prediction").alias("lo"),
        F.max("prediction").alias("hi"),
    ).first()
    assert r["rmse"] <= 0.9 * r["base"]
    assert 0 <= r["lo"] and r["hi"] <= 10


def test_genre_tagger_beats_the_most_common_genre(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    tagged = with_tags(latest_films(spark, tables, "genres", "overview", "rating", "votes"), T.GENRES)
    truth = tagged.filter(F.col("overview").isNotNull() & (F.col("_tags.status") == T.VALID)).select(
        "id", F.array_distinct(F.transform("_tags.tags", lambda t: t["genre_id"])).alias("truth")
    ).filter(F.size("truth") > 0)
    train = truth.filter(~_held())
    common = train.select(F.explode("truth").alias("g")).groupBy("g").count().orderBy(F.desc("count"), "g").first()["g"]
    held = {r["id"]: set(r["truth"]) for r in truth.filter(_held()).collect()}
    got = {r["id"]: set(r["genres"]) for r in learning.genre_from_overview(spark, tables).collect()}
    assert got.keys() == held.keys()

    def f1(pred):
        tp = sum(len(pred[i] & held[i]) for i in held)
        fp = sum(len(pred[i] - held[i]) for i in held)
        fn = sum(len(held[i] - pred[i]) for i in held)
        return 2 * tp / (2 * tp + fp + fn)

    score = f1(got)
    baseline = f1({i: {common} for i in held})
    assert score >= 0.6 and score >= baseline + 0.2, (score, baseline)
    assert not math.isnan(score)
