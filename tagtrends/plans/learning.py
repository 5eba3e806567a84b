"""Learning from the catalogue with Spark ML: a rating regressor and a genre
tagger, both trained and applied as distributed Spark ML pipelines.

Each film counts once, by its latest record.  Films whose id is a multiple
of ``holdout_modulus`` are held out: the models never see them in training
and the queries return predictions for exactly those films.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    CountVectorizer,
    HashingTF,
    IDF,
    Imputer,
    OneHotEncoder,
    RegexTokenizer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtrends.functions import tags as T
from tagtrends.functions.text import whole_or_null
from tagtrends.operators.tags import with_tags
from tagtrends.operators.lineage import cut
from tagtrends.plans.films import latest_films


def _genre_ids(parsed: str = "_tags") -> Column:
    """Distinct genre ids of a valid genre list, empty otherwise."""
    ids = F.array_distinct(F.transform(F.col(f"{parsed}.tags"), lambda t: t["genre_id"]))
    return F.when(F.col(f"{parsed}.status") == T.VALID, ids).otherwise(F.array().cast("array<int>"))


def _held_out(modulus: int) -> Column:
    """Films whose id is a multiple of ``modulus``; ids that are no whole numbers train."""
    return F.coalesce(F.pmod(whole_or_null("id"), F.lit(modulus)) == 0, F.lit(False))


def rating_features(latest: DataFrame) -> DataFrame:
    """Latest records with typed features, label and hold-out flag."""
    return with_tags(latest, T.GENRES).select(
        "id",
        F.col("rating").alias("label"),
        "votes",
        F.transform(_genre_ids(), lambda g: g.cast("string")).alias("genre_tokens"),
        whole_or_null("runtime").cast("double").alias("runtime"),
        whole_or_null("budget").cast("double").alias("budget"),
        F.year("day").cast("double").alias("year"),
        F.coalesce("original_language", F.lit("")).alias("language"),
    )


def rating_regression(
    spark: SparkSession, tables_dir: str, holdout_modulus: int = 5, min_votes: float = 10.0, seed: int = 7
) -> DataFrame:
    """Predicted ratings of held-out films from genres, runtime, language, year, budget.

    A random forest over multi-hot genres, a one-hot language, and numeric
    features whose missing values are imputed (with missing-value flags).
    """
    columns = ["genres", "day", "votes", "rating", "runtime", "budget", "original_language"]
    data = rating_features(latest_films(spark, tables_dir, *columns)).filter(
        (F.col("votes") >= min_votes) & F.col("label").isNotNull()
    )
    numeric = ["runtime", "budget", "year"]
    data = cut(data.withColumns({f"{c}_missing": F.col(c).isNull().cast("double") for c in numeric}))
    stages = [
        CountVectorizer(inputCol="genre_tokens", outputCol="genre_vec", binary=True),
        StringIndexer(inputCol="language", outputCol="language_idx", handleInvalid="keep"),
        OneHotEncoder(inputCol="language_idx", outputCol="language_vec", handleInvalid="keep"),
        Imputer(inputCols=numeric, outputCols=[f"{c}_filled" for c in numeric], strategy="median"),
        VectorAssembler(
            inputCols=["genre_vec", "language_vec", *[f"{c}_filled" for c in numeric], *[f"{c}_missing" for c in numeric]],
            outputCol="features",
        ),
        RandomForestRegressor(numTrees=60, maxDepth=8, seed=seed, featureSubsetStrategy="onethird"),
    ]
    held = _held_out(holdout_modulus)
    model = Pipeline(stages=stages).fit(data.filter(~held))
    scored = model.transform(data.filter(held))
    return scored.select("id", F.least(F.greatest("prediction", F.lit(0.0)), F.lit(10.0)).alias("prediction"))


def genre_from_overview(
    spark: SparkSession, tables_dir: str, holdout_modulus: int = 5, relative_cut: float = 0.5
) -> DataFrame:
    """Genres assigned to held-out films from their overview text.

    A multinomial logistic regression over TF-IDF of the overview words is
    trained on one row per (film, genre) of the training films; a held-out
    film receives every genre whose probability is at least
    ``relative_cut`` times that of its most likely genre.
    """
    films = with_tags(latest_films(spark, tables_dir, "genres", "overview"), T.GENRES)
    data = films.filter(F.col("overview").isNotNull()).select("id", "overview", _genre_ids().alias("genres"))
    data = cut(data.filter(F.size("genres") > 0))
    held = _held_out(holdout_modulus)
    text = Pipeline(
        stages=[
            RegexTokenizer(inputCol="overview", outputCol="words", pattern=r"[^\p{L}]+", minTokenLength=2),
            HashingTF(inputCol="words", outputCol="tf", numFeatures=1 << 16, binary=True),
            IDF(inputCol="tf", outputCol="features", minDocFreq=2),
        ]
    ).fit(data.filter(~held))
    train = text.transform(data.filter(~held)).select(
        "features", F.explode(F.transform("genres", lambda g: g.cast("string"))).alias("genre")
    )
    indexer = StringIndexer(inputCol="genre", outputCol="label").fit(train)
    classifier = LogisticRegression(family="multinomial", maxIter=40, regParam=0.002).fit(indexer.transform(train))
    labels = F.array(*[F.lit(int(g)) for g in indexer.labels])
    probs = vector_to_array(F.col("probability"))
    scored = classifier.transform(text.transform(data.filter(held))).select("id", probs.alias("p"))
    top = F.array_max("p")
    chosen = F.filter(
        F.transform(F.sequence(F.lit(0), F.size("p") - 1), lambda i: F.when(F.col("p")[i] >= top * relative_cut, labels[i])),
        lambda g: g.isNotNull(),
    )
    return scored.select("id", F.array_sort(chosen).alias("genres"))
