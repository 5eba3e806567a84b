"""Finding films by words of their title and plot."""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagtrends.operators.lineage import cut
from tagtrends.plans.films import latest_films

# A longest run of Unicode letters, marks and numbers.
WORD = r"[\p{L}\p{M}\p{N}]+"
PHRASES = ("Dragon prophecy", "secret letter, SECRET war", "naïve detective in the haunted manor")


def _folded(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: None if text is None else text.casefold())


def words_of(*columns: str) -> Column:
    """The words of all ``columns`` in order, after Unicode full case folding, which ``lower`` doesn't offer."""
    folded = F.pandas_udf(_folded, "string")(F.concat_ws(" ", *columns))
    return F.regexp_extract_all(folded, F.lit(WORD), F.lit(0))


def search_films(films: DataFrame, phrases: Sequence[str], top: int = 10) -> DataFrame:
    """The ``top`` films for each phrase, by BM25 over ``title`` and ``overview``.

    ``films`` has one row per ``id``.  A film keeps only its length and those
    of its words that some phrase asks for, so after one pass over the texts
    the rest works on a small table.  A word found in a film adds
    ``ln(1 + (N - n + 0.5) / (n + 0.5)) * 2.2 f / (f + 0.3 + 0.9 L / A)``: N
    films with words have A words on average, n of them hold the word, and
    this film holds it f times among its L words.  Scores are rounded to six
    decimals; ties go to the smaller id.  Phrases without words, or whose
    words no film has, give no rows.
    """
    spark = films.sparkSession
    asked = spark.createDataFrame([(phrase,) for phrase in dict.fromkeys(phrases)], "phrase string")
    asked = [(row.phrase, word) for row in asked.select("phrase", words_of("phrase").alias("words")).collect() for word in set(row.words)]
    wanted = sorted({word for _, word in asked})
    texts = films.select("id", words_of("title", "overview").alias("words")).filter(F.size("words") > 0)
    held = cut(texts.select("id", F.size("words").alias("length"), F.filter("words", lambda word: word.isin(wanted)).alias("words")))
    size = held.agg(F.count("*").alias("films"), F.avg("length").alias("length")).first()

    found = held.select("id", "length", F.explode("words").alias("word")).groupBy("id", "length", "word").agg(F.count("*").alias("times"))
    # One row for each word of the phrases, which the caller listed.
    spread = F.broadcast(found.groupBy("word").agg(F.count("*").alias("holders")))
    rarity = F.log1p((size.films - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    weight = rarity * 2.2 * F.col("times") / (F.col("times") + 0.3 + 0.9 * F.col("length") / F.lit(size.length or 1.0))
    terms = F.broadcast(spark.createDataFrame(asked, "phrase string, word string"))
    scores = found.join(spread, "word").join(terms, "word").groupBy("phrase", "id").agg(F.round(F.sum(weight), 6).alias("score"))
    best = Window.partitionBy("phrase").orderBy(F.desc("score"), "id")
    ranked = scores.filter("score > 0").withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)
    return ranked.select("phrase", "rank", "id", "score")


def film_search(spark: SparkSession, tables_dir: str, phrases: Sequence[str] = PHRASES) -> DataFrame:
    """The ten films whose latest title and plot text best match each phrase."""
    return search_films(latest_films(spark, tables_dir, "title", "overview"), phrases)
