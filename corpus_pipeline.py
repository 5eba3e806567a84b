"""From raw documents to token ids: one stage after another.

Each stage takes the session, the documents that its predecessor kept and the
folder of the other tables.  All but the last return the columns of
``documents``.  :func:`run` writes every stage's result as Parquet into the
session's checkpoint folder and reads it again, so a lost executor costs no
more than the stage that is running.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtrends.llm import bpe, jaccard, mixing, secrets, toxicity
from tagtrends.llm.joins import join_small
from tagtrends.operators.lineage import checkpoint_dir, cut


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents whose toxicity score reaches their language's threshold."""
    model = toxicity.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    limit = toxicity.language_threshold(model, "lang")
    scored = docs.select(F.struct("*").alias("row"), toxicity.toxicity_score(spark, model, "text").alias("score"), limit.alias("limit"))
    return scored.filter("score < limit").select("row.*")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one row of each group of near-duplicates, that with the smallest id."""
    rows = jaccard.numbered(docs)
    copies = jaccard.row_classes(rows, "doc_id", "text").filter("_row != first_row").select("_row")
    return join_small(rows, cut(copies), "_row", "left_anti").select(*docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces secrets inside the texts; documents without any stay as they are."""
    found = secrets.find_secrets(docs, "doc_id", "text", out="_secrets").withColumn("text", secrets.redact("text", "_secrets"))
    length = F.when(F.size("_secrets") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return found.withColumn("n_chars", length).select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes documents so that the sources' words meet their target weights; some documents repeat."""
    return mixing.mix(docs, "doc_id", "source", mixing.word_count("text"))


def tokenised(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds each text's token ids and checks that they decode to the text again."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE)
    decoded = bpe.encode(docs, "text", ranks, decoded="decoded")
    same = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return decoded.select("doc_id", "lang", "source", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids", same.alias("restored"))


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("secrets", without_secrets),
    ("source_mixing", mixed_sources),
    ("tokens", tokenised),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents`` and returns the tokenised corpus."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
