"""The film catalogue: reading, typing and selecting film records.

A film is re-exported whenever its votes change, so ``films`` holds several
records per ``id``; ``(id, exported_at)`` identifies a record and repeated
rows with the same pair are copies of one delivery.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtrends.functions.text import day_or_null, decimal_or_null, whole_or_null

# The twenty text attributes of a film record, in export column order.
FILM_COLUMNS = [
    "id",
    "budget",
    "genres",
    "homepage",
    "keywords",
    "original_language",
    "original_title",
    "overview",
    "popularity",
    "production_companies",
    "production_countries",
    "release_date",
    "revenue",
    "runtime",
    "spoken_languages",
    "status",
    "tagline",
    "title",
    "vote_average",
    "vote_count",
]
# Delivery metadata that follows the attributes in every stored record.
RECORD_COLUMNS = FILM_COLUMNS + ["exported_at", "source_file"]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_films(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "films")


# Typed measures and the text columns that they come from.
MEASURES = {
    "day": ("release_date", day_or_null),
    "votes": ("vote_count", decimal_or_null),
    "rating": ("vote_average", decimal_or_null),
}


def with_measures(films: DataFrame) -> DataFrame:
    """Adds ``day`` (date), ``votes`` and ``rating`` (doubles), each where its text column is present.

    Unparseable text becomes NULL; see :mod:`tagtrends.functions.text`.
    """
    return films.withColumns({name: typed(text) for name, (text, typed) in MEASURES.items() if text in films.columns})


def typed_measures() -> list[Column]:
    """A film record's dates and numbers with their types; bad text becomes NULL."""
    return [
        day_or_null("release_date").alias("release_day"),
        decimal_or_null("vote_count").alias("vote_count"),
        decimal_or_null("vote_average").alias("vote_average"),
        decimal_or_null("popularity").alias("popularity"),
        whole_or_null("budget").alias("budget"),
        whole_or_null("revenue").alias("revenue"),
        whole_or_null("runtime").alias("runtime"),
    ]


def typed_view(films: DataFrame) -> DataFrame:
    """Each film record with typed values; bad text becomes NULL."""
    return films.select(whole_or_null("id").alias("id"), *typed_measures(), "exported_at")


def latest_records(films: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``id``, ``exported_at`` and ``columns`` of each film's record with the greatest ``exported_at``.

    A max over ``struct(exported_at, ...)`` per id is partially aggregated
    before the shuffle, so a film with a huge number of re-exports only sends
    one candidate per task across the network instead of all its rows (a
    row_number window would sort every record of a hot film in one task).
    The struct needs all its fields, so naming the columns here keeps the
    others out of the scan and the shuffle.  Copies of a record are
    identical, so ties are harmless.
    """
    latest = films.groupBy("id").agg(F.max(F.struct("exported_at", *columns)).alias("_latest"))
    return latest.select("id", "_latest.*")


def latest_films(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """The latest record of each film with ``columns``; ``day``, ``votes`` and ``rating`` are typed measures."""
    texts = [MEASURES[name][0] if name in MEASURES else name for name in columns]
    return with_measures(latest_records(read_films(spark, tables_dir), texts))
