"""The catalogue as joinable tables: films, the items they name, and the links between them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtrends.functions import sql as Q
from tagtrends.functions import tags as T
from tagtrends.operators.lineage import checkpoint_dir
from tagtrends.operators.tags import flatten_tags
from tagtrends.plans.credits import read_credits
from tagtrends.plans.films import latest_records, read_films, typed_measures

# By kind: the list that names the items, and the fields with their id and name.
FILM_KINDS = {
    "genre": (T.GENRES, "genre_id", "genre_name"),
    "keyword": (T.KEYWORDS, "keyword_id", "keyword_name"),
    "company": (T.COMPANIES, "company_id", "company_name"),
    "country": (T.COUNTRIES, "country_code", "country_name"),
    "language": (T.LANGUAGES, "language_code", "language_name"),
}
CREDIT_KINDS = {"cast": (T.CAST, "person_id", "name"), "crew": (T.CREW, "person_id", "name")}
TYPED_TEXTS = ["release_date", "vote_count", "vote_average", "popularity", "budget", "revenue", "runtime"]


class UnresolvedLinks(ValueError):
    """Links name a film or an item that its table lacks."""


def named_items(rows: DataFrame, key: str, kinds: dict[str, tuple[T.TagSource, str, str]]) -> DataFrame:
    """One row (``id``, ``kind``, ``item``, ``name``) per element of each valid list; elements without an id give none."""
    found = [
        flatten_tags(rows.select(key, source.column), source, [key]).select(
            F.col(key).alias("id"), F.lit(kind).alias("kind"), F.col(item).cast("string").alias("item"), F.col(name).alias("name")
        )
        for kind, (source, item, name) in kinds.items()
    ]
    union = found[0]
    for more in found[1:]:
        union = union.unionByName(more)
    return union.filter("item is not null")


def build_warehouse(films: DataFrame, credits: DataFrame, folder: str) -> None:
    """Writes the tables ``films``, ``items``, ``links`` and ``unknown_credits`` under ``folder``.

    Each film counts by its latest record.  An item has the first of its
    names in order.  Credits of films that the exports lack are set aside.
    Raises :class:`UnresolvedLinks` if a link doesn't resolve.
    """
    spark = films.sparkSession
    columns = [*TYPED_TEXTS, *(source.column for source, _, _ in FILM_KINDS.values())]
    latest_records(films, columns).write.parquet(f"{folder}/latest")
    latest = spark.read.parquet(f"{folder}/latest")
    latest.select("id", F.struct(*typed_measures()).alias("typed")).select("id", "typed.*").write.parquet(f"{folder}/films")
    known = F.col("movie_id") == F.col("id")
    credits.join(latest.select("id"), known, "left_anti").write.parquet(f"{folder}/unknown_credits")
    own = credits.join(latest.select("id"), known, "left_semi")
    named = named_items(latest, "id", FILM_KINDS).unionByName(named_items(own, "movie_id", CREDIT_KINDS))
    named.groupBy("id", "kind", "item").agg(F.min("name").alias("name")).write.parquet(f"{folder}/named")
    named = spark.read.parquet(f"{folder}/named")
    named.groupBy("kind", "item").agg(F.min("name").alias("name")).write.parquet(f"{folder}/items")
    named.drop("name").write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    for table, keys in (("films", ["id"]), ("items", ["kind", "item"])):
        if not links.join(spark.read.parquet(f"{folder}/{table}"), keys, "left_anti").isEmpty():
            raise UnresolvedLinks(f"{folder}/links has rows without a match in {table}")


def film_warehouse_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Builds the tables in the session's checkpoint folder and returns the links."""
    folder = f"{checkpoint_dir(spark)}/warehouse-{uuid.uuid4().hex}"
    build_warehouse(read_films(spark, tables_dir), read_credits(spark, tables_dir), folder)
    return spark.read.parquet(f"{folder}/links").select("id", "kind", "item")


# --- reference SQL (DuckDB, tables registered as views under their names) --

_FILM_LINKS = [
    f"SELECT id, '{kind}' AS kind, CAST({item} AS VARCHAR) AS item FROM ({Q.tag_rows_sql(source, f'({Q.LATEST_FILMS_SQL})', 'id')})"
    for kind, (source, item, _) in FILM_KINDS.items()
]
_CREDIT_LINKS = [
    f"SELECT movie_id AS id, '{kind}' AS kind, CAST({item} AS VARCHAR) AS item "
    f"FROM ({Q.tag_rows_sql(source, 'film_credits', 'movie_id')}) WHERE movie_id IN (SELECT id FROM films)"
    for kind, (source, item, _) in CREDIT_KINDS.items()
]
WAREHOUSE_LINKS_SQL = f"SELECT DISTINCT * FROM ({' UNION ALL '.join(_FILM_LINKS + _CREDIT_LINKS)}) WHERE item IS NOT NULL"
