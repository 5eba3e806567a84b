"""Delivery-level views of the film exports: typing, validation, profiling,
versions, repeats, files and catalogue growth."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagtrends.functions import sql as Q
from tagtrends.functions import tags as T
from tagtrends.functions.tags import is_array_of_objects
from tagtrends.functions.text import (
    day_or_null,
    decimal_or_null,
    month_key,
    whole_or_null,
)
from tagtrends.operators.lineage import checkpoint_dir
from tagtrends.operators.ordering import with_previous
from tagtrends.operators.tags import with_tags
from tagtrends.plans.films import FILM_COLUMNS, read_films, typed_view

# Genres checked as delivered: text without any id is not a valid list here,
# and any 64-bit id is an integer.
STRICT_GENRES = T.TagSource(
    "genres", (T.TagField("id", "genre_id", "bigint"), T.TagField("name", "genre_name", "string"))
)

JSON_COLUMNS = ["genres", "keywords", "production_companies", "production_countries", "spoken_languages"]
WHOLE_COLUMNS = ["budget", "revenue", "runtime", "vote_count"]


def film_typed_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every film record with typed values; unparseable text becomes NULL."""
    return typed_view(read_films(spark, tables_dir))


def _is_blank(c: Column) -> Column:
    return c.rlike(r"^\s*$")


def _rating_ok(c: Column) -> Column:
    v = decimal_or_null(c)
    return v.isNotNull() & v.between(0, 10)


def validation_reasons(films: DataFrame) -> DataFrame:
    """Adds ``reasons`` (sorted failed checks) and ``accepted`` to each record."""
    checked = with_tags(films, STRICT_GENRES, "_g")
    rd, vc, va = F.col("release_date"), F.col("vote_count"), F.col("vote_average")
    votes = whole_or_null(vc)
    checks = [
        (F.col("genres").isNotNull() & (F.col("_g.status") == T.INVALID), "bad_genres"),
        (rd.isNull() | _is_blank(rd), "missing_release_date"),
        (rd.isNotNull() & ~_is_blank(rd) & day_or_null(rd).isNull(), "bad_release_date"),
        (vc.isNull(), "missing_votes"),
        (vc.isNotNull() & ~(votes.isNotNull() & (votes >= 0)), "bad_vote_count"),
        (va.isNotNull() & ~_rating_ok(va), "bad_vote_average"),
    ]
    reasons = F.array_sort(F.array_compact(F.array(*[F.when(c, F.lit(n)) for c, n in checks])))
    return (
        checked.withColumn("reasons", reasons)
        .drop("_g")
        .withColumn("accepted", F.size("reasons") == 0)
    )


def ingest_films(films: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Writes accepted records to one Parquet table and rejected ones, with ``reasons``, to another."""
    checked = validation_reasons(films)
    checked.filter("accepted").drop("reasons", "accepted").write.parquet(clean_path)
    checked.filter("not accepted").drop("accepted").write.parquet(quarantine_path)


def film_ingest_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw record's failed format checks and whether it is accepted.

    The records are first divided into a clean and a quarantine table in the
    session's checkpoint folder; the result is read from these.
    """
    folder = f"{checkpoint_dir(spark)}/ingest-{uuid.uuid4().hex}"
    ingest_films(read_films(spark, tables_dir), f"{folder}/clean", f"{folder}/quarantine")
    clean = spark.read.parquet(f"{folder}/clean").withColumn("reasons", F.array().cast("array<string>"))
    both = clean.withColumn("accepted", F.lit(True)).unionByName(
        spark.read.parquet(f"{folder}/quarantine").withColumn("accepted", F.lit(False))
    )
    return both.select("id", "exported_at", "reasons", "accepted")


def _format_ok(name: str) -> Column | None:
    c = F.col(name)
    if name in JSON_COLUMNS:
        return is_array_of_objects(c)
    if name == "release_date":
        return day_or_null(c).isNotNull()
    if name in WHOLE_COLUMNS:
        v = whole_or_null(c)
        return v.isNotNull() & (v >= 0)
    if name == "popularity":
        v = decimal_or_null(c)
        return v.isNotNull() & (v >= 0)
    if name == "vote_average":
        return _rating_ok(c)
    if name == "id":
        return whole_or_null(c).isNotNull()
    return None


def data_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per film column: rows, NULLs, blanks and values failing the format.

    One global aggregation computes every count in a single pass (partial
    aggregates per task, one tiny final merge); the wide row is then turned
    into one row per column.
    """
    films = read_films(spark, tables_dir)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for name in FILM_COLUMNS:
        c = F.col(name)
        ok = _format_ok(name)
        aggs.append(F.count_if(c.isNull()).alias(f"{name}__nulls"))
        aggs.append(F.count_if(c.isNotNull() & _is_blank(c)).alias(f"{name}__blank"))
        bad = F.lit(False) if ok is None else (c.isNotNull() & ~_is_blank(c) & ~F.coalesce(ok, F.lit(False)))
        aggs.append(F.count_if(bad).alias(f"{name}__invalid"))
    wide = films.agg(*aggs)
    per_column = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(name).alias("column"),
                    F.col(f"{name}__nulls").alias("nulls"),
                    F.col(f"{name}__blank").alias("blank"),
                    F.col(f"{name}__invalid").alias("invalid"),
                )
                for name in FILM_COLUMNS
            ]
        )
    ).alias("c")
    return wide.select("rows", per_column).select("c.column", "rows", "c.nulls", "c.blank", "c.invalid")


def film_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per film: deliveries, versions, export span, first and last votes, days."""
    films = read_films(spark, tables_dir).withColumns(
        {"_votes": decimal_or_null("vote_count"), "_day": day_or_null("release_date")}
    )
    return films.groupBy("id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("exported_at").alias("versions"),
        F.min("exported_at").alias("first_export"),
        F.max("exported_at").alias("last_export"),
        F.min_by("_votes", "exported_at").alias("first_votes"),
        F.max_by("_votes", "exported_at").alias("last_votes"),
        F.count_distinct("_day").alias("release_days"),
    )


def repeated_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Film records delivered more than once, with their number of copies."""
    films = read_films(spark, tables_dir)
    copies = films.groupBy("id", "exported_at").agg(
        F.min("source_file").alias("source_file"), F.count(F.lit(1)).alias("copies")
    )
    return copies.filter(F.col("copies") >= 2)


def export_file_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export file: records, distinct films and export time span."""
    films = read_films(spark, tables_dir)
    return films.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("id").alias("films"),
        F.min("exported_at").alias("first_export"),
        F.max("exported_at").alias("last_export"),
    )


def catalogue_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Films exported for the first time each month, and the running total.

    Every month between the first and last export appears.  The per-month
    rows are few (one per calendar month), so the running total's window
    runs over a handful of rows.
    """
    films = read_films(spark, tables_dir).withColumn("_m", F.trunc("exported_at", "month").cast("date"))
    records = films.groupBy("_m").agg(F.count(F.lit(1)).alias("records"))
    first = films.groupBy("id").agg(F.min("_m").alias("_m"))
    new = first.groupBy("_m").agg(F.count(F.lit(1)).alias("new_films"))
    span = records.agg(F.min("_m").alias("lo"), F.max("_m").alias("hi"))
    calendar = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("_m"))
    monthly = calendar.join(records, "_m", "left").join(new, "_m", "left").select(
        "_m",
        F.coalesce("new_films", F.lit(0)).alias("new_films"),
        F.coalesce("records", F.lit(0)).alias("records"),
    )
    running = Window.orderBy("_m").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.select(
        month_key("_m").alias("month"),
        F.col("new_films").cast("bigint").alias("new_films"),
        F.sum("new_films").over(running).cast("bigint").alias("total_films"),
        F.col("records").cast("bigint").alias("records"),
    )


def film_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per film version: the previous version, the changed columns, vote gain.

    Copies of a delivery collapse first; the previous version comes from a
    bucketed lag (:func:`tagtrends.operators.ordering.with_previous`) so a
    film with a huge number of versions does not land in one task.
    """
    versions = read_films(spark, tables_dir).dropDuplicates(["id", "exported_at"])
    versions = versions.select("id", "exported_at", *[c for c in FILM_COLUMNS if c != "id"])
    payload = [c for c in FILM_COLUMNS if c != "id"]
    linked = with_previous(versions, "id", "exported_at", F.to_date("exported_at"), payload)
    prev = F.col("prev")
    changed_flags = [
        F.when(prev.isNull() | ~F.col(c).eqNullSafe(prev[c]), F.lit(c)) for c in FILM_COLUMNS if c != "id"
    ]
    # The id never differs from its previous version, but a first version lists it.
    changed_flags.append(F.when(prev.isNull(), F.lit("id")))
    changed = F.array_sort(F.array_compact(F.array(*changed_flags)))
    gain = decimal_or_null("vote_count") - decimal_or_null(prev["vote_count"])
    return linked.select(
        "id",
        "exported_at",
        prev["exported_at"].alias("prev_exported_at"),
        changed.alias("changed"),
        gain.alias("vote_gain"),
    )


# --- reference SQL (DuckDB, tables registered as views under their names) --

FILM_TYPED_VIEW_SQL = f"""
SELECT {Q.whole_sql('id')} AS id, {Q.day_sql('release_date')} AS release_day,
  {Q.decimal_sql('vote_count')} AS vote_count, {Q.decimal_sql('vote_average')} AS vote_average,
  {Q.decimal_sql('popularity')} AS popularity, {Q.whole_sql('budget')} AS budget,
  {Q.whole_sql('revenue')} AS revenue, {Q.whole_sql('runtime')} AS runtime, exported_at
FROM films
"""

_BLANK = r"'^\s*$'"

INGEST_VALIDATION_SQL = f"""
WITH r AS (
  SELECT id, exported_at, [
    CASE WHEN genres IS NOT NULL AND {Q.tag_status_sql(STRICT_GENRES)} = 'invalid' THEN 'bad_genres' END,
    CASE WHEN release_date IS NULL OR regexp_matches(release_date, {_BLANK}) THEN 'missing_release_date' END,
    CASE WHEN release_date IS NOT NULL AND NOT regexp_matches(release_date, {_BLANK})
      AND {Q.day_sql('release_date')} IS NULL THEN 'bad_release_date' END,
    CASE WHEN vote_count IS NULL THEN 'missing_votes' END,
    CASE WHEN vote_count IS NOT NULL AND NOT coalesce({Q.whole_sql('vote_count')} >= 0, false) THEN 'bad_vote_count' END,
    CASE WHEN vote_average IS NOT NULL AND NOT coalesce({Q.decimal_sql('vote_average')} BETWEEN 0 AND 10, false)
      THEN 'bad_vote_average' END
  ] AS checks FROM films)
SELECT id, exported_at, list_sort(list_filter(checks, lambda x: x IS NOT NULL)) AS reasons,
  len(list_filter(checks, lambda x: x IS NOT NULL)) = 0 AS accepted
FROM r
"""


def _format_ok_sql(name: str) -> str | None:
    if name in JSON_COLUMNS:
        v = f"(CASE WHEN json_valid({name}) THEN {name} END)"
        return (
            f"(json_type({v}) = 'ARRAY' AND coalesce(list_bool_and(list_transform("
            f"json_extract({v}, '$[*]'), lambda e: json_type(e) = 'OBJECT')), true))"
        )
    if name == "release_date":
        return f"({Q.day_sql(name)} IS NOT NULL)"
    if name in WHOLE_COLUMNS:
        return f"({Q.whole_sql(name)} >= 0)"
    if name == "popularity":
        return f"({Q.decimal_sql(name)} >= 0)"
    if name == "vote_average":
        return f"({Q.decimal_sql(name)} BETWEEN 0 AND 10)"
    if name == "id":
        return f"({Q.whole_sql(name)} IS NOT NULL)"
    return None


def _profile_sql(name: str) -> str:
    ok = _format_ok_sql(name)
    blank = f"regexp_matches({name}, {_BLANK})"
    invalid = (
        "0" if ok is None else f"count(*) FILTER (WHERE {name} IS NOT NULL AND NOT {blank} AND NOT coalesce({ok}, false))"
    )
    return (
        f"SELECT '{name}' AS column, count(*) AS rows, count(*) FILTER (WHERE {name} IS NULL) AS nulls, "
        f"count(*) FILTER (WHERE {name} IS NOT NULL AND {blank}) AS blank, CAST({invalid} AS BIGINT) AS invalid FROM films"
    )


DATA_QUALITY_SQL = "\nUNION ALL\n".join(_profile_sql(c) for c in FILM_COLUMNS)

VERSION_HISTORY_SQL = f"""
SELECT id, count(*) AS records, count(DISTINCT exported_at) AS versions,
  min(exported_at) AS first_export, max(exported_at) AS last_export,
  first(votes ORDER BY exported_at) AS first_votes, first(votes ORDER BY exported_at DESC) AS last_votes,
  count(DISTINCT day) AS release_days
FROM ({Q.MEASURED_FILMS_SQL}) GROUP BY id
"""

REPEATED_DELIVERIES_SQL = """
SELECT id, exported_at, min(source_file) AS source_file, count(*) AS copies
FROM films GROUP BY id, exported_at HAVING count(*) >= 2
"""

EXPORT_FILE_SUMMARY_SQL = """
SELECT source_file, count(*) AS records, count(DISTINCT id) AS films,
  min(exported_at) AS first_export, max(exported_at) AS last_export
FROM films GROUP BY source_file
"""

CATALOGUE_GROWTH_SQL = """
WITH m AS (SELECT id, date_trunc('month', exported_at) AS m FROM films),
firsts AS (SELECT min(m) AS m FROM m GROUP BY id),
cal AS (SELECT unnest(generate_series((SELECT min(m) FROM m), (SELECT max(m) FROM m), INTERVAL 1 MONTH)) AS m),
n AS (SELECT m, count(*) AS new_films FROM firsts GROUP BY m),
r AS (SELECT m, count(*) AS records FROM m GROUP BY m)
SELECT CAST(strftime(cal.m, '%Y%m') AS INTEGER) AS month, coalesce(n.new_films, 0) AS new_films,
  CAST(sum(coalesce(n.new_films, 0)) OVER (ORDER BY cal.m) AS BIGINT) AS total_films,
  coalesce(r.records, 0) AS records
FROM cal LEFT JOIN n USING (m) LEFT JOIN r USING (m)
"""

_CHANGED_SQL = ", ".join(
    f"CASE WHEN p.exported_at IS NULL OR v.{c} IS DISTINCT FROM p.{c} THEN '{c}' END" for c in FILM_COLUMNS
)

CHANGE_FEED_SQL = f"""
WITH v AS (SELECT DISTINCT ON (id, exported_at) * FROM films),
s AS (SELECT v.*, lag(exported_at) OVER (PARTITION BY id ORDER BY exported_at) AS prev_at FROM v)
SELECT v.id, v.exported_at, v.prev_at AS prev_exported_at,
  list_sort(list_filter([{_CHANGED_SQL}], lambda x: x IS NOT NULL)) AS changed,
  {Q.decimal_sql('v.vote_count')} - {Q.decimal_sql('p.vote_count')} AS vote_gain
FROM s v LEFT JOIN films p ON p.id = v.id AND p.exported_at = v.prev_at
QUALIFY row_number() OVER (PARTITION BY v.id, v.exported_at) = 1
"""
