"""The genre rating publication job.

Reads film export CSV files, computes the daily cumulative genre rating and
publishes it as a year-partitioned Parquet table in the catalog::

    from tagtrends.plans.job import rating_job
    summary = rating_job(spark, "s3://exports/", "s3://warehouse/genre_rating", "genre_rating")

The input is read once, into sums per genre and release day.  They are kept in
a folder beside the table, and the table is computed from them.  A batch of
further records (:func:`apply_new_exports`) adds its own sums there, so that
bringing the table up to date reads the batch and the stored sums, never the
earlier records.

Rerunning the job on the same input leaves the table unchanged; a run that
stopped part-way is repaired by running it again, because every step
(storing the sums, rewriting whole years, creating the table, registering
partitions) is idempotent.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tagtrends.functions import tags as T
from tagtrends.operators import series
from tagtrends.operators.tags import with_tags
from tagtrends.plans.films import MEASURES
from tagtrends.plans.ratings import tagged_rows
from tagtrends.sinks.catalog import check_name, publish_table, quote_table, read_existing, write_partitions
from tagtrends.sources.exports import read_film_exports

log = logging.getLogger(__name__)

PARTITION = "year"
# Each run of the job starts a new base of sums, to which later batches add theirs.
SUMS = "genre_id int, genre_name string, day date, w double, vw double, base int, batch string"
FIRST_BATCH = "all"


def sums_folder(output_path: str) -> str:
    """Where the daily sums behind the table in ``output_path`` are kept."""
    return f"{output_path.rstrip('/')}_daily_sums"


def _latest_sums(spark: SparkSession, output_path: str) -> tuple[int, DataFrame]:
    """The number of the latest base, 0 if there is none, and the sums of its batches."""
    stored = read_existing(spark, sums_folder(output_path), SUMS)
    base = stored and stored.agg(F.max("base")).first()[0]
    return base or 0, stored.filter(F.col("base") == base) if base else spark.createDataFrame([], SUMS)


def _store_sums(films: DataFrame, output_path: str, base: int, batch: str, observation: Observation | None = None) -> None:
    rows = tagged_rows(films, T.GENRES, observation=observation)
    sums = series.daily_totals(rows, T.GENRES.names)
    labelled = sums.withColumns({"base": F.lit(base), "batch": F.lit(batch)})
    write_partitions(labelled, sums_folder(output_path), ["base", "batch"])


def _ratings(sums: DataFrame) -> DataFrame:
    """The series over the sums of all batches."""
    daily = sums.groupBy(*T.GENRES.names, "day").agg(F.sum("w").alias("w"), F.sum("vw").alias("vw"))
    filled = series.cumulate_days(daily, T.GENRES.names, "day", series.latest_total_day(daily))
    return filled.select("date", *T.GENRES.names, "vote_count", "vote_average", PARTITION)


def rating_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    table: str,
    max_files: int = 1,
) -> dict:
    """Publish the genre rating of every export file under ``input_path``.

    Returns a summary with the number of records read and the number
    dropped because their genres text was invalid (also logged).
    """
    check_name(spark, table)
    films = read_film_exports(spark, input_path, [text for text, _ in MEASURES.values()] + [T.GENRES.column])
    observation = Observation("invalid_genres")
    base, _ = _latest_sums(spark, output_path)
    _store_sums(films, output_path, base + 1, FIRST_BATCH, observation)
    stored, sums = _latest_sums(spark, output_path)
    publish_table(_ratings(sums), table, output_path, [PARTITION], max_files)
    if stored > base:
        records, invalid = observation.get["records"], observation.get["invalid_records"]
    else:  # Spark drops the observed counts of a plan that turns out to be empty.
        status = with_tags(films, T.GENRES).select("_tags.status")
        records, invalid = status.agg(F.count(F.lit(1)), F.count_if(F.col("status") == T.INVALID)).first()
    summary = {"records": records, "invalid_genres": invalid}
    log.info("published %s: %s", table, summary)
    return summary


def apply_new_exports(
    spark: SparkSession,
    new_films: DataFrame,
    output_path: str,
    table: str,
    batch: str,
    max_files: int = 1,
) -> tuple[int, int] | None:
    """Bring a table of :func:`rating_job` up to date after ``new_films`` arrived.

    ``batch`` names the new records; applying a batch of the same name again
    replaces what it added, so a stopped update can be repeated.

    A record released on day d changes every later day of its genres, and a
    later horizon adds days to every genre.  So the years from the earliest
    new release year, or that of the old horizon if it moves, through the new
    horizon's year are rewritten whole; earlier years keep their files
    untouched.  Returns the rewritten year range.
    """
    if batch == FIRST_BATCH:
        raise ValueError(f"the batch name {batch!r} stands for the records of the job itself")
    base, _ = _latest_sums(spark, output_path)
    if not base and spark.catalog.tableExists(quote_table(table)) and not spark.read.table(quote_table(table)).isEmpty():
        raise ValueError(f"no sums are kept beside {output_path}; publish the table with rating_job first")
    _store_sums(new_films, output_path, max(base, 1), batch)
    _, sums = _latest_sums(spark, output_path)
    own = F.col("batch") == batch
    first, horizon, earlier = sums.agg(F.min(F.when(own, F.col("day"))), F.max("day"), F.max(F.when(~own, F.col("day")))).first()
    if first is None:
        return None
    moved = earlier is not None and horizon > earlier
    years = min(first, earlier).year if moved else first.year, horizon.year
    publish_table(_ratings(sums).filter(F.col(PARTITION).between(*years)), table, output_path, [PARTITION], max_files)
    return years
