"""Tables that are published as whole versions under one name.

Rows lie under ``rows/run=.../`` and are never changed.  A log says which run
holds each partition of a version, and its last entry is what readers of the
name get.  An entry is one small file, so a publication becomes readable as a
whole or not at all, and restoring a version copies no rows.  Runs without an
entry, such as those of a publication that stopped, are never read.

One job at a time may publish to a table; any number may read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtrends.sinks.catalog import check_name, quote_name, quote_table, read_existing, write_partitions

_LOG = "entry int, version int, part string, run string"


def _rows(path: str) -> str:
    return f"{path.rstrip('/')}/rows"


def _log(path: str) -> str:
    return f"{path.rstrip('/')}/log"


def version_log(spark: SparkSession, path: str) -> DataFrame:
    """The runs that hold the partitions (``part``) of each entry's version."""
    stored = read_existing(spark, _log(path), _LOG)
    return spark.createDataFrame([], _LOG) if stored is None else stored


def write_run(df: DataFrame, path: str, partition: str, max_files: int = 1) -> str:
    """Writes rows that no reader sees yet; returns the name of their run."""
    run = f"run-{uuid.uuid4().hex}"
    write_partitions(df.withColumn("run", F.lit(run)), _rows(path), ["run", partition], max_files)
    return run


def _append(entries: DataFrame, path: str) -> None:
    entries.select("entry", "version", "part", "run").coalesce(1).write.mode("append").parquet(_log(path))


def publish_version(df: DataFrame, table: str, path: str, partition: str = "year", max_files: int = 1) -> int:
    """Publishes ``df`` as the next version of ``table``, kept under ``path``; returns its number.

    It replaces the partitions present in ``df`` and takes all others over from
    the version readable until then.  The first one must have rows.
    """
    spark = df.sparkSession
    check_name(spark, table)
    log = version_log(spark, path)
    entry, version = log.agg(F.coalesce(F.max("entry"), F.lit(0)), F.coalesce(F.max("version"), F.lit(0))).first()
    run = write_run(df, path, partition, max_files)
    rows = read_existing(spark, _rows(path)) if entry or not df.isEmpty() else None
    if rows is None:
        raise ValueError(f"the first version of {table} has no rows")
    own = rows.filter(F.col("run") == run).select(F.col(partition).cast("string").alias("part"), "run").distinct()
    kept = log.filter(F.col("entry") == entry).join(own, F.equal_null(log["part"], own["part"]), "left_anti").select("part", "run")
    parts = own.unionByName(kept)
    _append(parts.withColumns({"entry": F.lit(entry + 1), "version": F.lit(version + 1)}), path)
    if not spark.catalog.tableExists(quote_table(table)):
        columns = ", ".join(f"r.{quote_name(name)}" for name in df.columns)
        spark.sql(
            f"CREATE VIEW {quote_table(table)} AS SELECT {columns} FROM parquet.{quote_name(_rows(path))} r "
            f"JOIN parquet.{quote_name(_log(path))} l ON r.run = l.run AND CAST(r.{quote_name(partition)} AS STRING) <=> l.part "
            f"WHERE l.entry = (SELECT max(entry) FROM parquet.{quote_name(_log(path))})"
        )
    return version + 1


def restore_version(spark: SparkSession, path: str, version: int) -> None:
    """Makes the table's name return an earlier version's rows; no version is removed."""
    log = version_log(spark, path)
    _append(_parts(log, version).withColumn("entry", F.lit(log.agg(F.max("entry")).first()[0] + 1)), path)


def _parts(log: DataFrame, version: int) -> DataFrame:
    """The entry that published ``version``; an unknown number is an error."""
    first = log.filter(F.col("version") == version).agg(F.min("entry")).first()[0]
    if first is None:
        raise ValueError(f"there is no version {version}")
    return log.filter(F.col("entry") == first)


def read_version(spark: SparkSession, path: str, version: int, partition: str = "year") -> DataFrame:
    """The rows of any published version."""
    parts = _parts(version_log(spark, path), version).select(F.col("run").alias("_run"), F.col("part").alias("_part"))
    rows = spark.read.parquet(_rows(path))
    held = (F.col("run") == F.col("_run")) & F.equal_null(F.col(partition).cast("string"), F.col("_part"))
    return rows.join(parts, held).drop("run", "_run", "_part")
