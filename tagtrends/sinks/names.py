"""Table names that outlive the session, kept as files beside the data.

A session's own catalog forgets its tables when the session ends.  The register
is a folder of small JSON files that any later session can read: one entry for
every time a table was published or dropped, with its folder, columns and
partition columns.  The latest entry of a name counts.  Entries are only ever
added, so a reader never meets a half-written one, and no server is needed.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tagtrends.sinks import catalog

_ENTRY = "name string, entry long, location string, columns string, partition_columns array<string>"


class UnknownTable(LookupError):
    """No table of that name is published."""


def full_name(spark: SparkSession, table: str) -> str:
    """The table name with its database, in lower case, as catalogs compare names."""
    return (table if "." in table else f"{spark.catalog.currentDatabase()}.{table}").lower()


def _latest(spark: SparkSession, register: str, name: str):
    """The latest entry of ``name``, with the number of the latest entry of all."""
    entries = catalog.read_existing(spark, register, _ENTRY, "json")
    if entries is None:
        return None
    own = F.when(F.col("name") == name, F.struct("entry", "location", "columns", "partition_columns"))
    return entries.agg(F.max("entry").alias("last"), F.max(own).alias("found")).first()


def _add(spark: SparkSession, register: str, table: str, *values) -> None:
    name = full_name(spark, table)
    latest = _latest(spark, register, name)
    number = ((latest and latest["last"]) or 0) + 1
    spark.createDataFrame([(name, number, *values)], _ENTRY).coalesce(1).write.mode("append").json(register)


def remember_table(spark: SparkSession, register: str, table: str) -> None:
    """Enters a table of the session's catalog, with its folder, into the ``register`` folder."""
    columns = spark.catalog.listColumns(catalog.quote_table(table))
    schema = spark.read.table(catalog.quote_table(table)).schema
    partitions = [column.name for column in columns if column.isPartition]
    _add(spark, register, table, catalog.table_location(spark, table), schema.json(), partitions)


def forget_table(spark: SparkSession, register: str, table: str) -> None:
    """Notes that the name no longer stands for a table; the table's files stay."""
    _add(spark, register, table, None, None, None)


def open_table(spark: SparkSession, register: str, table: str) -> DataFrame:
    """The published table of that name, as it is now, whichever session published it.

    Adds the table and every partition folder it has by now to the session's
    own catalog, so that SQL finds it too.  No data file is changed.  A name
    that was never published, or was dropped since, is an :class:`UnknownTable`.
    """
    latest = _latest(spark, register, full_name(spark, table))
    entry = latest and latest["found"]
    if not entry or entry["location"] is None:
        raise UnknownTable(f"no table named {table} is published in {register}")
    database = full_name(spark, table).split(".")[0]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {catalog.quote_name(database)}")
    schema = StructType.fromJson(json.loads(entry["columns"]))
    catalog.register_table(spark, table, schema, entry["location"], entry["partition_columns"])
    catalog.register_partitions(spark, table)
    return spark.read.table(catalog.quote_table(table))
