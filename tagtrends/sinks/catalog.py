"""Publishing results as partitioned Parquet folders and catalog tables.

Files and catalog are updated in separate, repeatable steps:

1. :func:`write_partitions` replaces only the partition folders present in
   the new data (dynamic overwrite) and caps the data files per folder;
2. :func:`register_table` creates the external table over the folder if it
   does not exist, after checking that an existing one matches;
3. :func:`register_partitions` adds every partition folder found under the
   table's location to the catalog.

Each step is idempotent, so rerunning a stopped publication converges to the
state of one clean run.  Names and paths are quoted before they reach SQL.
"""

from __future__ import annotations

import os
import re
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class TableMismatch(ValueError):
    """An existing table differs in schema, partitioning or location."""


class InvalidName(ValueError):
    """A table name that the catalog cannot hold, or whose database doesn't exist."""


def check_name(spark: SparkSession, table: str) -> None:
    """Rejects names other than ``table`` and ``database.table``, of letters, digits and underscores, in an existing database."""
    parts = table.split(".")
    if len(parts) > 2 or not all(re.fullmatch("[A-Za-z0-9_]+", part) for part in parts):
        raise InvalidName(f"not a table name: {table!r}")
    if len(parts) == 2 and not spark.catalog.databaseExists(parts[0]):
        raise InvalidName(f"no database named {parts[0]!r}")


def quote_name(name: str) -> str:
    """A table or column name as one quoted SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_table(name: str) -> str:
    """A table name, after its database if any (``db.table``), as a quoted SQL identifier."""
    return ".".join(quote_name(part) for part in name.split("."))


def sql_string(text: str) -> str:
    """A Python string as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def write_partitions(
    df: DataFrame,
    path: str,
    partition_cols: Sequence[str],
    max_files: int = 1,
) -> None:
    """Write ``df`` under ``path`` partitioned by ``partition_cols``.

    Only the partitions present in ``df`` are replaced; other partition
    folders keep their files.  Each partition folder receives between 1 and
    ``max_files`` data files: rows are shuffled on the partition columns
    plus a hash bucket in ``[0, max_files)``, so at most ``max_files`` tasks
    write any one folder and large partitions still spread over that many.
    """
    if max_files < 1:
        raise ValueError("max_files must be at least 1")
    cols = [F.col(c) for c in partition_cols]
    if max_files == 1:
        shaped = df.repartition(*cols)
    else:
        data_cols = [c for c in df.columns if c not in partition_cols]
        bucket = F.pmod(F.xxhash64(*data_cols), F.lit(max_files))
        shaped = df.repartition(*cols, bucket)
    (
        shaped.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def _ordered_schema(schema: StructType, partition_cols: Sequence[str]) -> StructType:
    data = [f for f in schema.fields if f.name not in partition_cols]
    parts = [schema[c] for c in partition_cols]
    return StructType(data + parts)


def _columns(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def table_location(spark: SparkSession, table: str) -> str | None:
    """The folder that a catalog table stands for."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {quote_table(table)}").collect()
    for r in rows:
        if r["col_name"] == "Location":
            return r["data_type"]
    return None


def _same_place(a: str, b: str) -> bool:
    def norm(p: str) -> str:
        for prefix in ("file://", "file:"):
            if p.startswith(prefix):
                p = p[len(prefix) :]
        while p.startswith("//"):
            p = p[1:]
        return p.rstrip("/")

    return norm(a) == norm(b) or norm(a) == os.path.abspath(norm(b))


def check_table(
    spark: SparkSession,
    table: str,
    schema: StructType,
    path: str,
    partition_cols: Sequence[str],
) -> bool:
    """True if ``table`` exists and matches; raises :class:`TableMismatch` if it differs."""
    q = quote_table(table)
    if not spark.catalog.tableExists(q):
        return False
    existing = spark.read.table(q).schema
    wanted = _ordered_schema(schema, partition_cols)
    if _columns(existing) != _columns(wanted):
        raise TableMismatch(f"table {table} has schema {existing.simpleString()}, not {wanted.simpleString()}")
    location = table_location(spark, table)
    if location is None or not _same_place(location, path):
        raise TableMismatch(f"table {table} is located at {location}, not {path}")
    return True


def register_table(
    spark: SparkSession,
    table: str,
    schema: StructType,
    path: str,
    partition_cols: Sequence[str],
) -> None:
    """Create the external Parquet table over ``path`` if it does not exist.

    Data columns come first and partition columns last, with the types of
    ``schema``.  An existing table must match (see :func:`check_table`).
    """
    if check_table(spark, table, schema, path, partition_cols):
        return
    ordered = _ordered_schema(schema, partition_cols)
    columns = ", ".join(f"{quote_name(f.name)} {f.dataType.simpleString()}" for f in ordered.fields)
    parts = ", ".join(quote_name(c) for c in partition_cols)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {quote_table(table)} ({columns}) USING parquet "
        f"PARTITIONED BY ({parts}) LOCATION {sql_string(path)}"
    )


def register_partitions(spark: SparkSession, table: str) -> None:
    """Add every partition folder under the table's location to the catalog.

    Already registered partitions are left alone, so this is safe to repeat
    and also picks up folders written after the table was created.
    """
    spark.catalog.recoverPartitions(quote_table(table))
    spark.catalog.refreshTable(quote_table(table))


def drop_table(spark: SparkSession, table: str) -> None:
    """Remove the table from the catalog; its files stay where they are."""
    spark.sql(f"DROP TABLE IF EXISTS {quote_table(table)}")


def publish_table(
    df: DataFrame,
    table: str,
    path: str,
    partition_cols: Sequence[str] = ("year",),
    max_files: int = 1,
) -> None:
    """Write ``df`` as a partitioned table and register it with its partitions.

    An invalid name (:func:`check_name`) and a mismatched existing table are
    rejected before anything is written.
    """
    spark = df.sparkSession
    check_name(spark, table)
    check_table(spark, table, df.schema, path, partition_cols)
    write_partitions(df, path, partition_cols, max_files)
    register_table(spark, table, df.schema, path, partition_cols)
    register_partitions(spark, table)


def read_partitions(
    spark: SparkSession, table: str, column: str = "year", values: Sequence[int] | None = None
) -> DataFrame:
    """A catalog table by name, limited to the given partition values.

    The filter is on the partition column, so only those folders are read.
    An unknown table name raises an error rather than returning no rows.
    """
    df = spark.read.table(quote_table(table))
    if values is not None:
        df = df.filter(F.col(column).isin(list(values)))
    return df


def read_existing(spark: SparkSession, path: str, schema: str | None = None, format: str = "parquet") -> DataFrame | None:
    """The files under ``path``, or None if nothing has been written there yet."""
    reader = spark.read.format(format)
    try:
        return (reader if schema is None else reader.schema(schema)).load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_partitioned_folder(spark: SparkSession, path: str) -> DataFrame:
    """A partitioned Parquet folder read by path, partition columns inferred."""
    return spark.read.parquet(path)
