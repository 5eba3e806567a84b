"""Reading film export files and expected results."""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtrends.plans.films import FILM_COLUMNS

# Columns that an export file may have, unless the caller expects more.
FILE_COLUMNS = 64


def _root_marker(root: str) -> str:
    """The text that precedes a file's relative path in its decoded full path."""
    if "://" in root:
        return root.rstrip("/") + "/"
    if root.startswith("file:"):
        root = root[len("file:") :]
    return os.path.abspath(root).rstrip("/") + "/"


def relative_path(file_path, root: str):
    """A file's path relative to ``root``, from Spark's percent-encoded file URI."""
    decoded = F.url_decode(F.regexp_replace(file_path, r"\+", "%2B"))
    marker = _root_marker(root)
    # The root appears once, before the relative part; keep what follows it.
    return F.when(F.locate(marker, decoded) > 0, F.substring_index(decoded, marker, -1)).otherwise(decoded)


def read_csv_by_header(
    spark: SparkSession, path: str, columns: Sequence[str], recursive: bool = False, file_columns: int = FILE_COLUMNS
) -> DataFrame:
    """The named ``columns`` of CSV files as text, and ``file_path``; every value under the name in its own file's header.

    Files may hold their columns in any order, lack some (NULL) and have
    others (ignored), up to ``file_columns`` in all; a wider file is an error.
    Quotes inside quoted cells are doubled, and quoted cells may hold line
    breaks.  An unquoted empty cell is NULL while a quoted empty cell stays an
    empty string (the NULL marker is set to a NUL character, which never
    occurs in text).  ``recursive`` descends into sub-folders, whose names
    never become columns.

    As cells can hold line breaks, a file is read in order by one task, its
    header first.  So one pass is enough: the header tells how to arrange the
    columns of the rows that follow it.
    """
    cells = [f"_c{i}" for i in range(file_columns + 1)]
    raw = (
        spark.read.schema(", ".join(f"{cell} string" for cell in cells))
        .option("quote", '"')
        .option("escape", '"')
        .option("recursiveFileLookup", recursive)
        .option("multiLine", True)
        .option("mode", "PERMISSIVE")
        .option("nullValue", "\u0000")
        .csv(path)
    )

    def arrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, places = None, {}
        for batch in batches:
            files = pc.run_end_encode(batch.column("file_path"))
            start = 0
            for file, end in zip(files.values.to_pylist(), files.run_ends.to_pylist()):
                if file != current:
                    header = [batch.column(cell)[start].as_py() for cell in cells]
                    if header[-1] is not None:
                        raise ValueError(f"{file} has more than {file_columns} columns")
                    places = {(name or "").strip("\ufeff "): i for i, name in enumerate(header)}
                    current, start = file, start + 1
                rows = batch.slice(start, end - start)
                found = [rows.column(places[name]) if name in places else pa.nulls(len(rows), pa.string()) for name in columns]
                yield pa.RecordBatch.from_arrays([*found, rows.column("file_path")], [*columns, "file_path"])
                start = end

    schema = ", ".join(f"`{name}` string" for name in [*columns, "file_path"])
    return raw.select(*cells, F.col("_metadata.file_path").alias("file_path")).mapInArrow(arrange, schema)


def read_film_exports(spark: SparkSession, root: str, columns: Sequence[str] = FILM_COLUMNS) -> DataFrame:
    """Film export CSV files under ``root`` (nested dated folders included).

    Returns the film attributes ``columns`` as text, ``exported_at`` as a
    timestamp and ``source_file`` as the file's path relative to ``root``.
    Columns are found by name in each file, see :func:`read_csv_by_header`.
    """
    raw = read_csv_by_header(spark, root, [*columns, "exported_at"], recursive=True)
    return raw.select(
        *columns,
        F.col("exported_at").cast("timestamp_ntz").alias("exported_at"),
        relative_path(F.col("file_path"), root).alias("source_file"),
    )


def read_jsonl(spark: SparkSession, path: str) -> DataFrame:
    """JSON Lines with inferred types: whole numbers bigint, other numbers double."""
    return spark.read.option("primitivesAsString", False).json(path)
