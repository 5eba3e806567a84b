"""Compressing vectors into short codes, exactly and in integers.

Every vector is cut into parts, and each part is replaced by the number of the
nearest entry in the codebook of its position (product quantisation).  The
search for the nearest entry works on Walsh-Hadamard transforms: these keep
squared distances up to a constant factor, and gather most of a difference in
the first coefficients.  Summing squared differences coefficient by
coefficient, in order of the number of sign changes, an entry is dropped as
soon as its sum exceeds the whole distance of another one.  All numbers are
integers, so the result doesn't depend on how the rows are divided.

Defined results: rows whose vector is null or holds null, NaN or infinite
components are left out.  Vectors are filled up with zeros to the length of
the longest one, rounded up to whole parts.  Components beyond 2**24 after
scaling count as that limit, which keeps every sum within 64 bits.  Rows with
equal ids are all kept; the codebooks start with the smallest ids, equal ones
in order of their vectors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtrends.llm.joins import join_spread
from tagtrends.operators.lineage import cut

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
LIMIT = 1 << 24
# Vectors compared with a codebook at once, and coefficients added between two eliminations.
ROWS = 1024
STEP = 4


def complete(vector: str) -> Column:
    """Whether a vector is not null and has only finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite, F.lit(False))


def walsh_hadamard(rows: np.ndarray) -> np.ndarray:
    """Integer transform of each row, zero-padded to a power of two, in order of sign changes."""
    size = 1 << max(rows.shape[1] - 1, 0).bit_length()
    found = np.zeros((len(rows), size), np.int64)
    found[:, : rows.shape[1]] = rows
    signs = np.ones((1, 1), np.int64)
    width = 1
    while width < size:
        pairs = found.reshape(len(rows), -1, 2, width)
        found = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(rows), size)
        signs = np.block([[signs, signs], [signs, -signs]])
        width *= 2
    return found[:, np.argsort((signs[:, 1:] != signs[:, :-1]).sum(axis=1), kind="stable")]


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each part the index of its nearest entry, the lowest on ties, and the squared distance."""
    asked, offered = walsh_hadamard(parts), walsh_hadamard(entries)
    size = asked.shape[1]
    sums = np.zeros((len(asked), len(offered)), np.int64)
    for k in range(min(STEP, size)):
        sums += (asked[:, k, None] - offered[None, :, k]) ** 2
    bound = ((asked - offered[sums.argmin(axis=1)]) ** 2).sum(axis=1)
    rows, cols = np.nonzero(sums <= bound[:, None])
    total = sums[rows, cols]
    for k in range(STEP, size, STEP):
        total += ((asked[rows, k : k + STEP] - offered[cols, k : k + STEP]) ** 2).sum(axis=1)
        left = total <= bound[rows]
        rows, cols, total = rows[left], cols[left], total[left]
    starts = np.searchsorted(rows, np.arange(len(asked)))
    least = np.minimum.reduceat(total, starts) if len(asked) else total
    hits = np.flatnonzero(total == least[rows])
    return cols[hits[np.searchsorted(rows[hits], np.arange(len(asked)))]], least // size


def _scaled(vectors: pa.Array, width: int, parts: int, scale: int) -> Iterator[np.ndarray]:
    """Integer parts (rows, parts, width / parts) of the vectors, a bounded number of rows at a time."""
    for start in range(0, len(vectors), ROWS):
        some = vectors.slice(start, ROWS)
        sizes = some.value_lengths().to_numpy(zero_copy_only=False)
        values = some.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        found = np.zeros((len(some), width), np.int64)
        found[np.arange(width) < sizes[:, None]] = np.clip(np.floor(values * scale), -LIMIT, LIMIT).astype(np.int64)
        yield found.reshape(len(some), parts, -1)


def encode(
    vectors: DataFrame, key: str, vector: str, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE
) -> tuple[DataFrame, np.ndarray]:
    """The complete rows of ``vectors`` with ``_code`` and ``_error``, and the codebooks (part, entry, position).

    ``_code`` lists the entry numbers in part order, and ``_error`` is the sum
    of the squared distances.  The codebooks start with the parts of the first
    ``entries`` vectors by key; each round moves every entry to the mean of
    the parts that it is nearest to, rounded down.
    """
    rows = vectors.filter(complete(vector))
    longest = rows.agg(F.max(F.size(vector))).first()[0] or 0
    width = max(-(-longest // parts), 1) * parts
    first = rows.orderBy(F.col(key).asc_nulls_last(), vector).select(F.col(vector).cast("array<double>")).limit(entries).collect()
    start = pa.array([row[0] for row in first], pa.list_(pa.float64()))
    books = np.concatenate([np.zeros((0, parts, width // parts), np.int64), *_scaled(start, width, parts, scale)]).transpose(1, 0, 2).copy()

    for _ in range(rounds if len(first) else 0):

        def gather(batches: Iterator[pa.RecordBatch], books: np.ndarray = books) -> Iterator[pa.RecordBatch]:
            sums, counts = np.zeros_like(books), np.zeros(books.shape[:2] + (1,), np.int64)
            for batch in batches:
                for some in _scaled(batch.column(0), width, parts, scale):
                    for part in range(parts):
                        chosen, _ = nearest_entries(some[:, part], books[part])
                        np.add.at(sums[part], chosen, some[:, part])
                        np.add.at(counts[part], chosen, 1)
            cells = np.concatenate([sums, counts], axis=2).ravel()
            used = np.flatnonzero(cells)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(cells[used])], ["cell", "total"])

        cells = np.zeros((parts, books.shape[1], books.shape[2] + 1), np.int64)
        for row in rows.select(vector).mapInArrow(gather, "cell long, total long").groupBy("cell").agg(F.sum("total")).collect():
            cells.flat[row[0]] = row[1]
        counts = cells[:, :, -1:]
        books = np.where(counts > 0, cells[:, :, :-1] // np.maximum(counts, 1), books)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, errors = [np.zeros((0, parts), np.int32)], [np.zeros(0, np.int64)]
            for some in _scaled(batch.column("_vector"), width, parts, scale):
                found = [nearest_entries(some[:, part], books[part]) for part in range(parts)]
                codes.append(np.stack([chosen for chosen, _ in found], axis=1).astype(np.int32))
                errors.append(sum(error for _, error in found))
            lists = pa.FixedSizeListArray.from_arrays(pa.array(np.concatenate(codes).ravel()), parts).cast(pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("_row"), lists, pa.array(np.concatenate(errors))], ["_row", "_code", "_error"])

    whole = rows.select(F.struct("*").alias("_row"), F.col(vector).alias("_vector"))
    schema = f"_row {rows.schema.simpleString()}, _code array<int>, _error long"
    return whole.mapInArrow(assign, schema).select("_row.*", "_code", "_error"), books


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code and error of every embedding, with the summed error of its label."""
    rows = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select("vec_id", "embedding", F.struct("label").alias("group"))
    coded, books = encode(rows, "vec_id", "embedding")
    coded = cut(coded.select("vec_id", "group", "_code", F.col("_error").alias("error")))
    labels = cut(coded.groupBy("group").agg(F.sum("error").alias("label_error"), F.count(F.lit(1)).alias("rows")))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    code = F.concat_ws("", F.transform("_code", lambda entry: F.lower(F.lpad(F.hex(entry), 2, "0"))))
    return join_spread(coded, labels, ["group"], "rows").select(
        "vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
