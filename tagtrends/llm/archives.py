"""Converting legacy ARC web archives to WARC, and reading both formats.

Archives are gzip files, so each is read by one task from start to end.
Spark's text source delivers the lines and keeps every byte; records are
put together from them by the lengths that their headers declare, one record
in memory at a time.  The text sink writes the WARC files, so only committed
files ever appear and any store that Spark reaches will do.

Format differences that the reader knows:

* ARC version 1: ``URL IP-address Archive-date Content-type Archive-length``
* ARC version 2: the same with result code, checksum, location, offset and
  file name before the length.  The version block at the start of each file
  says which one holds.

Defined results: an empty payload is a payload like others; a header that
does not parse, or a file that ends inside a record, raises an error that
names the file; an archive without records, or an empty table, gives no rows.
"""

from __future__ import annotations

import base64
import hashlib
import itertools
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtrends.llm.joins import join_small
from tagtrends.operators.lineage import cut

ARC_FIELDS = {
    b"1": ["url", "ip", "date", "mime", "length"],
    b"2": ["url", "ip", "date", "mime", "status", "checksum", "location", "offset", "filename", "length"],
}
# Bytes of records after which a batch is passed on.
BATCH_BYTES = 4 << 20
# How archives are written: packing them tighter would cost far more time than it saves space.
GZIP_LINES = {"lineSep": "\n", "compression": "gzip", "zlib.compress.level": "BEST_SPEED"}

CAPTURE_SCHEMA = pa.schema(
    [
        ("record_id", pa.string()),
        ("record_type", pa.string()),
        ("url", pa.string()),
        ("ip", pa.string()),
        ("captured_at", pa.string()),
        ("mime", pa.string()),
        ("refers_to", pa.string()),
        ("http_head", pa.binary()),
        ("payload", pa.binary()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
    ]
)
CAPTURE_COLUMNS = (
    "record_id string, record_type string, url string, ip string, captured_at string, mime string, refers_to string, "
    "http_head binary, payload binary, payload_bytes long, payload_digest string"
)


class ArchiveBytes:
    """The bytes of consecutive archive files, given as batches of lines."""

    def __init__(self, batches: Iterator[pa.RecordBatch]):
        self._lines = (row for batch in batches for row in zip(*(self._values(batch, name) for name in ("file", "line", "start"))))
        self.file = ""
        self._ahead = next(self._lines, None)

    @staticmethod
    def _values(batch: pa.RecordBatch, name: str) -> Iterable:
        """A column's values; a file's lines come together, so equal ends of ``file`` and ``start`` mean one value for all."""
        ends = {tuple(batch.column(place)[row].as_py() for place in ("file", "start")) for row in (0, -1) if batch.num_rows}
        if name == "line" or len(ends) != 1:
            return batch.column(name).to_pylist()
        return itertools.repeat(batch.column(name)[0].as_py(), batch.num_rows)

    def line(self) -> bytes | None:
        """The next line without its line feed; None after the last file."""
        if self._ahead is None:
            return None
        self.file, line, start = self._ahead
        if start:
            raise ValueError(f"{self.file} is not a gzip file and too large to be read in one piece.")
        self._ahead = next(self._lines, None)
        return line

    def take(self, length: int) -> bytes:
        """Exactly ``length`` bytes of the current file; only a line's end may follow them."""
        parts, missing = [], length
        while missing > 0:
            if self._ahead is None or self._ahead[0] != self.file:
                raise ValueError(f"{self.file} ends inside a record.")
            line = self.line() + b"\n"
            parts.append(line)
            missing -= len(line)
        found = b"".join(parts)
        if found[length:] not in (b"", b"\n", b"\r\n"):
            raise ValueError(f"A record in {self.file} is longer than it declares.")
        return found[:length]


def base32_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """An HTTP response's head, with its closing blank line, and its payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    end = block.find(b"\r\n\r\n") + 4
    return (block[:end], block[end:]) if end > 3 else (block, b"")


def arc_records(source: ArchiveBytes) -> Iterator[dict]:
    """The captures of ARC files; version blocks are read but not returned."""
    fields, place = ARC_FIELDS[b"1"], 0
    while (line := source.line()) is not None:
        if not line:
            continue
        if line.startswith(b"filedesc://"):
            place = 0
            version = source.take(int(line.rsplit(b" ", 1)[1]))
            fields = ARC_FIELDS[version.split(b" ", 1)[0]]
            continue
        values = line.split(b" ")
        if len(values) != len(fields) or not values[-1].isdigit():
            raise ValueError(f"{source.file} has a header line that is not of its version: {line[:200]!r}")
        header = dict(zip(fields, values))
        head, payload = split_http(source.take(int(header["length"])))
        place += 1
        name = hashlib.md5(b"%s %d %s" % (source.file.encode(), place, line)).hexdigest()
        date = header["date"].decode()
        yield {
            "record_id": f"urn:uuid:{name[:8]}-{name[8:12]}-{name[12:16]}-{name[16:20]}-{name[20:]}",
            "record_type": "response",
            "url": header["url"].decode(),
            "ip": header["ip"].decode(),
            "captured_at": f"{date[:4]}-{date[4:6]}-{date[6:8]}T{date[8:10]}:{date[10:12]}:{date[12:14]}Z",
            "mime": header["mime"].decode(),
            "http_head": head,
            "payload": payload,
            "payload_bytes": len(payload),
            "payload_digest": base32_sha1(payload),
        }


def warc_records(source: ArchiveBytes) -> Iterator[dict]:
    """The response and revisit records of WARC files."""
    while (line := source.line()) is not None:
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"{source.file} has no record where one is due: {line[:200]!r}")
        header = {}
        while (line := source.line()) is not None and line.strip():
            name, _, value = line.partition(b":")
            header[name.strip().lower().decode()] = value.strip().decode()
        head, payload = split_http(source.take(int(header["content-length"])))
        if header["warc-type"] not in ("response", "revisit"):
            continue
        revisit = header["warc-type"] == "revisit"
        yield {
            "record_id": header.get("warc-record-id", "").strip("<>") or None,
            "record_type": header["warc-type"],
            "url": header.get("warc-target-uri"),
            "ip": header.get("warc-ip-address"),
            "captured_at": header.get("warc-date"),
            "mime": header.get("warc-identified-payload-type"),
            "refers_to": header.get("warc-refers-to", "").strip("<>") or None,
            "http_head": head,
            "payload": None if revisit else payload,
            "payload_bytes": None if revisit else len(payload),
            "payload_digest": header["warc-payload-digest"].removeprefix("sha1:") if revisit else base32_sha1(payload),
        }


def _read_archives(spark: SparkSession, path: str, parse) -> DataFrame:
    lines = (
        spark.read.option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
        .text(path)
        .select(
            F.col("value").cast("binary").alias("line"),
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("start"),
        )
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held = [], 0
        for record in parse(ArchiveBytes(batches)):
            waiting.append(record)
            held += len(record["payload"] or b"")
            if held >= BATCH_BYTES or len(waiting) >= 10_000:
                yield pa.RecordBatch.from_pylist(waiting, schema=CAPTURE_SCHEMA)
                waiting, held = [], 0
        yield pa.RecordBatch.from_pylist(waiting, schema=CAPTURE_SCHEMA)

    return lines.mapInArrow(run, CAPTURE_COLUMNS)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """The captures in the ``.arc.gz`` files under ``path``, one row each."""
    return _read_archives(spark, path, arc_records)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The response and revisit records in the gzip WARC files under ``path``.

    A revisit has no payload of its own; ``refers_to`` is the id of the
    response that has it.  Digests of responses are taken from the payload
    itself, not from the header.
    """
    return _read_archives(spark, path, warc_records)


def mark_revisits(captures: DataFrame, preference: Column) -> DataFrame:
    """Turns repeated payloads into revisits of one response.

    Of captures with equal payload digests, that with the greatest
    ``preference`` stays a response.  Only digests that occur more than once
    are looked up again, so payloads are normally not shuffled.
    """
    keyed = captures.withColumn("_preference", preference)
    repeated = cut(
        keyed.groupBy("payload_digest")
        .agg(F.count(F.lit(1)).alias("_captures"), F.max(F.struct("_preference", "record_id")).alias("_first"))
        .filter("_captures > 1")
        .select("payload_digest", F.col("_first.record_id").alias("_original"))
    )
    revisits = F.col("_original") != F.col("record_id")
    return (
        join_small(keyed, repeated, "payload_digest", "left")
        .withColumn("refers_to", F.when(revisits, F.col("_original")))
        .withColumn("record_type", F.when(revisits, "revisit").otherwise("response"))
        .drop("_preference", "_original")
    )


def warc_bytes() -> Column:
    """A capture as a WARC 1.1 record, up to the last line feed; null columns leave their header lines out."""
    revisit = F.col("record_type") == "revisit"
    payload = F.when(revisit, F.lit(b"")).otherwise(F.col("payload"))

    def field(name: str, value: Column) -> Column:
        """A header line, or nothing for an absent value."""
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    http_head = F.coalesce("http_head", F.lit(b""))
    payload = F.coalesce(payload, F.lit(b""))
    head = F.concat(
        F.lit("WARC/1.1\r\n"),
        field("WARC-Type", F.col("record_type")),
        field("WARC-Record-ID", F.concat(F.lit("<"), "record_id", F.lit(">"))),
        field("WARC-Date", F.col("captured_at")),
        field("WARC-Target-URI", F.col("url")),
        field("WARC-IP-Address", F.col("ip")),
        field("WARC-Identified-Payload-Type", F.col("mime")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        field("WARC-Profile", F.when(revisit, F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
        field("WARC-Refers-To", F.when(revisit, F.concat(F.lit("<"), "refers_to", F.lit(">")))),
        F.lit("Content-Type: application/http; msgtype=response\r\nContent-Length: "),
        (F.octet_length(http_head) + F.octet_length(payload)).cast("string"),
        F.lit("\r\n\r\n"),
    )
    return F.concat(head.cast("binary"), http_head, payload, F.lit(b"\r\n\r"))


def write_warc(captures: DataFrame, path: str) -> None:
    """Writes captures as gzip WARC files, one for each partition, to the new folder ``path``."""
    captures.select(warc_bytes().cast("string").alias("value")).write.options(**GZIP_LINES).text(path)


def convert_arc(spark: SparkSession, arc_path: str, warc_path: str, preference: Column | None = None) -> None:
    """Converts the ARC files under ``arc_path`` to WARC files in the new folder ``warc_path``.

    Identifiers are made from a capture's place, so a repeated conversion
    gives the same ones.  Of equal payloads the earliest capture becomes the
    response unless ``preference`` (greatest first) says otherwise.
    """
    if preference is None:
        preference = -F.unix_timestamp(F.to_timestamp("captured_at"))
    write_warc(mark_revisits(read_arc(spark, arc_path), preference), warc_path)


def payload_report(records: DataFrame, key: Column) -> DataFrame:
    """One row per record: its key, the size and digest of its full payload, type and the key it refers to.

    Revisits take the size from the response that they refer to.
    """
    index = cut(records.select("record_id", key.alias("key"), "record_type", "refers_to", "payload_bytes", "payload_digest"))
    responses = index.filter("refers_to is null").select(
        F.col("record_id").alias("refers_to"), F.col("key").alias("_key"), F.col("payload_bytes").alias("_bytes")
    )
    # Only revisits are joined; all others would meet under the same null.
    first = index.filter("refers_to is null").withColumns({"_key": F.lit(None).cast(index.schema["key"].dataType), "_bytes": F.lit(None).cast("long")})
    again = index.filter("refers_to is not null").join(responses, "refers_to", "left")
    return first.unionByName(again).select(
        "key",
        F.coalesce("payload_bytes", "_bytes").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        F.col("_key").alias("refers_to"),
    )
