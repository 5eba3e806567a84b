"""Byte-level BPE encoding and decoding with a local rank file.

The merge ranks come from a file in the ``.tiktoken`` format (base64 token
and rank per line).  The driver reads it once and broadcasts it; its size is
that of a vocabulary, not of the data.  Encoding and decoding run in Arrow
batches inside the tasks and need no shuffle.

Long texts are cut before encoding at positions where the split pattern
always ends a match, so that the ids equal those of the uncut text: before
a blank or line feed that follows a letter or digit of ASCII.  No match of
the pattern goes from a visible character on to white space, and none looks
behind itself.  A text without such a position stays whole.  White space in
very long runs would exhaust the stack of the pattern's look-ahead, so the one
match that such a run holds is cut out and encoded by itself.

Null and empty texts have no ids and decode to no bytes.
"""

from __future__ import annotations

import base64
import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RANK_FILE = "byte_bpe_50k.tiktoken"
# The split pattern that belongs to the rank file.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Characters handed to the encoder at once, when a safe boundary exists.
PIECE_CHARS = 1 << 15

# Longest run of white space that the split pattern is given.
RUN_CHARS = 1 << 16

# Texts whose ids are held at once.
SLICE_ROWS = 256

_BOUNDARY = re.compile(r"(?<=[0-9A-Za-z])(?=[ \n])")
# White space as Unicode defines it (and as the split pattern's \s does).
_WHITE = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
_LONG_RUN = re.compile(f"{_WHITE}{{{RUN_CHARS},}}(?!{_WHITE})")


def safe_pieces(text: str, piece_chars: int = PIECE_CHARS) -> Iterator[str]:
    """Cuts ``text`` at the first safe boundary after every ``piece_chars`` characters."""
    start = 0
    while len(text) - start > piece_chars:
        cut = _BOUNDARY.search(text, start + piece_chars)
        if cut is None:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def read_ranks(rank_file: str) -> bytes:
    """The rank file's bytes, read where the session's driver runs."""
    with open(rank_file, "rb") as file:
        return file.read()


def encode_text(text: str, ranks: bytes) -> np.ndarray:
    """The ids of one text, as the tokenizer gives them for the uncut text."""
    coder, parts, start = encoding(ranks), [], 0
    for run in _LONG_RUN.finditer(text) if len(text) >= RUN_CHARS else ():
        # The last white character before a word belongs to what follows.
        end = run.end() - (run.end() < len(text))
        parts += [_ids(coder, piece) for piece in safe_pieces(text[start : run.start()])]
        parts.append(_ids(encoding(ranks, r"\s+"), text[run.start() : end]))
        start = end
    parts += [_ids(coder, piece) for piece in safe_pieces(text[start:])]
    return parts[0] if len(parts) == 1 else np.concatenate(parts)


def _ids(coder, piece: str) -> np.ndarray:
    return coder.encode_to_numpy(piece, disallowed_special=()).astype(np.int32)


def _vocabulary(ranks: bytes) -> dict[bytes, int]:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


@functools.lru_cache(maxsize=4)
def encoding(ranks: bytes, pattern: str = PATTERN) -> tiktoken.Encoding:
    """The tokenizer for a rank file's content; built once in each process."""
    return tiktoken.Encoding("local", pat_str=pattern, mergeable_ranks=_vocabulary(ranks), special_tokens={})


@functools.lru_cache(maxsize=4)
def token_bytes(ranks: bytes) -> pa.Array:
    """The bytes of every token, by id; ids without a token are null."""
    vocabulary = _vocabulary(ranks)
    table: list[bytes | None] = [None] * (max(vocabulary.values(), default=-1) + 1)
    for token, rank in vocabulary.items():
        table[rank] = token
    return pa.array(table, type=pa.large_binary())


def _offsets(lengths: list[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]).astype(np.int32)


def encode_array(texts: pa.Array, ranks: bytes) -> pa.Array:
    """The token ids of each text; a null text has none."""
    ids = [encode_text(text.as_py() or "", ranks) for text in texts]
    flat = np.concatenate(ids) if ids else np.zeros(0, np.int32)
    return pa.ListArray.from_arrays(_offsets([len(i) for i in ids]), pa.array(flat, type=pa.int32()))


def decode_array(token_ids: pa.ListArray, ranks: bytes) -> pa.Array:
    """The bytes that each row's ids stand for; a null row has none.

    Decoding looks every id up in the token table; the bytes of a row are its
    tokens' bytes end to end, whether or not they form valid UTF-8.
    """
    tokens = token_bytes(ranks).take(token_ids.flatten())
    if tokens.null_count:
        raise ValueError("A token id is null or not in the rank file.")
    ends = np.frombuffer(tokens.buffers()[1], dtype=np.int64)[: len(tokens) + 1]
    counts = token_ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    offsets = ends[np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])]
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(token_ids), [None, pa.py_buffer(offsets), tokens.buffers()[2]]
    ).cast(pa.binary())


def encode(df: DataFrame, text: str, rank_file: str, out: str = "token_ids", decoded: str | None = None) -> DataFrame:
    """Adds ``out``, the array of token ids of the ``text`` column, never null.

    With ``decoded`` it also adds the bytes that these ids decode to, from the
    same Python process, which spares the tasks a second one.
    """
    ranks = df.sparkSession.sparkContext.broadcast(read_ranks(rank_file))

    @F.arrow_udf("ids array<int>, bytes binary" if decoded else "ids array<int>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in (batch.slice(start, SLICE_ROWS) for batch in batches for start in range(0, len(batch), SLICE_ROWS)):
            ids = encode_array(texts, ranks.value)
            parts = [ids, decode_array(ids, ranks.value)] if decoded else [ids]
            yield pa.StructArray.from_arrays(parts, ["ids", "bytes"][: len(parts)])

    found = df.select(F.struct("*").alias("_row"), run(F.col(text)).alias("_found"))
    added = {out: "_found.ids"} | ({decoded: "_found.bytes"} if decoded else {})
    kept = [F.col("_row")[name].alias(name) for name in df.columns if name not in added]
    return found.select(*kept, *[F.col(source).alias(name) for name, source in added.items()])


def decode(df: DataFrame, token_ids: str, rank_file: str, out: str = "decoded") -> DataFrame:
    """Adds ``out``, the bytes that the ``token_ids`` column stands for, never null."""
    ranks = df.sparkSession.sparkContext.broadcast(read_ranks(rank_file))

    @F.arrow_udf("binary")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            yield decode_array(ids, ranks.value)

    return df.withColumn(out, run(F.col(token_ids)))


def token_digests(documents: DataFrame, rank_file: str) -> DataFrame:
    """One row per document: its number of tokens and digests of ids and decoded bytes.

    Encodes the whole text, decodes the ids again and digests both.  The text
    and the ids stay out of the result.
    """
    return encode(documents.select("doc_id", "text"), "text", rank_file, decoded="decoded").select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token digests of every document, with the rank file in the folder ``TOKENIZER_DIR``."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return token_digests(documents, os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
