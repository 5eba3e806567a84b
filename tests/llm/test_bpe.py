import os
import random

import pytest

from tagtrends.llm import bpe


@pytest.fixture(scope="module")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE)


def test_pieces_give_the_ids_of_the_whole_text(monkeypatch, rank_file):
    ranks = bpe.read_ranks(rank_file)
    monkeypatch.setattr(bpe, "PIECE_CHARS", 7)
    monkeypatch.setattr(bpe, "RUN_CHARS", 5)
    monkeypatch.setattr(bpe, "_LONG_RUN", bpe.re.compile(f"{bpe._WHITE}{{5,}}(?!{bpe._WHITE})"))
    monkeypatch.setattr(bpe.safe_pieces, "__defaults__", (7,))
    parts = ["a", "B", "9", " ", "  ", " " * 9, "\n" * 6, "'s", "é", "\x1c", "!", "\t", " ", "中", "\U0001f600"]
    chooser = random.Random(1)
    for _ in range(2000):
        text = "".join(chooser.choice(parts) for _ in range(40))
        assert bpe.encode_text(text, ranks).tolist() == bpe.encoding(ranks).encode_ordinary(text)


def test_very_long_runs(rank_file):
    ranks = bpe.read_ranks(rank_file)
    for text in ("x" + " " * 2_000_000 + "y", "a" * 500_000, "1!" * 200_000):
        ids = bpe.encode_text(text, ranks)
        assert bpe.encoding(ranks).decode(ids.tolist()) == text


def test_round_trip_with_odd_rows_and_a_taken_column_name(spark, rank_file):
    texts = ["Two words", None, "", "  \n ", "<|endoftext|>", "ñ\U0001f600", "Two words"]
    rows = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "id long, text string, decoded string")
    found = bpe.decode(bpe.encode(rows, "text", rank_file), "token_ids", rank_file, out="back").orderBy("id").collect()
    assert [bytes(row.back).decode() for row in found] == [text or "" for text in texts]
    assert found[0].token_ids == found[6].token_ids and found[1].token_ids == [] and found[0].decoded == "kept"


def test_empty_table(spark, rank_file):
    rows = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.token_digests(rows, rank_file).collect() == []


def test_ids_without_a_token_are_an_error(spark, rank_file):
    rows = spark.createDataFrame([([60_000],)], "token_ids array<int>")
    with pytest.raises(Exception, match="out of bounds"):
        bpe.decode(rows, "token_ids", rank_file).collect()
