import datetime as dt
import os

import pytest

from tagtrends.plans.films import FILM_COLUMNS
from tagtrends.sources.exports import read_csv_by_header, read_film_exports, read_jsonl


def _cell(v):
    return "" if v is None else '"' + v.replace('"', '""') + '"'


def test_nested_csv_exports_round_trip(spark, scratch):
    # Made-up records with quotes, commas, a line break, NULL and empty text.
    records = [
        {"id": "1", "overview": 'He said "hi", then left.\nThe end.', "tagline": None, "title": ""},
        {"id": "2", "overview": "Plain", "tagline": "A, B", "title": "Título"},
    ]
    header = FILM_COLUMNS + ["exported_at"]
    paths = ["exports/2023/01/02/films_00001.csv", "exports/2024/12/31/films_00002 copy.csv"]
    for rec, rel in zip(records, paths):
        full = os.path.join(scratch, rel)
        os.makedirs(os.path.dirname(full), exist_ok=True)
        row = {c: rec.get(c, f"{c}-{rec['id']}") for c in FILM_COLUMNS}
        row["exported_at"] = "2023-01-02T03:04:05.123456"
        with open(full, "w", encoding="utf-8", newline="") as f:
            f.write(",".join(header) + "\n")
            f.write(",".join(_cell(row[c]) for c in header) + "\n")
    got = {r["id"]: r for r in read_film_exports(spark, scratch).collect()}
    assert got["1"]["overview"] == records[0]["overview"]
    assert got["1"]["tagline"] is None
    assert got["1"]["title"] == ""
    assert got["2"]["tagline"] == "A, B"
    assert got["2"]["title"] == "Título"
    assert got["1"]["source_file"] == paths[0]
    assert got["2"]["source_file"] == paths[1]
    assert got["1"]["exported_at"] == dt.datetime(2023, 1, 2, 3, 4, 5, 123456)
    assert "year" not in read_film_exports(spark, scratch).columns


def test_columns_are_found_by_name_in_each_file(spark, scratch):
    # Made-up files that agree neither in the order nor in the number of their columns.
    files = {
        "a.csv": 'id,title,votes\n1,"One, ""1""",10\n2,,20\n',
        "b.csv": '"votes",extra,id\n30,"x\ny",3\n',
        "sub/c.csv": "title\nFour\n\nFive\n",
        "sub/d.csv": "\ufeffid,title\n",
        "sub/e.csv": "",
        "sub/f.csv": "title,id\n" + "".join(f"t{i},{i}\n" for i in range(100, 25_000)),
    }
    os.makedirs(f"{scratch}/sub")
    for name, text in files.items():
        with open(f"{scratch}/{name}", "w", encoding="utf-8", newline="") as f:
            f.write(text)
    found = read_csv_by_header(spark, scratch, ["id", "title", "votes"], recursive=True).drop("file_path")
    long = found.filter("title LIKE 't%'")
    assert long.count() == 24_900 and long.filter("title != concat('t', id) OR votes IS NOT NULL").isEmpty()
    expected = {("1", 'One, "1"', "10"), ("2", None, "20"), ("3", None, "30"), (None, "Four", None), (None, "Five", None)}
    assert {tuple(r) for r in found.filter("title IS NULL OR title NOT LIKE 't%'").collect()} == expected


def test_a_wider_file_is_an_error(spark, scratch):
    with open(f"{scratch}/wide.csv", "w") as f:
        f.write("a,b,c\n1,2,3\n")
    assert read_csv_by_header(spark, scratch, ["c"], file_columns=3).first()["c"] == "3"
    with pytest.raises(Exception, match="more than 2 columns"):
        read_csv_by_header(spark, scratch, ["c"], file_columns=2).collect()


def test_jsonl_types_are_inferred(spark, scratch):
    path = os.path.join(scratch, "golden.jsonl")
    with open(path, "w") as f:
        f.write('{"date": 20200101, "genre_id": 1, "genre_name": "A", "vote_count": 10.0, "vote_average": 7.5}\n')
        f.write('{"date": 20200102, "genre_id": 1, "genre_name": "A", "vote_count": 0.0}\n')
    df = read_jsonl(spark, path)
    assert df.dtypes == [("date", "bigint"), ("genre_id", "bigint"), ("genre_name", "string"), ("vote_average", "double"), ("vote_count", "double")]
    assert [r["vote_average"] for r in df.orderBy("date").collect()] == [7.5, None]
