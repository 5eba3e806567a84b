import json
import os

import pytest
from pyspark.sql import functions as F

from tagtrends.operators.compare import reconcile_tables
from tagtrends.plans.films import FILM_COLUMNS
from tagtrends.plans.job import apply_new_exports, rating_job
from tagtrends.plans.ratings import genre_ratings
from tagtrends.sinks.catalog import publish_table, read_partitions, write_partitions
from tagtrends.sources.exports import read_jsonl

HEADER = FILM_COLUMNS + ["exported_at"]


def _cell(v):
    return "" if v is None else '"' + str(v).replace('"', '""') + '"'


def _record(i, genres, release, rating, votes, exported):
    row = {c: None for c in FILM_COLUMNS}
    row.update(id=str(i), genres=genres, release_date=release, vote_average=rating, vote_count=votes, exported_at=exported)
    return row


def _write(root, rel, rows):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(",".join(HEADER) + "\n")
        for r in rows:
            f.write(",".join(_cell(r[c]) for c in HEADER) + "\n")


A = '[{"id": 1, "name": "Alpha"}]'
B = '[{"id": 2, "name": "Beta"}, {"id": 1, "name": "Alpha"}]'

# Made-up export batches.
FIRST = [
    _record(1, A, "2018-05-01", "7.0", "10", "2023-01-01T00:00:00"),
    _record(2, B, "2019-07-01", "6.0", "20", "2023-01-01T00:00:00"),
    _record(3, "[{'id': 3}]", "2019-08-01", "5.0", "5", "2023-01-01T00:00:00"),
]
LATER = [
    _record(4, B, "2020-02-01", "8.0", "30", "2024-01-01T00:00:00"),
    _record(5, A, "2021-03-01", "nan", "40", "2024-01-01T00:00:00"),
]


def _as_films(spark, rows):
    return spark.createDataFrame(
        [tuple(r[c] for c in FILM_COLUMNS) + (r["exported_at"],) for r in rows],
        ", ".join(f"{c} string" for c in FILM_COLUMNS) + ", exported_at string",
    ).withColumn("exported_at", F.col("exported_at").cast("timestamp_ntz"))


def _listing(path):
    return {
        d: sorted(f for f in os.listdir(os.path.join(path, d)) if f.endswith(".parquet"))
        for d in sorted(os.listdir(path))
        if d.startswith("year=")
    }


def test_job_publishes_and_reports_invalid_genres(spark, scratch):
    _write(scratch, "in/exports/2023/01/01/films_00001.csv", FIRST)
    summary = rating_job(spark, os.path.join(scratch, "in"), os.path.join(scratch, "out"), "job_one")
    assert summary == {"records": 3, "invalid_genres": 1}
    got = spark.read.table("job_one")
    want = genre_ratings(_as_films(spark, FIRST))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert all(len(files) == 1 for files in _listing(os.path.join(scratch, "out")).values())


def test_late_batch_rewrites_only_affected_years(spark, scratch):
    root, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    _write(root, "exports/2023/01/01/films_00001.csv", FIRST)
    rating_job(spark, root, out, "job_two")
    before = _listing(out)
    for _ in range(2):  # a repeated batch replaces itself
        years = apply_new_exports(spark, _as_films(spark, LATER), out, "job_two", "2024-01")
    assert years == (2019, 2021)
    after = _listing(out)
    assert after["year=2018"] == before["year=2018"]
    assert after["year=2019"] != before["year=2019"]
    got = spark.read.table("job_two")
    want = genre_ratings(_as_films(spark, FIRST + LATER))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_batches_add_up_until_the_job_runs_again(spark, scratch):
    root, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    _write(root, "exports/2023/01/01/films_00001.csv", FIRST)
    rating_job(spark, root, out, "job_four")
    assert apply_new_exports(spark, _as_films(spark, LATER[:1]), out, "job_four", "a") == (2019, 2020)
    assert apply_new_exports(spark, _as_films(spark, LATER[1:]), out, "job_four", "b") == (2020, 2021)
    assert apply_new_exports(spark, _as_films(spark, FIRST[2:]), out, "job_four", "invalid genres only") is None
    want = sorted(map(tuple, genre_ratings(_as_films(spark, FIRST + LATER)).collect()))
    assert sorted(map(tuple, spark.read.table("job_four").collect())) == want
    _write(root, "exports/2024/01/01/films_00001.csv", LATER)
    rating_job(spark, root, out, "job_four")
    assert sorted(map(tuple, spark.read.table("job_four").collect())) == want


def test_late_batches_need_the_sums_of_the_job(spark, scratch):
    _write(scratch, "in/films_1.csv", FIRST[2:])  # no valid genres: an empty table
    assert rating_job(spark, f"{scratch}/in", f"{scratch}/out", "job_five") == {"records": 1, "invalid_genres": 1}
    assert spark.read.table("job_five").isEmpty()
    assert apply_new_exports(spark, _as_films(spark, LATER), f"{scratch}/out", "job_five", "a") == (2020, 2021)
    publish_table(genre_ratings(_as_films(spark, FIRST)), "job_six", f"{scratch}/other")
    with pytest.raises(ValueError, match="publish the table"):
        apply_new_exports(spark, _as_films(spark, LATER), f"{scratch}/other", "job_six", "a")


def test_rerun_after_a_stopped_attempt_is_clean(spark, scratch):
    root, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    _write(root, "exports/2023/01/01/films_00001.csv", FIRST + LATER)
    full = genre_ratings(_as_films(spark, FIRST + LATER))
    stale = full.filter((F.col("year") == 2019) & (F.col("date") % 2 == 0)).withColumn("vote_count", F.lit(-1.0))
    write_partitions(stale, out, ["year"])
    rating_job(spark, root, out, "job_three")
    first = sorted(map(tuple, spark.read.table("job_three").collect()))
    rating_job(spark, root, out, "job_three")
    second = sorted(map(tuple, spark.read.table("job_three").collect()))
    assert first == second == sorted(map(tuple, full.collect()))


def test_published_table_equals_expected_json_lines(spark, scratch):
    # Film records and the series worked out by hand from them, made up for the test.
    alpha, beta = '{"id": 1, "name": "Alpha"}', '{"id": 2, "name": "Beta"}'
    records = [(f"[{alpha}]", "2019-12-31", "8", "10"), (f"[{alpha}, {beta}]", "2020-01-02", "4", "30"), ("n/a", "2020-01-03", "1", "1")]
    rows = [_record(i, *values, "2024-01-01T00:00:00") for i, values in enumerate(records)]
    _write(f"{scratch}/exports", "2024/01/01/films_1.csv", rows)
    expected = [(20191231, 1, "Alpha", 10.0, 8.0), (20200101, 1, "Alpha", 10.0, 8.0), (20200102, 1, "Alpha", 40.0, 5.0), (20200102, 2, "Beta", 30.0, 4.0)]
    columns = ["date", "genre_id", "genre_name", "vote_count", "vote_average"]
    with open(f"{scratch}/expected.jsonl", "w", encoding="utf-8") as file:
        file.writelines(json.dumps(dict(zip(columns, row))) + "\n" for row in expected)
    rating_job(spark, f"{scratch}/exports", f"{scratch}/out", "accepted_ratings")
    found = reconcile_tables(read_partitions(spark, "accepted_ratings"), read_jsonl(spark, f"{scratch}/expected.jsonl"), columns)
    assert tuple(found.first()) == (0, 0)
