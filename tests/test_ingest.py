from tagtrends.plans import records
from tagtrends.plans.films import FILM_COLUMNS

GOOD = '[{"id": 1, "name": "a"}]'


def _tables(spark, scratch, films=(), cast=()):
    values = {c: None for c in FILM_COLUMNS}
    rows = [tuple((values | film)[c] for c in FILM_COLUMNS) + (None, "f.csv") for film in films]
    schema = ", ".join(f"`{c}` string" for c in FILM_COLUMNS) + ", exported_at timestamp, source_file string"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/films.parquet")
    spark.createDataFrame(list(cast), "movie_id string, title string, `cast` string, crew string").write.parquet(f"{scratch}/film_credits.parquet")
    return scratch


def test_rejected_records_and_their_reasons_go_to_the_quarantine(spark, scratch):
    good = {"id": "1", "genres": GOOD, "release_date": "2020-1-2", "vote_count": "3", "vote_average": "7.5"}
    changes = {
        "0": {},
        "1": {"genres": '[{"id": 3000000000, "name": "a"}]'},
        "2": {"genres": "n/a", "vote_count": "-1"},
        "3": {"release_date": "  ", "vote_average": "nan"},
        "4": {"release_date": "2020-02-30", "vote_count": None},
        "5": {"vote_average": "10.5", "genres": "[]"},
    }
    films = [good | change | {"id": name} for name, change in changes.items()]
    read = spark.read.parquet(f"{_tables(spark, scratch, films)}/films.parquet")
    records.ingest_films(read, f"{scratch}/clean", f"{scratch}/quarantine")
    assert {r["id"] for r in spark.read.parquet(f"{scratch}/clean").collect()} == {"0", "1"}
    expected = {
        "2": ["bad_genres", "bad_vote_count"],
        "3": ["bad_vote_average", "missing_release_date"],
        "4": ["bad_release_date", "missing_votes"],
        "5": ["bad_vote_average"],
    }
    assert {r["id"]: r["reasons"] for r in spark.read.parquet(f"{scratch}/quarantine").collect()} == expected
    found = {r["id"]: (r["reasons"], r["accepted"]) for r in records.film_ingest_validation(spark, scratch).collect()}
    assert found == {name: (expected.get(name, []), name not in expected) for name in changes}
