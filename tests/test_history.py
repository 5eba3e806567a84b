import datetime as dt

from tagtrends.operators.compare import accept_by_year, changed_rows
from tagtrends.plans import history, warehouse
from tagtrends.plans.films import FILM_COLUMNS, RECORD_COLUMNS

A, B = '{"id": 1, "name": "Alpha"}', '{"id": 2, "name": "Beta"}'


def _write_films(spark, folder, films):
    """Film records made up for the test: (id, exported_at, votes) and further columns."""
    rows = []
    for name, exported, votes, more in films:
        values = dict.fromkeys(FILM_COLUMNS) | {"id": name, "vote_count": votes} | more
        rows.append((*(values[c] for c in FILM_COLUMNS), dt.datetime.fromisoformat(exported), "f.csv"))
    schema = ", ".join(f"`{c}` string" for c in RECORD_COLUMNS[:-2]) + ", exported_at timestamp_ntz, source_file string"
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/films.parquet")
    return folder


def test_weekly_gains_compare_the_last_records_of_two_weeks(spark, scratch):
    films = [
        ("a", "2024-01-01 00:00", "10", {}),  # a Monday
        ("a", "2024-01-07 23:59", "15", {}),
        ("a", "2024-01-08 00:00", "18", {}),
        ("a", "2024-01-08 00:00", "18", {}),  # a repeat
        ("b", "2024-01-02 08:00", "5", {}),
        ("b", "2024-01-25 08:00", "8", {}),  # after weeks without a record
        ("c", "2024-01-09 08:00", "99", {}),  # no record before: no gain
        ("a", "2024-01-24 08:00", "n/a", {}),
        ("a", "2024-01-26 08:00", "21", {}),  # ties with b
    ]
    found = history.weekly_vote_gainers(spark, _write_films(spark, scratch, films)).collect()
    assert sorted((str(r["week_start"]), r["rank"], r["id"], r["gain"], r["votes"]) for r in found) == [
        ("2024-01-08", 1, "a", 3.0, 18.0),
        ("2024-01-22", 1, "a", 3.0, 21.0),
        ("2024-01-22", 2, "b", 3.0, 8.0),
    ]


def test_figures_as_known_on_each_export_day(spark, scratch):
    early, late = {"release_date": "2020-01-01", "vote_average": "8"}, {"release_date": "2020-02-01", "vote_average": "2"}
    films = [
        ("1", "2024-03-01 10:00", "10", late | {"genres": f"[{A}]"}),
        ("2", "2024-03-05 10:00", "30", early | {"genres": f"[{A}]"}),
        ("3", "2024-03-09 10:00", "30", {"genres": "[]"}),  # an export day that adds nothing
    ]
    found = history.genre_rating_by_export_day(spark, _write_films(spark, scratch, films)).collect()
    known = {(str(r["export_day"]), r["date"]): (r["vote_count"], r["vote_average"]) for r in found}
    both = {20200101: (30.0, 8.0), 20200201: (40.0, 6.5)}
    assert known == {("2024-03-01", 20200201): (10.0, 2.0)} | {(day, date): v for day in ("2024-03-05", "2024-03-09") for date, v in both.items()}


def test_warehouse_tables_resolve_and_set_unknown_credits_aside(spark, scratch):
    films = [
        ("1", "2024-01-01 00:00", "10", {"genres": f"[{A}]"}),
        ("1", "2024-01-02 00:00", "12", {"genres": f"[{B},{B}]", "keywords": "n/a", "spoken_languages": '[{"iso_639_1": "en", "name": "English"}]'}),
        ("2", "2024-01-01 00:00", "x", {}),
    ]
    _write_films(spark, scratch, films)
    credits = [("1", "t", '[{"id": 7, "name": "P"}, {"name": "no id"}]', "[]"), ("9", "t", '[{"id": 8}]', "[]")]
    spark.createDataFrame(credits, "movie_id string, title string, `cast` string, crew string").write.parquet(f"{scratch}/film_credits.parquet")
    warehouse.build_warehouse(spark.read.parquet(f"{scratch}/films.parquet"), spark.read.parquet(f"{scratch}/film_credits.parquet"), f"{scratch}/w")

    def table(name):
        return spark.read.parquet(f"{scratch}/w/{name}").collect()

    assert {(r["id"], r["kind"], r["item"]) for r in table("links")} == {("1", "genre", "2"), ("1", "language", "en"), ("1", "cast", "7")}
    assert {(r["kind"], r["item"], r["name"]) for r in table("items")} == {("genre", "2", "Beta"), ("language", "en", "English"), ("cast", "7", "P")}
    assert {(r["id"], r["vote_count"]) for r in table("films")} == {("1", 12.0), ("2", None)}
    assert [r["movie_id"] for r in table("unknown_credits")] == ["9"]


def test_acceptance_counts_matches_and_leftovers_by_year(spark):
    schema = "date int, genre_id int, v double"
    published = spark.createDataFrame([(20200101, 1, 5.0), (20200102, 1, 5.0), (20200103, 1, None), (20210101, 1, 1.0)], schema)
    expected = spark.createDataFrame([(20200101, 1, 5.0 + 1e-12), (20200102, 1, 5.1), (20200103, 1, None), (20220101, 1, 1.0)], schema)
    found = accept_by_year(published, expected, ["date", "genre_id"], ["v"]).collect()
    assert {tuple(r) for r in found} == {(2020, 1, 2, 2), (2021, 0, 1, 0), (2022, 0, 0, 1)}


def test_records_see_what_was_known_of_their_genres_before(spark, scratch):
    tagged = {"release_date": "2020-01-01", "vote_average": "8"}
    films = [
        ("1", "2024-03-01 10:00", "10", tagged | {"genres": f"[{A},{A}]"}),  # a repeated tag counts twice
        ("1", "2024-03-01 10:00", "10", tagged | {"genres": f"[{A},{A}]"}),  # and so does a copy
        ("2", "2024-03-01 10:00", "7", tagged | {"genres": f"[{A}]"}),  # the same instant doesn't count
        ("3", "2024-03-01 12:00", "n/a", tagged | {"genres": f"[{A},{B}]"}),
        ("4", "2024-03-05 10:00", "3", tagged | {"vote_average": "1", "genres": f"[{A},{B}]"}),
        ("5", "2024-03-05 11:00", "3", tagged | {"release_date": "TBA", "genres": f"[{A}]"}),
        ("6", "2024-03-06 11:00", "3", tagged | {"release_date": "1990-01-01", "genres": f"[{A}]"}),
    ]
    found = history.rating_at_export(spark, _write_films(spark, scratch, films)).collect()
    assert sorted((r["id"], r["genre_name"], r["known_vote_count"], r["known_vote_average"]) for r in found) == [
        ("1", "Alpha", None, None),
        ("2", "Alpha", None, None),
        ("3", "Alpha", 47.0, 8.0),
        ("3", "Beta", None, None),
        ("4", "Alpha", 47.0, 8.0),
        ("4", "Beta", None, None),
        ("6", "Alpha", 50.0, (47 * 8 + 3) / 50),
    ]


def test_changed_rows_between_two_states(spark):
    schema = "date int, name string, v double, w double, year int"
    old = [(20200101, "a", 1.0, None, 2020), (20200101, "b", 2.0, 1.0, 2020), (20200102, None, 3.0, 3.0, 2020), (20210101, "a", 5.0, 5.0, 2021)]
    new = [(20200101, "a", 1.0 + 1e-13, None, 2020), (20200101, "b", 2.1, 1.0, 2020), (20200102, None, 3.0, None, 2020), (20220101, "a", 5.0, 5.0, 2022)]
    a, b = spark.createDataFrame(old, schema), spark.createDataFrame(new, schema).repartition(3)

    def changes(before, after):
        return {tuple(row) for row in changed_rows(before, after, ["date", "name"], {"v": 1e-12, "w": 0.0}).collect()}

    assert changes(a, b) == {
        (2020, 20200101, "b", "changed", 2.0, 1.0, 2.1, 1.0),
        (2020, 20200102, None, "changed", 3.0, 3.0, 3.0, None),
        (2021, 20210101, "a", "removed", 5.0, 5.0, None, None),
        (2022, 20220101, "a", "added", None, None, 5.0, 5.0),
    }
    swapped = {"added": "removed", "removed": "added", "changed": "changed"}
    assert changes(b, a) == {(*row[:3], swapped[row[3]], *row[6:], *row[4:6]) for row in changes(a, b)}
    assert changes(a, a.repartition(5)) == set() == changes(a.limit(0), a.limit(0))
