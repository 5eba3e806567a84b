
from tagtrends.plans import latest


def test_title_key_folds_case_and_white_space(spark):
    # Made-up titles that differ only in case and white space.
    df = spark.createDataFrame([("  The\tBig  SLEEP ",), ("STRASSE",), ("Straße",), ("ΟΔΥΣΣΕΑΣ",), ("Οδυσσεας",), (None,)], "t string")
    got = [r[0] for r in df.select(latest.title_key(df["t"])).collect()]
    assert got == ["the big sleep", "strasse", "strasse", "οδυσσεασ", "οδυσσεασ", None]


def test_title_duplicates_on_real_tables(spark, data_dir):
    tables = f"{data_dir}/odd"
    rows = latest.title_duplicates(spark, tables).collect()
    films = latest.latest_films(spark, tables, "title", "day").collect()
    groups = {}
    for f in films:
        if f["title"] is not None and f["day"] is not None:
            key = (" ".join(f["title"].split()).casefold(), f["day"].year)
            groups.setdefault(key, set()).add(f["id"])
    want = {k: sorted(v) for k, v in groups.items() if len(v) >= 2}
    assert {(r["title_key"], r["year"]): list(r["ids"]) for r in rows} == want
    assert all(r["films"] == len(r["ids"]) for r in rows)
