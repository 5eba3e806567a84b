import os
import subprocess
import sys

import pytest

from tagtrends.plans.films import FILM_COLUMNS
from tagtrends.sinks import names
from tagtrends.sinks.catalog import InvalidName, drop_table, publish_table


def _data_files(folder):
    return {os.path.join(at, f): os.path.getmtime(os.path.join(at, f)) for at, _, found in os.walk(folder) for f in found if f.endswith(".parquet")}


def test_a_job_in_another_process_publishes_a_name_for_later_sessions(spark, scratch):
    # One film record made up for the test.
    film = dict.fromkeys(FILM_COLUMNS, "") | {"release_date": "2019-12-31", "vote_count": "10", "vote_average": "8", "genres": '"[{""id"": 1, ""name"": ""A""}]"'}
    os.makedirs(f"{scratch}/in/2024")
    with open(f"{scratch}/in/2024/f.csv", "w") as f:
        f.write(",".join([*film, "exported_at"]) + "\n" + ",".join([*film.values(), "2024-01-01T00:00:00"]) + "\n")
    env = {name: value for name, value in os.environ.items() if not name.startswith("PYSPARK_GATEWAY")}
    env["PYSPARK_SUBMIT_ARGS"] = "--master local[2] --driver-memory 1g --conf spark.ui.enabled=false pyspark-shell"
    subprocess.run([sys.executable, "-m", "tagtrends", f"{scratch}/in", f"{scratch}/out", "from_elsewhere"], env=env, check=True)
    before = _data_files(f"{scratch}/out")
    found = names.open_table(spark, f"{scratch}/_table_names", "from_elsewhere")
    assert [tuple(row) for row in found.collect()] == [(20191231, 1, "A", 10.0, 8.0, 2019)]
    assert found.dtypes[-1] == ("year", "int") and _data_files(f"{scratch}/out") == before


def test_later_years_drops_and_unknown_names(spark, scratch):
    rows, register = spark.createDataFrame([(1, 2020), (2, 2021)], "v int, year int"), f"{scratch}/names"
    with pytest.raises(names.UnknownTable):
        names.open_table(spark, register, "kept_name")
    publish_table(rows.filter("year = 2020"), "kept_name", f"{scratch}/out")
    names.remember_table(spark, register, "kept_name")
    drop_table(spark, "kept_name")  # as if the session had ended
    rows.filter("year = 2021").drop("year").write.parquet(f"{scratch}/out/year=2021")
    assert {tuple(r) for r in names.open_table(spark, register, "default.Kept_Name").collect()} == {(1, 2020), (2, 2021)}
    names.forget_table(spark, register, "kept_name")
    with pytest.raises(names.UnknownTable):
        names.open_table(spark, register, "kept_name")
    names.remember_table(spark, register, "kept_name")
    assert names.open_table(spark, register, "kept_name").count() == 2


@pytest.mark.parametrize("name", ["bad name", "no_such_db.t", "", "a.b.c", "t;", "é", "`t`"])
def test_invalid_names_are_rejected_before_writing(spark, scratch, name):
    with pytest.raises(InvalidName):
        publish_table(spark.createDataFrame([(1, 2020)], "v int, year int"), name, f"{scratch}/out")
    assert not os.path.exists(f"{scratch}/out")
