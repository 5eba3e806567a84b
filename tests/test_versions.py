import pytest

from tagtrends.sinks.versions import publish_version, read_version, restore_version, write_run

SCHEMA = "name string, n int, year int"


def test_versions_stopped_attempts_and_restoring(spark, scratch):
    path = f"{scratch}/it's a `folder`"

    def table(*rows):
        return spark.createDataFrame(rows, SCHEMA)

    def named():
        return sorted(map(tuple, spark.read.table("versioned_films").collect()))

    first = [("a", 1, 2020), ("b", 2, 2021), ("b", 2, 2021)]
    assert publish_version(table(*first), "versioned_films", path) == 1
    assert named() == first
    write_run(table(("stopped", 0, 2020)), path, "year")
    assert named() == first
    second = [("b", 2, 2021), ("b", 2, 2021), ("c", 3, 2020), ("d", 4, 2022)]
    assert publish_version(table(*second[2:]), "versioned_films", path) == 2
    assert named() == second
    restore_version(spark, path, 1)
    assert named() == first
    write_run(table(("stopped", 0, 2022)), path, "year")
    assert [sorted(map(tuple, read_version(spark, path, n).collect())) for n in (1, 2)] == [first, second]
    # The next version carries on from the restored one, under a new number.
    assert publish_version(table(("e", 5, 2020)), "versioned_films", path) == 3
    assert named() == [("b", 2, 2021), ("b", 2, 2021), ("e", 5, 2020)]
    assert publish_version(spark.createDataFrame([], SCHEMA), "versioned_films", path) == 4
    assert named() == [("b", 2, 2021), ("b", 2, 2021), ("e", 5, 2020)]
    with pytest.raises(ValueError):
        restore_version(spark, path, 9)


def test_a_first_version_needs_rows(spark, scratch):
    with pytest.raises(ValueError):
        publish_version(spark.createDataFrame([], SCHEMA), "no_versions", f"{scratch}/none")
    assert not spark.catalog.tableExists("no_versions")
