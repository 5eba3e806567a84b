import datetime as dt

from pyspark.sql import functions as F

from tagtrends.functions import tags as T
from tagtrends.plans import reach
from tagtrends.plans.films import read_films, with_measures
from tagtrends.plans.latest import distinct_tag_rows


def film(day, *keywords):
    return day, "[" + ", ".join(f'{{"id": {k}, "name": "k{k}"}}' for k in keywords) + "]"


def table(spark, rows):
    return spark.createDataFrame(rows, "release_date string, keywords string")


def test_spans_months_without_films_and_later_deliveries(spark):
    first = [film("2020-01-31", 1, 2), film("2020-01-31", 1, 2), film("2020-04-01", 2, 3), film("no day", 8)]
    late = [film("2020-01-05", 2, 4)]
    summaries = reach.monthly_keywords(table(spark, first)).unionByName(reach.monthly_keywords(table(spark, late)))
    found = {(row.month, row.span_months): row.keywords for row in reach.keyword_reach(reach.united(summaries), [1, 2, 4]).collect()}
    months = [dt.date(2020, month, 1) for month in (1, 2, 3, 4)]
    expected = {1: [3, 0, 0, 2], 2: [3, 3, 0, 2], 4: [3, 3, 3, 4]}
    assert found == {(month, span): n for span, counts in expected.items() for month, n in zip(months, counts)}
    assert reach.keyword_reach(reach.monthly_keywords(table(spark, []))).collect() == []


def test_estimates_are_close_to_exact_counts(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    films = with_measures(read_films(spark, tables)).filter(F.col("day").isNotNull())
    rows = distinct_tag_rows(films.select(F.trunc("day", "month").alias("month"), "keywords"), T.KEYWORDS, ["month"])
    held = {}
    for row in rows.select("month", "keyword_id").distinct().collect():
        held.setdefault(row.month.year * 12 + row.month.month, set()).add(row.keyword_id)
    found = reach.keyword_reach_by_period(spark, tables).collect()
    assert len(found) == 3 * (max(held) - min(held) + 1)
    misses = 0
    for row in found:
        end = row.month.year * 12 + row.month.month
        exact = len(set().union(*(held.get(month, ()) for month in range(end - row.span_months + 1, end + 1))))
        assert abs(row.keywords - exact) <= max(1, 0.06 * exact)
        misses += abs(row.keywords - exact) > max(1, 0.04 * exact)
    assert misses <= 0.05 * len(found)
