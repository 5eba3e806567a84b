"""The physical plans keep the properties the design relies on at scale."""

import re

from tagtrends.plans import latest, ratings, records


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_series_scan_reads_only_needed_columns(spark, data_dir):
    df = ratings.genre_ratings_all(spark, f"{data_dir}/sf0.001")
    plan = _plan(df)
    schemas = set(re.findall(r"ReadSchema: (struct<[^>]*>)", plan))
    assert schemas == {"struct<genres:string,release_date:string,vote_average:string,vote_count:string>"}
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_horizon_reuses_the_daily_sums_shuffle(spark, data_dir):
    df = ratings.genre_ratings_all(spark, f"{data_dir}/sf0.001")
    df.collect()  # runs this DataFrame's own execution, whose final plan is then read
    final = df._jdf.queryExecution().executedPlan().toString()
    assert "ReusedExchange" in final


def test_latest_records_combine_before_the_shuffle(spark, data_dir):
    plan = _plan(latest.genre_yearly_rating(spark, f"{data_dir}/sf0.001"))
    first_exchange = plan.rfind("Exchange hashpartitioning(id")
    assert first_exchange > 0
    below = plan[first_exchange:]
    assert "partial_max(struct(exported_at" in below


def test_top_k_is_limited_before_the_shuffle(spark, data_dir):
    plan = _plan(latest.top_keywords_per_genre(spark, f"{data_dir}/sf0.001"))
    assert "WindowGroupLimit" in plan
