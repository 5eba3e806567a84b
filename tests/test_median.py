import datetime as dt
import random

import pytest

from tagtrends.operators import median

SCHEMA = "name string, day date, rating double, votes double"


def by_hand(rows):
    found = {}
    for name, day in {(r[0], r[1]) for r in rows}:
        known = sorted((r[2], r[3]) for r in rows if r[0] == name and r[1] <= day and r[2] is not None and (r[3] or 0) > 0)
        total, so_far, value = sum(n for _, n in known), 0, None
        for rating, n in known:
            so_far += n
            if so_far >= total / 2:
                value = rating
                break
        found[name, day] = value
    return found


@pytest.mark.parametrize("digits", [2, 16])
def test_medians_equal_sorting_all_records(spark, monkeypatch, digits):
    monkeypatch.setattr(median, "DIGITS", digits)
    chooser = random.Random(digits)
    days = [dt.date(2020, 1, 1) + dt.timedelta(days=chooser.randrange(90)) for _ in range(500)]
    rows = [
        (chooser.choice("aab"), day, chooser.choice([None, *(x / 4 for x in range(40))]), chooser.choice([None, 0.0, 1.0, 2.0, 7.0, 100.0])) for day in days
    ]
    rows += [("c", dt.date(2020, 1, 1), 5.0, 0.0), ("c", dt.date(2020, 1, 2), 5.0, 3.0), ("d", dt.date(2020, 1, 1), None, 3.0)]
    found = median.running_median(spark.createDataFrame(rows, SCHEMA), ["name"], "day", "rating", "votes").collect()
    assert {(row["name"], row["day"]): row["median"] for row in found} == by_hand(rows) and len(found) == len(by_hand(rows))


def test_no_rows(spark):
    assert median.running_median(spark.createDataFrame([], SCHEMA), ["name"], "day", "rating", "votes").collect() == []
