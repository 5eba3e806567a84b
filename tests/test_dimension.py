import datetime as dt
import random

import pytest

from tagtrends.plans.dimension import film_periods, merge_exports

FILMS = "id string, title string, status string, release_date string, genres string, exported_at timestamp_ntz"
A, B = '{"id": 1, "name": "A"}', '{"id": 2, "name": "B"}'


def _record(name, day, title, genres=f"[{A}]", status="Released", release="2020-1-02"):
    return (name, title, status, release, genres, dt.datetime(2023, 1, 1) + dt.timedelta(days=day))


def by_hand(records):
    """The periods of hand-made records whose genre lists and days are given as understood."""
    found = []
    for name in {r[0] for r in records}:
        changes = []
        for r in sorted({r for r in records if r[0] == name}, key=lambda r: r[5]):
            ids = sorted({i for i, tag in ((1, A), (2, B)) if tag in (r[4] or "")}) if "broken" not in (r[4] or "") else []
            state = (r[1], r[2], dt.date(2020, 1, 2) if r[3] == "2020-1-02" else None, ids)
            if not changes or changes[-1][0] != state:
                changes.append((state, r[5]))
        ends = [start for _, start in changes[1:]] + [None]
        found += [(name, *state, start, end) for (state, start), end in zip(changes, ends)]
    return sorted(found, key=lambda row: (row[0], row[5]))


def _periods(spark, folder):
    return [tuple(row) for row in film_periods(spark, folder).orderBy("id", "valid_from").collect()]


@pytest.mark.parametrize("seed", [1, 2])
def test_batches_in_any_order_give_the_same_history(spark, scratch, seed):
    chooser = random.Random(seed)
    records = []
    for name in ("a", "b", "c"):
        for day in chooser.sample(range(120), 40):
            genres = chooser.choice([f"[{A}]", f"[{B}, {A}, {A}]", "[]", None, f"[{A}, broken"])
            records.append(_record(name, day, chooser.choice(["T", "T", None]), genres, "Released", chooser.choice(["2020-1-02", "TBA"])))
    records += records[:9]  # repeated deliveries
    chooser.shuffle(records)
    batches = [records[i : i + 50] for i in range(0, len(records), 50)]
    for batch in [*batches, batches[0]]:
        merge_exports(spark, scratch, spark.createDataFrame(batch, FILMS))
    assert _periods(spark, scratch) == by_hand(records)


def test_late_records_split_extend_and_precede_periods(spark, scratch):
    def merge(*records):
        merge_exports(spark, scratch, spark.createDataFrame(list(records), FILMS))
        return [(row[1], (row[5] - dt.datetime(2023, 1, 1)).days, row[6] and (row[6] - dt.datetime(2023, 1, 1)).days) for row in _periods(spark, scratch)]

    assert merge(_record("a", 10, "X"), _record("a", 20, "X")) == [("X", 10, None)]
    assert merge(_record("a", 15, "Y")) == [("X", 10, 15), ("Y", 15, 20), ("X", 20, None)]
    assert merge(_record("a", 12, "Y")) == [("X", 10, 12), ("Y", 12, 20), ("X", 20, None)]
    assert merge(_record("a", 5, "X")) == [("X", 5, 12), ("Y", 12, 20), ("X", 20, None)]
    assert merge(_record("a", 200, "X")) == [("X", 5, 12), ("Y", 12, 20), ("X", 20, None)]
    assert merge(_record("a", 100, "Z")) == [("X", 5, 12), ("Y", 12, 20), ("X", 20, 100), ("Z", 100, 200), ("X", 200, None)]
