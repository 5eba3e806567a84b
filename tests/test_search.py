import math
from collections import Counter

import pytest
import regex

from tagtrends.plans import search
from tagtrends.plans.films import latest_films


def words(*texts):
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", " ".join(text for text in texts if text is not None).casefold())


def by_hand(films, phrases):
    held = {film: words(*texts) for film, *texts in films}
    held = {film: found for film, found in held.items() if found}
    mean = sum(map(len, held.values())) / max(len(held), 1)
    holders = Counter(word for found in held.values() for word in set(found))
    rows = []
    for phrase in phrases:
        scores = []
        for film, found in held.items():
            score = 0.0
            for word in set(words(phrase)) & set(found):
                times, n = found.count(word), holders[word]
                score += math.log(1 + (len(held) - n + 0.5) / (n + 0.5)) * 2.2 * times / (times + 0.3 + 0.9 * len(found) / mean)
            if round(score, 6) > 0:
                scores.append((-round(score, 6), film))
        rows += [(phrase, rank, film, -score) for rank, (score, film) in enumerate(sorted(scores)[:10], 1)]
    return rows


def check(found, expected):
    found = sorted(map(tuple, found.collect()))
    expected = sorted(expected)
    assert [row[:3] for row in found] == [row[:3] for row in expected]
    assert [row[3] for row in found] == pytest.approx([row[3] for row in expected], abs=2e-6)


def test_hand_made_films(spark):
    films = [
        ("1", "Die STRASSE", "A road; a road."),
        ("2", "die Straße", None),
        ("3", None, None),
        ("4", "", "!!!"),
        ("5", "Road", "long " * 5000),
        ("10", "Road", "naïve"),
        ("9", "Road", "naïve"),
    ]
    phrases = ["straße", "ROAD, road", "naïve a", "nothing here", "?", "straße"]
    table = spark.createDataFrame(films, "id string, title string, overview string")
    found = search.search_films(table, phrases)
    check(found, by_hand(films, dict.fromkeys(phrases)))
    assert [row.id for row in found.filter("phrase = 'naïve a'").orderBy("rank").collect()][-2:] == ["10", "9"]
    assert search.search_films(table.limit(0), phrases).collect() == []
    assert search.search_films(table, []).collect() == []


def test_whole_tables(spark, data_dir):
    films = [tuple(row) for row in latest_films(spark, f"{data_dir}/odd", "title", "overview").select("id", "title", "overview").collect()]
    check(search.film_search(spark, f"{data_dir}/odd"), by_hand(films, search.PHRASES))
