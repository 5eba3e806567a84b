from tagtrends.functions import tags as T
from tagtrends.operators.tags import flatten_tags, observe_invalid, with_tags


def _status(spark, texts, source=T.GENRES):
    df = spark.createDataFrame([(t,) for t in texts], f"{source.column} string")
    return [r["_tags"]["status"] for r in with_tags(df, source).collect()]


def test_genre_cells_are_classified(spark):
    texts = [
        '[{"id": 14, "name": "Action"}]',
        '[{"name": "Action", "id": 14}, {"id":3,"name":"Drama","extra":1}]',
        "[]",
        None,
        "n/a",
        "{}",
        '[{"name": "Roma',
        '[{"id": 5, "name": "Com',
        "[{'id': 14, 'name': 'Action'}]",
        '[{"id": "14", "name": "Action"}]',
        '{"id": 14, "name": "Action"}',
        '[{"id": 5000000000, "name": "Big"}]',
        '[{"id": 14}]',
        "[null]",
        "[1, 2]",
    ]
    assert _status(spark, texts) == [
        "valid", "valid", "none", "none", "none", "none", "none",
        "invalid", "invalid", "invalid", "invalid", "invalid", "invalid",
        # Text without any "id" means no genres, whatever else it holds.
        "none", "none",
    ]


def test_keywords_without_id_are_invalid(spark):
    texts = ["n/a", "{}", "[]", None, "[null]", "[1, 2]", '[{"id": 5000000000, "name": "big"}]']
    assert _status(spark, texts, T.KEYWORDS) == ["invalid", "invalid", "none", "none", "invalid", "invalid", "valid"]


def test_flatten_keeps_names_exactly_and_repeats(spark):
    df = spark.createDataFrame(
        [
            ('[{"id": 1, "name": "Espa\\u00f1ol "}, {"id": 1, "name": "Espa\\u00f1ol "}]', "2020-01-01"),
            ('[{"id": 2, "name": "beta"}]', "2020-01-02"),
            ('[{"id": 2, "name": "beta"}]', "2020-01-02"),
            ("[{'id': 3, 'name': 'x'}]", "2020-01-03"),
        ],
        "genres string, release_date string",
    )
    rows = sorted(tuple(r) for r in flatten_tags(df, T.GENRES, ["release_date"]).collect())
    assert rows == [
        ("2020-01-01", 1, "Español "),
        ("2020-01-01", 1, "Español "),
        ("2020-01-02", 2, "beta"),
        ("2020-01-02", 2, "beta"),
    ]


def test_invalid_records_are_counted_without_extra_pass(spark):
    df = spark.createDataFrame([('[{"id": 1, "name": "a"}]',), ("[{'id': 1}]",), ('[{"id": "2", "name": "b"}]',), (None,)], "genres string")
    observed, obs = observe_invalid(with_tags(df, T.GENRES), T.GENRES)
    observed.count()
    assert obs.get["invalid_records"] == 2
    assert obs.get["records"] == 4


def test_wrongly_typed_or_incomplete_json_is_invalid(spark):
    right = '{"id": 1, "name": "a"}'
    wrong = [
        '[{"id": 1, "name": 5}]',
        '[{"id": 1, "name": true}]',
        '[{"id": 1, "name": {"x": 1}}]',
        '[{"id": 1.0, "name": "a"}]',
        '[{"id": null, "name": "a"}]',
        f"[{right}] junk",
        f"[{right}]]",
        f"[{right}] []",
        f'[{right}],"b":[{right}]',
        f"[{right}, 7]",
    ]
    assert _status(spark, wrong) == ["invalid"] * len(wrong)
    assert _status(spark, [f" [{right}]  ", '[{"id": 1, "name": "", "x": {"name": 5}}]']) == ["valid"] * 2


def test_cast_fields_may_be_missing_but_not_of_another_type(spark):
    texts = ['[{"id": "7"}]', '[{"name": 7}]', '[{"order": 5000000000}]', '[{"id": 7}, {}]', '[{"id": null, "name": "x"}]', "[null]"]
    assert _status(spark, texts, T.CAST) == ["invalid", "invalid", "invalid", "valid", "valid", "invalid"]
    df = spark.createDataFrame([(texts[3],), (texts[4],)], "`cast` string")
    assert {(r["person_id"], r["name"]) for r in flatten_tags(df, T.CAST, []).collect()} == {(7, None), (None, None), (None, "x")}
