import pytest

import corpus_pipeline
from llm.made_corpus import made_documents

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, score double, copies int"
# The credential is made up for the test.
SECRET = "token = abcdefghijklmnop0123"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    made = made_documents(600)
    rows = [(i, text, lang, f"s{i % 5}", len(text), "mine", 0.5, 7) for i, text, lang, *_ in made]
    clean = next(row for row, (*_, toxic) in zip(rows, made) if not toxic)
    rows += [(5000 + i, clean[1], "en", "s9", len(clean[1]), None, None, None) for i in range(8)]
    rows += [(6000, clean[1][:40] + " " + SECRET, "en", "s1", 99, None, None, None), (6001, None, None, None, None, None, None, None), (6002, "", "en", "s1", 0, None, None, None)]
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, toxic) for i, *_, toxic in made], "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_each_stage_does_its_work(spark, folder):
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    mild = corpus_pipeline.without_toxic(spark, documents, folder).cache()
    assert mild.schema == documents.schema
    assert mild.join(labels, "doc_id").filter("toxic = 1").count() <= 3
    assert documents.join(labels.filter("toxic = 0"), "doc_id").count() - mild.join(labels.filter("toxic = 0"), "doc_id").count() <= 3
    assert mild.filter("doc_id >= 5000").count() == 11

    single = corpus_pipeline.without_near_duplicates(spark, mild, folder).cache()
    assert single.schema == documents.schema
    assert {row.doc_id for row in single.filter("doc_id >= 5000").collect()} == {6000, 6001}
    assert mild.count() - single.count() == 9

    safe = corpus_pipeline.without_secrets(spark, single, folder).cache()
    assert safe.schema == documents.schema
    changed = {row.doc_id: row for row in safe.exceptAll(single).collect()}
    assert changed.keys() == {6000}
    assert changed[6000].text.endswith(" [secret]") and changed[6000].n_chars == len(changed[6000].text)

    mixed = corpus_pipeline.mixed_sources(spark, safe, folder)
    assert mixed.schema == documents.schema and mixed.join(safe, "doc_id", "left_anti").count() == 0
    tokens = corpus_pipeline.tokenised(spark, safe, folder).collect()
    assert len(tokens) == safe.count() and all(row.restored and row.n_tokens == len(row.token_ids) for row in tokens)


def test_run_gives_the_last_stage(spark, folder):
    found = corpus_pipeline.run(spark, folder)
    assert found.columns == ["doc_id", "lang", "source", "n_tokens", "token_ids", "restored"] and found.count() > 0


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stages_accept_an_empty_table(spark, folder, stage):
    nothing = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    assert stage(spark, nothing, folder).collect() == []


def test_one_row_stays_of_each_group_whatever_the_ids(spark, folder):
    one, other = "a b c d e f g", "h i j k l m n"
    rows = [(7, one), (7, one), (7, other), (None, other), (None, "r s t"), (None, "r s t"), (3, one)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = corpus_pipeline.without_near_duplicates(spark, docs, folder).collect()
    assert sorted(map(tuple, found), key=str) == sorted([(3, one), (7, other), (None, "r s t")], key=str)
