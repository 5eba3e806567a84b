import pytest

from llm.made_corpus import made_documents
from tagtrends.llm import quality, toxicity
from tagtrends.llm.labelled import in_fold, labelled_sample

ODD = [(90_000, None, None), (90_001, "", "en"), (90_002, "word " * 200_000, "en"), (90_003, "!", "yy")]


@pytest.fixture(scope="module")
def tables(spark):
    rows = made_documents(1200)
    documents = spark.createDataFrame([(*row[:3], "clash") for row in rows] + [(*row, None) for row in ODD], "doc_id long, text string, lang string, score string")
    labels = [(row[0], *row[3:]) for row in rows] + [(90_000, None, None), (90_001, 1, 0), (70_000, 0, 1)]
    return documents, spark.createDataFrame(labels, "doc_id long, quality int, toxic int").cache()


def held_out_errors(scored, labels, label):
    held = scored.join(labels, "doc_id").filter(in_fold("doc_id", 5, 0) & toxicity.F.col(label).isNotNull()).collect()
    assert len(held) > 150
    return sum((row.found >= 0.5) != bool(row[label]) for row in held) / len(held)


def test_toxicity_of_unseen_documents(spark, tables):
    documents, labels = tables
    model = toxicity.train(documents, labels.filter(~in_fold("doc_id", 5, 0)))
    scored = documents.withColumn("found", toxicity.toxicity_score(spark, model, "text"))
    assert held_out_errors(scored, labels, "toxic") < 0.02
    assert set(model.thresholds) == {None, "en", "xx"} and all(0 < t < 1 for t in model.thresholds.values())
    odd = {row.doc_id: row for row in scored.withColumn("limit", toxicity.language_threshold(model, "lang")).filter("doc_id >= 90000").collect()}
    assert all(0 <= row.found < row.limit for row in odd.values())
    assert odd[90_000].found == odd[90_001].found == odd[90_003].found and odd[90_003].limit == model.thresholds[None]


def test_quality_of_unseen_documents(spark, tables):
    documents, labels = tables
    vectors = quality.word_vectors(documents)
    network = quality.train(documents, labels.filter(~in_fold("doc_id", 5, 0)), vectors)
    scored = documents.withColumn("found", quality.quality_score(spark, network, vectors, "text"))
    assert held_out_errors(scored, labels, "quality") < 0.03
    odd = {row.doc_id: row.found for row in scored.filter("doc_id >= 90000").collect()}
    assert all(0 <= score <= 1 for score in odd.values()) and odd[90_000] == odd[90_001]


def test_without_labels_or_documents(spark, tables):
    documents, labels = tables
    none = labels.filter("doc_id < 0")
    model = toxicity.train(documents, none)
    assert documents.limit(5).select(toxicity.toxicity_score(spark, model, "text").alias("s")).distinct().count() == 1
    vectors = quality.word_vectors(documents.limit(0))
    network = quality.train(documents.limit(0), labels, vectors)
    assert documents.limit(0).select(quality.quality_score(spark, network, vectors, "text")).collect() == []


def test_the_sample_is_bounded_and_weighted(tables):
    documents, labels = tables
    sample, weights = labelled_sample(documents, labels, "doc_id", "toxic", 50)
    counts = {row["_label"]: row["count"] for row in sample.groupBy("_label").count().collect()}
    assert counts == {0: 50, 1: 50}
    assert weights[1] == labels.filter("toxic = 1").count() / 50


def test_temperature_corrects_overconfident_scores():
    import numpy as np

    noise = np.random.default_rng(1)
    logits = noise.normal(0, 1.5, 20_000)
    good = (noise.random(20_000) < 1 / (1 + np.exp(-logits))).astype(float)
    assert quality.best_temperature(logits * 3, good, np.ones(20_000)) == pytest.approx(3, rel=0.15)


def test_toxicity_learns_from_every_labelled_document(spark, monkeypatch):
    # Made-up texts, more of each class than one task trains on.
    texts = ("vile words of a report", "plain words of a report")
    documents = spark.createDataFrame([(i, texts[i % 2], "en") for i in range(9000)], "doc_id long, text string, lang string")
    labels = documents.selectExpr("doc_id", "int(doc_id % 2 = 0) AS toxic")
    seen, whole = [], toxicity.first_model
    monkeypatch.setattr(toxicity, "first_model", lambda *known: seen.append(known) or whole(*known))
    toxicity.train(documents, labels)
    [(counts, clean, toxic)] = seen
    fitted = labels.filter("pmod(xxhash64(doc_id), 4) <> 0")
    assert (clean, toxic) == (fitted.filter("toxic = 0").count(), fitted.filter("toxic = 1").count())
    assert (counts[0, 0].max(), counts[0, 1].max()) == (clean, toxic)


def test_toxicity_joins_texts_and_labels_only_once(spark, tables, monkeypatch):
    documents, labels = tables
    read, summed = [], toxicity.summed_over_tasks

    def noted(df, *rest):
        read.append(df._jdf.queryExecution().optimizedPlan().toString())
        return summed(df, *rest)

    monkeypatch.setattr(toxicity, "summed_over_tasks", noted)
    toxicity.train(documents, labels)
    assert len(read) == 1 + toxicity.ROUNDS and not any("Join" in plan for plan in read)
