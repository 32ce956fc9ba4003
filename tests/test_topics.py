"""Topic models on documents made up for the tests, and saved bundles."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from chartcast.operators import model as model_ops
from chartcast.operators import topics
from chartcast.plans import training
from chartcast.session import work_path


def planted(spark, n=400, k=5, words=12):
    """Documents that draw four words in five from one of ``k`` groups of terms."""
    rng = np.random.default_rng(2)
    rows = []
    for doc in range(n):
        own = doc % k * words + rng.integers(words, size=40)
        drawn = np.where(rng.random(40) < 0.8, own, rng.integers(k * words, size=40))
        terms, counts = np.unique(drawn, return_counts=True)
        rows.append((str(doc), terms.tolist(), counts.astype(float).tolist()))
    return spark.createDataFrame(rows, "doc_id string, terms array<int>, weights array<double>")


def test_planted_topics_are_recovered_in_two_full_passes(spark):
    docs = planted(spark)
    model = topics.fit_topics(docs, 60, k=5)
    assert model.documents_read == 2 * 400
    leading = [sorted(set((np.argsort(-row)[:12] // 12).tolist())) for row in model.term_weights]
    assert sorted(leading) == [[0], [1], [2], [3], [4]]
    found = topics.infer_topics(model, docs).groupBy("doc_id").agg(F.max_by("topic", "weight").alias("t"), F.sum("weight").alias("sum")).collect()
    assert len({(int(r.doc_id) % 5, r.t) for r in found}) == 5 and all(0.9 < r["sum"] <= 1 + 1e-9 for r in found)


def test_documents_without_terms_and_described_topics(spark):
    model = topics.TopicModel(np.array([[3.0, 1.0, 4.0], [1.0, 1.0, 2.0]]))
    empty = spark.createDataFrame([("a", [], [])], "doc_id string, terms array<int>, weights array<double>")
    assert sorted(map(tuple, topics.infer_topics(model, empty).collect())) == [("a", 0, 0.5), ("a", 1, 0.5)]
    words = spark.createDataFrame([(0, "x"), (1, "y"), (2, "z")], "term_id int, term string")
    rows = sorted(map(tuple, topics.describe_topics(model, words, 2).collect()))
    assert rows == [(0, 1, 2, "z", 0.5), (0, 2, 0, "x", 0.375), (1, 1, 2, "z", 0.5), (1, 2, 0, "x", 0.25)]
    assert topics.fit_topics(empty.limit(0), 3).documents_read == 0


def test_digamma():
    assert np.allclose(topics.digamma(np.array([1.0, 0.5, 10.0])), [-0.5772156649, -0.5772156649 - 2 * math.log(2), 2.2517525890])


def test_term_lists_keep_all_documents(spark):
    docs = spark.createDataFrame([("a",), ("b",)], "doc_id string")
    weighted = spark.createDataFrame([("a", 2, 1), ("a", 1, 3)], "doc_id string, term_id int, tf long")
    assert sorted(map(tuple, topics.term_lists(docs, weighted, "tf").collect())) == [("a", [1, 2], [3.0, 1.0]), ("b", [], [])]


def bundle(spark, path, shift):
    rng = np.random.default_rng(shift)
    values = rng.random((60, len(model_ops.FEATURE_COLUMNS)))
    rows = [(str(k), v.tolist(), int(v[0] * 7)) for k, v in enumerate(values)]
    train = spark.createDataFrame(rows, "song_id string, features array<double>, label int")
    facts = spark.createDataFrame([(*map(float, v), 1) for v in values], [*model_ops.FEATURE_COLUMNS, "label"])
    terms = spark.createDataFrame([("x", shift)], "term string, n int")
    saved = training.Bundle(
        terms, terms, topics.TopicModel(np.full((10, 3), float(shift))), model_ops.fit_imputer(facts), model_ops.train_tier_model(train), path
    )
    return saved, train


def test_a_stopped_save_leaves_the_old_bundle_in_use(spark, monkeypatch):
    path = work_path(spark, "bundle-test")
    first, rows = bundle(spark, path, 1)
    first.save()
    second, _ = bundle(spark, path, 2)
    with monkeypatch.context() as stopped:
        stopped.setattr(type(second.forest), "save", lambda *_: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            second.save()
    loaded = training.Bundle.load(spark, path)
    assert loaded.frequent.first().n == 1 and (loaded.topics.term_weights == 1).all()
    expected = model_ops.predict_tiers(first.forest, rows).collect()
    assert sorted(model_ops.predict_tiers(loaded.forest, rows).collect()) == sorted(expected)
    second.save()
    assert training.Bundle.load(spark, path).frequent.first().n == 2


def test_every_batch_is_read_by_several_tasks(spark, monkeypatch):
    tasks, explained = [], topics.explained

    def noted(docs, *args):
        tasks.append(docs.rdd.getNumPartitions())
        return explained(docs, *args)

    monkeypatch.setattr(topics, "explained", noted)
    docs = spark.range(400).selectExpr("string(id) AS doc_id", "array(int(id % 5)) AS terms", "array(1D) AS weights")
    assert topics.fit_topics(docs, 5, k=2, passes=1).documents_read == 400 and min(tasks) > 1
