"""Hard negatives and whitening against brute force. All vectors are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from chartcast.llm import hard_negatives, whitening
from chartcast.llm.vectors import is_finite, matrix

SCHEMA = "vec_id long, embedding array<float>, label int, vec string"
ODD = [
    (None, [0.5] * 70, 1, "no id"), (901, None, 1, ""), (902, [0.1, None], 1, ""), (903, [float("nan")] * 70, 1, ""),
    (904, [float("inf")] * 70, 1, ""), (905, [0.2, 0.1], 2, "short"), (906, [], 2, "empty"), (907, [0.3] * 70, None, "no label"),
]


@pytest.fixture(scope="module")
def vectors():
    random = np.random.default_rng(4)
    centres = random.normal(size=(12, 70))
    made = centres[random.integers(12, size=900)] + 0.7 * random.normal(size=(900, 70))
    made[:40] = made[0]  # many equal vectors, so that ids decide
    return [(k, v.tolist(), int(random.integers(4)), "x") for k, v in enumerate(made.astype(np.float32) / 10)]


def expected_negatives(rows, every=100, n=5, scale=256):
    rows = sorted({r[0]: r for r in rows if r[0] is not None and r[2] is not None and r[1] is not None and all(x is not None and np.isfinite(x) for x in r[1])}.values())
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    x = np.zeros((len(rows), 70), dtype=np.int64)
    for row, r in zip(x, rows):
        row[: len(r[1])] = np.floor(scale * np.array(r[1], dtype=np.float32).astype(float))
    for a in np.flatnonzero(ids % every == 0):
        scores = x @ x[a]
        order = [k for k in np.lexsort((ids, -scores)) if k != a]
        for p in [k for k in order if labels[k] == labels[a]][:n]:
            fits = [k for k in order if labels[k] != labels[a] and 80 * scores[p] <= 100 * scores[k] <= 100 * scores[p]]
            yield from ((ids[a], ids[p], rank, ids[k], scores[p], scores[k]) for rank, k in enumerate(fits[:n], 1))


def test_hard_negatives_equal_brute_force(spark, vectors, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 300)  # several blocks
    rows = vectors + ODD + vectors[:3]
    found = hard_negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA))
    assert sorted(map(tuple, found.collect())) == sorted(expected_negatives(rows))


def test_intervals_hold_for_every_pair_and_rule_most_out(vectors):
    x = np.floor(256 * np.array([v[1] for v in vectors])).astype(np.int64)
    words, aligned, rest = hard_negatives.encode(x)
    frame = dict(vec_id=np.arange(len(x)), label=0, entries=list(x), codes=list(words.reshape(len(x), -1).view(np.int64)), aligned=list(aligned), rest=rest)
    block = hard_negatives.Block(hard_negatives.pd.DataFrame(frame))
    left = 0
    for anchor in x[::50]:
        low, high = block.intervals(anchor)
        scores = x @ anchor
        assert (low <= scores).all() and (scores <= high).all()
        left += hard_negatives.reaching(low, high, np.ones(len(x), dtype=bool), 5).sum()
    assert left < len(x) * len(x[::50]) / 4


def test_too_long_vectors_are_refused(spark):
    with pytest.raises(Exception, match="too long for scores"):
        hard_negatives.hard_negatives(spark.createDataFrame([(0, [1e9, 1e9], 1, "")], SCHEMA))


def test_cross_products_are_exact_for_any_whole_numbers():
    random = np.random.default_rng(5)
    for spread in (1, 200, 2**40):
        values = random.integers(-spread, spread + 1, size=(150, 7))
        exact = values.astype(object)
        assert (whitening.cross_products(values) == exact.T @ exact).all()


def test_whitening_equals_a_plain_computation(spark, vectors):
    rows = vectors + ODD + vectors[:5]
    found = whitening.whiten(spark.createDataFrame(rows, SCHEMA)).toPandas()
    usable = [r for r in rows if r[1] is not None and all(v is not None and np.isfinite(v) for v in r[1])]
    x = np.full((len(usable), 70), 1_000_000)
    for row, r in zip(x, usable):
        row[: len(r[1])] += np.floor(64 * np.array(r[1], dtype=np.float32).astype(float)).astype(int)
    n, centred = len(x), x - x.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    expected = (centred @ directions / np.sqrt(values))[:, ::-1][:, :32]
    assert len(found) == 32 * n and (found["n"] == n).all() and found["identity_error"].max() < 1e-9
    assert np.allclose(found[found["component"] == 1]["explained"], values[-1] / values.sum())
    flat = lambda m: np.sort(np.abs(m).reshape(-1))
    assert np.allclose(flat(found["whitened"].to_numpy()), flat(expected), atol=1e-6)
    assert sorted(map(int, found["deviation"][found["component"] == 1])) == sorted(((n * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist())


def test_tables_without_usable_vectors_give_no_rows(spark):
    for rows in ([], ODD[1:5], [(1, [0.5, 0.5], 1, ""), (2, [0.5, 0.5], 1, "")]):
        df = spark.createDataFrame(rows, SCHEMA)
        assert whitening.whiten(df).count() == 0
        assert hard_negatives.hard_negatives(df).count() == 0


def test_finite_vectors_and_their_matrix(spark):
    kept = spark.createDataFrame(ODD, SCHEMA).filter(is_finite(F.col("embedding"))).toPandas()
    assert set(kept["vec"]) == {"no id", "short", "empty", "no label"}
    assert matrix(hard_negatives.pd.Series([[1, 2], []]), 3, 7).tolist() == [[1, 2, 7], [7, 7, 7]]
