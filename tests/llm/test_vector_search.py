import numpy as np
import pandas as pd

from hosplink.llm import vector_search as vs

SCHEMA = "vec_id long, embedding array<float>, list string"


def _brute(rows, asks, k=20):
    good = {i: np.array(v, float) for i, v, _ in rows if v and None not in v and np.isfinite(v).all() and any(v) and len(v) > 2}
    ids = sorted(good)
    x = np.stack([good[i] for i in ids])
    for q in ids:
        if asks(q):
            s = (x * good[q]).sum(1)
            yield q, [(ids[j], s[j]) for j in np.lexsort((ids, -s)) if ids[j] != q][:k]


def _frame(spark, n, dim, seed):
    rng = np.random.default_rng(seed)
    centres = rng.standard_normal((10, dim))
    x = centres[rng.integers(0, 10, n)] * 0.4 + rng.standard_normal((n, dim)) * rng.uniform(0.8, 1.2, (n, 1))
    x[5:60] = x[4]
    rows = [(i, [float(np.float32(v)) for v in r], "x") for i, r in enumerate(x)]
    odd = [None, [], [0.0] * dim, [float("nan")] * dim, [None] * dim, [1.0, 2.0]]
    rows += [(n + 20 - n % 20 + 20 * i, v, None) for i, v in enumerate(odd)]
    return rows, spark.createDataFrame([*rows, rows[3]], SCHEMA)


def test_one_list_gives_the_exact_answer_with_ties_and_odd_rows(spark):
    rows, frame = _frame(spark, 400, 16, 1)
    got = {}
    for r in vs.nearest_vectors(frame, "vec_id % 20 = 0").orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(got[r.query_id])
    assert got == dict(_brute(rows, lambda q: q % 20 == 0))


def test_many_lists_keep_recall(spark, monkeypatch):
    monkeypatch.setattr(vs, "LIST", 60)
    monkeypatch.setattr(vs, "BLOCK", 50)
    rows, frame = _frame(spark, 4000, 32, 2)
    got = {}
    for r in vs.nearest_vectors(frame, "vec_id % 20 = 0").collect():
        got.setdefault(r.query_id, set()).add(r.vec_id)
    truth = dict(_brute(rows, lambda q: q % 20 == 0))
    assert all(len(v) == 20 for v in got.values()) and got.keys() == truth.keys()
    assert np.mean([len(got[q] & {v for v, _ in near}) / 20 for q, near in truth.items()]) > 0.95


def test_recall_holds_with_two_thousand_lists(spark, monkeypatch):
    monkeypatch.setattr(vs, "LIST", 12)
    x = np.random.default_rng(3).standard_normal((24_600, 32)).astype("f4")
    frame = spark.createDataFrame(pd.DataFrame({"vec_id": np.arange(len(x)), "embedding": x.tolist()}))
    got = {}
    for r in vs.nearest_vectors(frame, "vec_id % 100 = 0").collect():
        got.setdefault(r.query_id, set()).add(r.vec_id)
    close = x[::100] @ x.T
    close[np.arange(len(close)), np.arange(len(close)) * 100] = -np.inf
    truth = np.argsort(-close, 1)[:, :20]
    assert np.mean([len(got[100 * i] & set(near.tolist())) / 20 for i, near in enumerate(truth)]) > 0.9


def test_few_or_no_rows(spark):
    few = spark.createDataFrame([(0, [1.0, 2.0], ""), (1, [1.0, 0.0], "")], SCHEMA)
    assert [tuple(r) for r in vs.nearest_vectors(few, "vec_id = 0").collect()] == [(0, 1, 1, 1.0)]
    assert vs.nearest_vectors(few.limit(0), "true").count() == 0
