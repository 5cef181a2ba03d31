"""The texts here are made up for the tests."""

import numpy as np
from pyspark.sql import functions as F

from hosplink.llm import toxicity
from hosplink.llm.tables import likely_among

CALM = "the report lists open orders and the stock that arrived this week".split()
RUDE = ["idiot", "moron", "grubnak", "grubnikel", "grubtor"]


def _rows(n, seed):
    rng = np.random.default_rng(seed)
    for i in range(n):
        words = list(rng.choice(CALM, int(rng.integers(5, 200))))
        if i % 4 == 0:
            words[int(rng.integers(len(words)))] = str(rng.choice(RUDE))
        yield i, " ".join(words), int(i % 4 == 0)


def test_unseen_rows_are_told_apart_and_long_texts_read_to_their_end(spark):
    schema = "id int, text string, label int"
    model = toxicity.fit(spark.createDataFrame(_rows(600, 1), schema))
    held = spark.createDataFrame(_rows(200, 2), schema)
    got = toxicity.with_toxicity(held, model).collect()
    right = np.mean([(r.toxicity >= 0.3) == (r.label == 1) for r in got])
    assert right > 0.95
    calm = " ".join(CALM * 400)
    odd = spark.createDataFrame(
        [(0, None, "x"), (1, "", "x"), (2, " \n", "x"), (3, calm, "x"), (4, calm + " you idiot", "x"), (4, calm + " you idiot", "x"), (5, "a" * 50_000, None)],
        "id int, text string, toxicity string",
    )
    out = [r.toxicity for r in toxicity.with_toxicity(odd, model).orderBy("id").collect()]
    assert len(out) == 7 and all(0 <= x <= 1 for x in out)
    assert out[0] == out[1] == out[2]
    assert out[4] == out[5] > 0.3 > out[3]


def test_windows_cover_every_word():
    lengths = np.array([0, 1, 64, 65, 112, 113, 500])
    doc, start, size = toxicity._windows(lengths)
    ends = np.cumsum(lengths)
    for d, n in enumerate(lengths):
        seen = {i for s, k in zip(start[doc == d], size[doc == d], strict=True) for i in range(s, s + k)}
        assert seen == set(range(ends[d] - n, ends[d]))


def test_one_label_or_no_rows_still_give_scores(spark):
    for rows in ([], [("a b", 0), (None, 0)], [("a b", None)]):
        model = toxicity.fit(spark.createDataFrame(rows, "text string, label int"))
        frame = spark.createDataFrame([("a b c",), (None,)], "text string")
        assert toxicity.with_toxicity(frame, model).where(F.col("toxicity").between(0, 1)).count() == 2
    assert toxicity.with_toxicity(frame.limit(0), model).count() == 0


def test_every_labelled_text_teaches_the_network(spark, monkeypatch):
    docs = spark.range(9_000).selectExpr("id doc_id", "concat('text ', id) text")
    labels = spark.range(9_000).selectExpr("id doc_id", "int(id % 2) toxic")
    rows = toxicity.labelled(docs, labels)
    assert rows.count() == labels.where(toxicity.fold("doc_id", 4) != 2).count()
    shown = []
    monkeypatch.setattr(toxicity, "averaged", lambda part, p, learn: shown.extend(r.text for r in part.collect()) or p)
    toxicity.fit(rows)
    assert len(shown) == len(set(shown)) > 0.8 * rows.count()  # the others calibrate


def test_only_labelled_texts_are_moved(spark):
    docs = spark.range(20_000).selectExpr("id doc_id", "concat('text ', id) text")
    known = docs.where("doc_id % 20 = 0").select("doc_id")
    kept = {r.doc_id for r in likely_among(docs, known, "doc_id").collect()}
    assert kept >= set(range(0, 20_000, 20)) and len(kept) < 5_000
    assert likely_among(docs, known.limit(0), "doc_id").count() == 0
