import os

from tokenizers import Tokenizer

import corpus_pipeline
from hosplink.llm import packing


def test_packed_sequences_hold_the_token_ids_of_the_texts(spark):
    coder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER))
    docs = {1: "The river runs past the old stone bridge.", 2: "Light on the water", 3: ""}
    got = corpus_pipeline.pack(spark, spark.createDataFrame(list(docs.items()), "doc_id long, text string"), "").collect()
    assert {r.doc_id: r.ids for r in got} == {k: [*coder.encode(t, add_special_tokens=False).ids, 1] for k, t in docs.items()}


def test_rejected_documents_go_whatever_their_ids_and_columns(spark, monkeypatch):
    # Made-up rows with a stand-in for the trained model: texts that say "bad" are rejected.
    monkeypatch.setattr(corpus_pipeline, "read", lambda *a: None)
    monkeypatch.setattr(corpus_pipeline.toxicity, "labelled", lambda *a: None)
    monkeypatch.setattr(corpus_pipeline.toxicity, "fit", lambda *a, **k: None)
    monkeypatch.setattr(
        corpus_pipeline.toxicity, "with_toxicity", lambda docs, model: docs.selectExpr("*", "double(coalesce(text like '%bad%', false)) toxicity")
    )
    rows = [(1, "good", 0.9), (2, "bad", 0.1), (None, "so bad", 0.2), (None, "fine", 0.3), (3, "bad", 0.4), (3, "good", 0.5), (4, None, 0.6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _toxicity double")
    kept = corpus_pipeline.drop_toxic(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r._toxicity for r in kept.collect()) == [0.3, 0.5, 0.6, 0.9]
