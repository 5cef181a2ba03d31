import os

import numpy as np
import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from hosplink.llm import pieces

FILE = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL)
TEXTS = [
    "Hello world, this is a test.", " two  spaces   and tail ", "Zażółć gęślą jaźń 😀 你好\n\tend", "a" * 3000, "x", " ", "\n",
    "Erheitau in ver und einlich aust verösch", "12345 67.8% <unk> <s>", "é" * 50,
]


@pytest.fixture(scope="module")
def model():
    return pieces.load(FILE)


def test_splits_equal_the_library_on_the_same_scores(model):
    proto = sentencepiece_model_pb2.ModelProto()
    with open(FILE, "rb") as f:
        proto.ParseFromString(f.read())
    proto.trainer_spec.model_type = sentencepiece_model_pb2.TrainerSpec.UNIGRAM
    for p, s in zip(proto.pieces, model.scores, strict=True):
        p.score = float(s)
    theirs = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
    for text in TEXTS:
        chunks = [c.replace(" ", pieces.SPACE) for c in pieces._CHUNK.findall(" " + text)]
        mine = np.frombuffer(b"".join(model.split(chunks)), np.int32).tolist()
        ids = theirs.encode(text)
        gain = model.scores[[i for i in mine if model.kinds[i] == 1]].sum() - model.scores[[i for i in ids if model.kinds[i] == 1]].sum()
        assert mine == ids or (len(mine) == len(ids) and abs(gain) < 1e-2), text


def test_round_trip_with_odd_rows(spark, model):
    rows = [(i, t, 0) for i, t in enumerate([*TEXTS, "", None, TEXTS[0], "nul \0 inside"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    coded = docs.select("text", pieces.encoder(model)("text").alias("ids"))
    for r in coded.select("text", "ids", pieces.decoder(model)("ids").alias("back")).collect():
        assert r.back == (r.text or "")
        assert bool(r.ids) == bool(r.text)
    assert coded.limit(0).count() == 0
