"""All credentials here are made up for the tests."""

import hashlib
import re

import numpy as np
from pyspark.sql import functions as F

from hosplink.llm import secrets

HEX, KEY = "0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"


def _by_hand(text):
    found = []
    patterns = [
        ("assign", r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", 6),
        ("access", r"(AKIA[A-Z0-9]+)", 20),
        ("hex", r"([0-9a-f]+)", 24),
    ]
    for k, (kind, pattern, least) in enumerate(patterns):
        found += [(m.start(), k, f"{kind}:{m.start()}:{m.end()}") for m in re.finditer(pattern, text) if len(m[1]) >= least]
    return ",".join(s for _, _, s in sorted(found))


def _docs(seed, n=300):
    rng = np.random.default_rng(seed)
    word = lambda alphabet, k: "".join(rng.choice(list(alphabet), k))
    for i in range(n):
        parts = [word("etaoinshr", int(rng.integers(2, 22))) for _ in range(30)]
        if i % 3 == 0:
            parts[7] = [f'token = "{word(HEX, 40)}"', f"password={word(HEX, 18)}", f"AKIA{word(KEY, 16)}"][i // 3 % 3]
        parts[20] = word("0123456789", 16)
        yield i, " ".join(parts)


def test_findings_and_redaction(spark):
    odd = ["secret=token: abcdefgh", "paſſword=abcdefgh", "é AKIA" + "B" * 15, "ü AKIA" + "B" * 16, "a" * 50_000,
           "API_KEY: 'abc.def-1' x apikey=short", None, "", 'Passwd" : "' + "f" * 30 + '"']
    rows = [*_docs(1), *[(1000 + i, t) for i, t in enumerate(odd)], (1003, odd[3])]
    docs = spark.createDataFrame([(i, t, "x", len(t or "")) for i, t in rows], "doc_id long, text string, secrets string, n_chars long")
    model = secrets.fit(docs)
    assert model.params
    got = secrets.with_secrets(docs, model).collect()
    assert len(got) == len(rows)
    for r in got:
        base = ",".join(f"{s.kind}:{s.start}:{s.end}" for s in r.secrets if s.kind != "model")
        assert base == _by_hand(r.text or ""), r.text
    apart = lambda s, r: all(s.end <= b.start or b.end <= s.start for b in r.secrets if b.kind != "model")
    added = [r.text[s.start : s.end] for r in got for s in r.secrets if s.kind == "model" and r.doc_id < 1000 and apart(s, r)]
    assert len(added) <= 5
    clean = {r.doc_id: r for r in secrets.redact(docs, model).collect()}
    assert clean[1006].text is None and clean[1007].text == ""
    assert "AKIA" not in clean[1003].text and clean[1003].n_chars == len(clean[1003].text) == len("ü [secret]")
    assert secrets.with_secrets(docs.limit(0), model).count() == 0


def test_network_finds_keys_that_no_pattern_names(spark):
    docs = spark.createDataFrame(list(_docs(2)), "doc_id long, text string")
    model = secrets.fit(docs)
    rng = np.random.default_rng(9)
    keys = ["".join(rng.choice(list(HEX), 20)) for _ in range(40)]
    held = spark.createDataFrame([(i, f"note {k} end") for i, k in enumerate(keys)], "doc_id long, text string")
    found = sum(bool(r.secrets) for r in secrets.with_secrets(held, model).collect())
    assert found >= 25


def test_keys_that_are_partly_hexadecimal_are_redacted_whole(spark):
    # The keys are made up for the test; a pattern finds only their first half.
    docs = spark.createDataFrame(list(_docs(2)), "doc_id long, text string")
    rng = np.random.default_rng(6)
    keys = ["".join(rng.choice(list(HEX), 24)) + "".join(rng.choice(list(KEY), 20)) for _ in range(40)]
    held = spark.createDataFrame([(k, f"note {k} end") for k in keys], "_found string, text string")
    clean = secrets.redact(held, secrets.fit(docs))
    assert clean.columns == ["_found", "text"]
    assert clean.where("text = 'note [secret] end'").count() >= 36


def test_candidates_that_touch_findings():
    rng = np.random.default_rng(8)
    for _ in range(200):
        text = "".join(rng.choice(["a" * 9, "0" * 24, " ", "token=", "x-Y_z", "AKIA" + "B" * 16], 12))
        base = secrets.base_findings(text)
        for start, end, touches in secrets.candidates(text, base):
            assert touches == any(s < end and start < e for s, _, e in base)


def test_nothing_to_learn_from_leaves_the_patterns(spark):
    docs = spark.createDataFrame([(1, "password=abcdef"), (None, None)], "doc_id long, text string")
    model = secrets.fit(docs)
    assert model.params is None
    assert [len(r.secrets) for r in secrets.with_secrets(docs, model).orderBy("doc_id").collect()] == [0, 1]


def test_findings_in_few_of_many_documents_are_learnt_from(spark):
    # The keys are made up for the test.
    ids = spark.range(12_300).orderBy(F.xxhash64("id"), "id").toPandas()["id"].tolist()
    plain, key = "a_plain_name_of_words_", "password="
    rows = [(k, f"{key if i >= 12_000 else plain}{hashlib.md5(str(k).encode()).hexdigest()[:20].upper()}") for i, k in enumerate(ids)]
    assert secrets.fit(spark.createDataFrame(rows, "doc_id long, text string")).params


def test_every_candidate_teaches_the_network(spark, monkeypatch):
    # The keys are made up for the test.
    rows = [(i, f"{'password=' if i % 2 else 'a_plain_name_'}{hashlib.md5(str(i).encode()).hexdigest()[:20].upper()}") for i in range(10_000)]
    read = []
    averaged = secrets.averaged
    monkeypatch.setattr(secrets, "averaged", lambda rows, *a: read.append(rows.count()) or averaged(rows, *a))
    model = secrets.fit(spark.createDataFrame(rows, "doc_id long, text string"))
    assert len(read) == secrets.ROUNDS and min(read) > 7_300  # three quarters of all
    assert 0 < model.threshold < 1


def test_redaction_searches_and_cuts_in_one_python_function(spark, capsys):
    docs = spark.createDataFrame([(1, "password=abcdef")], "doc_id long, text string")  # made up for the test
    secrets.redact(docs, secrets.SecretModel()).explain("formatted")
    assert capsys.readouterr().out.split("\n\n")[0].count("ArrowEvalPython") == 1
