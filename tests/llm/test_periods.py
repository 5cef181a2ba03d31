"""Runs against a comparison at every distance; the texts are made up."""

import hashlib
import random

from hosplink.llm import periods


def by_hand(words):
    runs = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j - i + q >= max(12, 2 * q):
                runs.setdefault((i, j - i + q), q)
            i = j + 1
    return sorted(((s, n, q) for (s, n), q in runs.items()), key=lambda r: (r[0], r[2]))


def looping_words(rng):
    words = []
    while len(words) < rng.randrange(50, 800):
        kind = rng.randrange(4)
        if kind == 0:
            words += rng.choices("abcdefgh", k=rng.randrange(1, 60))
        elif kind == 1:
            # A short loop that may break and start again.
            part = rng.choices("ab", k=rng.randrange(1, 5))
            words += part * rng.randrange(1, 60) + part[: rng.randrange(len(part) + 1)]
        elif kind == 2 and words:
            period = rng.randrange(1, min(len(words), 300) + 1)
            for _ in range(rng.randrange(1, 3 * period)):
                words.append(words[-period])
        else:
            a, b = "a", "ab"
            for _ in range(rng.randrange(3, 11)):
                a, b = b, b + a
            words += b
    return words


def test_every_run_is_found():
    for seed in range(60):
        rng = random.Random(seed)
        lines = [looping_words(rng) for _ in range(4)] + [[], ["a"] * 11, ["a"] * 12]
        assert periods.find_runs(lines) == [by_hand(words) for words in lines], seed


def test_long_loop_that_breaks_once():
    words = list("ab" * 600 + "a" + "ab" * 500)
    assert periods.find_runs([words]) == [by_hand(words)]


def test_report(spark):
    rng = random.Random(5)
    texts = [None, "", "one two", "  x\ty\n" * 9, *[" ".join(looping_words(rng)) for _ in range(20)]]
    docs = spark.createDataFrame([(i, t, "r") for i, t in enumerate([*texts, texts[-1]])], "doc_id long, text string, runs string")
    for r in periods.run_report(docs.repartition(3)).collect():
        words = periods.WORDS.findall(texts[min(r.doc_id, len(texts) - 1)] or "")
        runs = by_hand(words)
        lines = "".join(f"{s},{n},{q}\n" for s, n, q in runs)
        again = {i for s, n, q in runs for i in range(s + q, s + n)}
        rest = " ".join(w for i, w in enumerate(words) if i not in again)
        s, n, q = min(runs, key=lambda r: (-r[1], r[0], r[2])) if runs else (None,) * 3
        figures = (r.n_runs, r.start, r.length, r.period, r.exponent_milli)
        assert figures == (len(runs), s, n, q, n and 1000 * n // q)
        assert r.runs_sha256 == hashlib.sha256(lines.encode()).hexdigest()
        assert r.collapsed_sha256 == hashlib.sha256(rest.encode()).hexdigest()
    assert periods.with_runs(docs).columns == ["doc_id", "text", "runs", "collapsed"]
    assert periods.run_report(docs.limit(0)).count() == 0
