"""The texts here are made up for the tests."""

from collections import Counter

import numpy as np
import pandas as pd

from hosplink.llm import near_copies as nc


def _bag(text):
    w = (text or "").lower().split()
    return Counter(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) if w else Counter()


def _similarity(a, b):
    both = sum((a & b).values())
    return both / max(1, sum(a.values()) + sum(b.values()) - both)


def _brute(rows):
    bags = [_bag(t) for _, t in rows]
    label = {i: i for i, _ in rows}
    changed = True
    while changed:
        changed = False
        for (i, _), a in zip(rows, bags, strict=True):
            for (j, _), b in zip(rows, bags, strict=True):
                if label[j] < label[i] and _similarity(a, b) >= 0.8:
                    label[i], changed = label[j], True
    return label


def _texts():
    rng = np.random.default_rng(3)
    words = [f"w{i}" for i in range(300)]
    rows = []
    for _ in range(12):
        base = list(rng.choice(words, int(rng.integers(3, 160))))
        for _ in range(int(rng.integers(1, 14))):
            copy = list(base)
            for _ in range(int(rng.integers(0, 4))):
                copy[int(rng.integers(len(copy)))] = str(rng.choice(words))
            rows.append((len(rows), " ".join(copy)))
    line = "the same line comes again and again "
    odd = [None, "", "  \n ", "one", "One ", "two words", line * 40, line * 44, line * 20, "x " * 30_000, "x " * 30_001]
    return rows + [(len(rows) + i, t) for i, t in enumerate(odd)]


def test_groups_equal_brute_force_with_odd_rows(spark):
    rows = _texts()
    frame = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, band string")
    got = {r.doc_id: r.group_id for r in nc.near_copy_groups(frame).collect()}
    assert got == _brute(rows)
    assert nc.near_copy_groups(frame.limit(0)).count() == 0


def test_signatures_agree_as_often_as_the_bags_overlap():
    a = np.arange(400).repeat(np.arange(400) % 7 + 1)
    b = np.arange(100, 480).repeat(np.arange(100, 480) % 5 + 1)
    n = 300
    agree = []
    for k in range(n):
        sets = [np.unique(x * 1000 + k, return_counts=True) for x in (a, b)]
        text = np.repeat([0, 1], [len(sets[0][0]), len(sets[1][0])])
        run = nc._mix(np.concatenate([s[0] for s in sets]).astype(np.uint64)) >> np.uint64(21)
        s = nc.signatures(text, run, np.concatenate([s[1] for s in sets]), 2)
        agree.append((s[0] == s[1]).mean())
    truth = _similarity(Counter(a.tolist()), Counter(b.tolist()))
    assert abs(np.mean(agree) - truth) < 0.01


def test_large_buckets_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(nc, "BLOCK", 4)
    rows = _texts()
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: r.group_id for r in nc.near_copy_groups(frame).collect()} == _brute(rows)


def test_blocks_link_each_group_once():
    sets = [np.arange(10), np.arange(11), np.arange(1, 12), np.arange(50, 60)]
    got = nc._links_in_block(pd.DataFrame({"id": [7, 8, 9, 10], "runs": sets}))
    assert {tuple(r) for r in got.to_numpy()} == {(8, 7), (9, 7)}
