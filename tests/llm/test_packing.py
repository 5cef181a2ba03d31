import os
import zlib

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hosplink.llm import packing


def _fewest(items, capacity):
    best = len(items)

    def go(i, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(items):
            best = len(rooms)
            return
        for j in {r: j for j, r in enumerate(rooms) if r >= items[i]}.values():
            go(i + 1, [*rooms[:j], rooms[j] - items[i], *rooms[j + 1 :]])
        go(i + 1, [*rooms, capacity - items[i]])

    items = sorted(items, reverse=True)
    go(0, [])
    return best


def _check(counts, capacity):
    got = packing.pack_lengths(counts, capacity)
    used = {}
    for filling, n in got:
        assert n > 0 and sum(filling) <= capacity
        for x in filling:
            used[x] = used.get(x, 0) + n
    assert used == {k: n for k, n in counts.items() if n}
    return sum(n for _, n in got)


def test_small_cases_are_optimal():
    rng = np.random.default_rng(4)
    for _ in range(150):
        items = [int(x) for x in rng.integers(1, 31, int(rng.integers(1, 11)))]
        counts = {x: items.count(x) for x in items}
        assert _check(counts, 30) == _fewest(items, 30)
        assert sum(n for _, n in packing.best_fit(counts, 30)) >= _fewest(items, 30)


def test_large_histograms_reach_the_bound():
    rng = np.random.default_rng(5)
    for scale in (1, 1000):
        lengths = np.minimum(rng.lognormal(6, 1, 20_000).astype(int) + 1, 4096)
        counts = {int(k): int(n) * scale for k, n in zip(*np.unique(lengths, return_counts=True), strict=True)}
        total = sum(k * n for k, n in counts.items())
        bound = -(-total // 4096)
        assert _check(counts, 4096) <= (bound if scale == 1 else 1.0001 * bound)
    assert packing.pack_lengths({}, 10) == []


def test_pieces_hold_the_tokenizers_ids_without_gaps(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)
    coder = Tokenizer.from_file(file)
    odd = [None, "", "  \t\n x", "It's  Ünḯ <|endoftext|> a\tb 12,5%", "word " * 9000, "ab" * 3000, "Same text", "Same text"]
    rows = [(i, t, 0) for i, t in enumerate(odd)] + [(7, "Same text", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int")
    got = packing.pack_documents(docs, file, keep_ids=True).toPandas()
    for i, t in enumerate(odd):
        ids = np.array([*coder.encode(t or "", add_special_tokens=False).ids, 1])
        mine = got[got.doc_id == i].sort_values(["piece", "sequence_id"])
        if i == 7:
            assert len(mine) == 2
            mine = mine[:1]
        assert np.array_equal(np.concatenate(list(mine.ids)), ids)
        assert list(mine.start) == list(range(0, len(ids), 4096))
        assert list(mine.ids_crc32) == [zlib.crc32(ids[s : s + 4096].astype("<u4").tobytes()) for s in mine.start]
    for _, s in got.sort_values("offset").groupby("sequence_id"):
        assert list(s.offset) == [0, *np.cumsum(s["length"])[:-1]] and s["length"].sum() <= 4096
    assert packing.pack_documents(docs.where(F.lit(False)), file).count() == 0


def test_words_have_the_tokens_of_the_whole_tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER), encoding="utf-8") as f:
        known = packing.WordTokens(f.read())
    # Words made up for the test.
    words = ["River's", "'LL...", "a1b22$$$", "it's'", "\x01a", "a\tb", "\u00c9t\u00e9***", "\u0130,", "a<|endoftext|>b", "", "''s"]
    assert known.in_runs
    known.learn(set(words))
    assert [np.frombuffer(known[w], "<u4").tolist() for w in words] == [known.coder.encode(w, add_special_tokens=False).ids for w in words]
    known.coder = None  # words made of runs do without the whole tokenizer
    assert known["river"] and known["$$$"]


def test_latin_words_are_put_together_from_their_runs():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER), encoding="utf-8") as f:
        known = packing.WordTokens(f.read())
    # Words made up for the test.
    words = ["Ñandú's", "ÉTÉ***", "größe12", "naïve,été", "Škoda", "ſ's", "ı"]
    expected = [known.coder.encode(w, add_special_tokens=False).ids for w in words]
    others = ["İx,", "Σας", "µm²"]
    assert [np.frombuffer(known[w], "<u4").tolist() for w in others] == [known.coder.encode(w, add_special_tokens=False).ids for w in others]
    known.coder = None  # the whole tokenizer is not needed
    assert [np.frombuffer(known[w], "<u4").tolist() for w in words] == expected
