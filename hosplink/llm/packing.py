"""Pack documents into as few token sequences of fixed capacity as possible.

Only the lengths matter to the packing, and there are at most as many as tokens fit in a
sequence. So the driver packs a histogram of lengths, whatever the number of documents: it
returns fillings with a repeat count. Pieces then take their places by their rank among pieces of
the same length.

The search is bin completion: around the largest length left, it lists the fillings of the rest
that no other filling dominates, fullest first, and repeats the chosen one for half of what the
histogram allows. Branches whose waste exceeds what a target number of sequences leaves are cut; the
target starts at the lower bound and grows to the best-fit packing, which is the solution kept
where the search ends without a better one.
"""

from __future__ import annotations

import json
import os
import re
import string
import struct
import zlib
from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import written
from .tables import portions, read, texts

CAPACITY = 4096
END_TOKEN = 1
TOKENIZER = "word_bpe_49k.json"
SEARCH_STEPS = 50_000
BRANCHES = 4
RANKED_TOGETHER = 100_000
CACHED_WORDS = 300_000
#: What a tokenizer's definition says if it merges within runs, and those runs in lower-case Latin words.
_IN_RUNS = ('"Lowercase"', '"ByteLevel"', json.dumps(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"))
_RUN = re.compile(r"'(?:s|t|re|ve|m|ll|d)|[a-zß-öø-ſ]+|[0-9]|[^a-zß-öø-ſ0-9\s]+")
#: Words of printable ASCII characters and Latin letters that have one lower-case letter each.
_LATIN = re.compile("[ -~À-ÖØ-öø-įı-ſ]*")
#: The merging model reads bytes as characters: printable ones as they are, the others from 256 on.
_SHOWN = {*range(33, 127), *range(161, 173), *range(174, 256)}
_AS_CHARACTERS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _SHOWN)}
_SIGNS = string.punctuation.replace("'", "")

#: A filling (lengths, largest first) and how many sequences use it.
Packing = list[tuple[tuple[int, ...], int]]


def best_fit(counts: dict[int, int], capacity: int) -> Packing:
    """Best-fit decreasing over a histogram: sequences that look alike are filled together."""
    open_bins: dict[int, list[list]] = {}
    rooms: list[int] = []
    done: Packing = []

    def put(room: int, filling: tuple[int, ...], n: int) -> None:
        if room == 0:
            done.append((filling, n))
            return
        if room not in open_bins:
            insort(rooms, room)
        open_bins.setdefault(room, []).append([filling, n])

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            i = bisect_right(rooms, length - 1)
            if i < len(rooms):
                room = rooms[i]
                filling, n = open_bins[room].pop()
                if not open_bins[room]:
                    del open_bins[room], rooms[i]
            else:
                room, filling, n = capacity, (), left
            each = min(room // length, left)
            full = min(n, left // each)
            put(room - each * length, filling + (length,) * each, full)
            left -= full * each
            if filling and full < n:
                put(room, filling, n - full)
    return done + [(filling, n) for bins in open_bins.values() for filling, n in bins]


def _fillings(lengths: list[int], counts: dict[int, int], room: int) -> list[tuple[int, ...]]:
    """Undominated fillings of ``room``, least waste first. A single length that fits exactly
    dominates all others; of pairs that fit exactly, those with the largest members come first."""
    if room == 0 or not lengths or lengths[0] > room:
        return [()]
    if counts.get(room, 0):
        return [(room,)]
    top = bisect_right(lengths, room)
    exact = []
    for i in range(top - 1, -1, -1):
        a, b = lengths[i], room - lengths[i]
        if b > a:
            break
        if counts.get(b, 0) >= 1 + (a == b):
            exact.append((a, b))
            if len(exact) == BRANCHES:
                break
    if exact:
        return exact
    found: list[tuple[int, tuple[int, ...]]] = []
    looked = 0

    def fill(rest: int, top: int, chosen: tuple[int, ...]) -> None:
        nonlocal looked
        looked += 1
        i = min(top, bisect_right(lengths, rest) - 1)
        maximal = True
        while i >= 0 and looked < 400 and not (found and found[-1][0] == 0 and len(found) >= BRANCHES):
            x = lengths[i]
            if chosen.count(x) < counts[x]:
                maximal = False
                fill(rest - x, i, (*chosen, x))
            i -= 1
        if maximal:
            found.append((rest, chosen))

    fill(room, top - 1, ())
    return [f for _, f in sorted(found, key=lambda x: (x[0], len(x[1])))[:BRANCHES * 4]] or [()]


def complete_bins(counts: dict[int, int], capacity: int, allowed: int, steps: int) -> Packing | None:
    """A packing whose sequences waste at most ``allowed`` in all, or None if the search ends."""
    counts = {k: n for k, n in counts.items() if n}
    lengths, waste, chosen, stack = sorted(counts), 0, [], []

    def change(filling: tuple[int, ...], n: int) -> None:
        for x in set(filling):
            before = counts.get(x, 0)
            counts[x] = before + n * filling.count(x)
            if not counts[x]:
                del counts[x], lengths[bisect_right(lengths, x) - 1]
            elif not before:
                insort(lengths, x)

    while lengths:
        largest = lengths[-1]
        change((largest,), -1)
        stack.append((largest, iter(_fillings(lengths, counts, capacity - largest))))
        change((largest,), 1)
        while stack:
            largest, options = stack[-1]
            steps -= 1
            filling = next(options, None)
            if filling is not None:
                whole = (largest, *filling)
                lost = capacity - sum(whole)
                n = min(counts[x] // whole.count(x) for x in set(whole))
                n = -(-n // 2)  # a varied rest is easier to fill than a uniform one
                n = n if not lost else min(n, (allowed - waste) // lost)
                if n > 0:
                    change(whole, -n)
                    waste += n * lost
                    chosen.append((whole, n))
                    break
            else:
                stack.pop()
                if chosen and stack:
                    whole, n = chosen.pop()
                    change(whole, n)
                    waste -= n * (capacity - sum(whole))
            if steps < 0:
                return None
        else:
            return None
    return chosen


def pack_lengths(counts: dict[int, int], capacity: int = CAPACITY) -> Packing:
    """Fillings for all pieces in the histogram ``counts`` (length: number of pieces)."""
    total = sum(k * n for k, n in counts.items())
    best = best_fit(counts, capacity)
    most = sum(n for _, n in best)
    halves = sum(n for k, n in counts.items() if 2 * k > capacity)
    target, more = max(-(-total // capacity), halves), 1
    while target < most:
        found = complete_bins(counts, capacity, target * capacity - total, SEARCH_STEPS)
        if found is not None:
            return found
        target, more = target + more, 2 * more
    return best


class _RunTokens(dict):
    """Token ids of lower-case runs, as bytes, merged once each."""

    def __init__(self, model):
        super().__init__()
        self.merged = model.tokenize

    def __missing__(self, run: str) -> bytes:
        shown = run if run.isascii() else run.encode().decode("latin-1").translate(_AS_CHARACTERS)
        ids = [t.id for t in self.merged(shown)]
        self[run] = found = struct.pack(f"<{len(ids)}I", *ids)
        return found


class WordTokens(dict):
    """Token ids of words, as bytes, encoded once each when they are first looked up.

    The tokenizer ignores case and merges within runs of letters, single digits and runs of signs. So a
    word of printable ASCII characters and Latin letters is put together from its runs, which go to the
    merging model at once; other words, and those with a token of their own in them, go through the whole
    tokenizer, without the signs behind them. If the definition splits texts in another way, every word
    goes through the whole tokenizer, which ``learn`` does for many at once.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        super().__init__()
        self.coder = Tokenizer.from_str(definition)
        self.runs = _RunTokens(self.coder.model)
        steps = json.loads(definition)
        added = [re.escape(t["content"]) for t in steps["added_tokens"]]
        self.added = re.compile("|".join(added) or "(?!)").search
        self.in_runs = all(x in json.dumps([steps["normalizer"], steps["pre_tokenizer"]]) for x in _IN_RUNS)

    def __missing__(self, word: str) -> bytes:
        if self.in_runs and not self.added(word):
            if (word.isascii() and word.isprintable()) or _LATIN.fullmatch(word):
                self[word] = found = b"".join(map(self.runs.__getitem__, _RUN.findall(word.lower())))
                return found
            letters = word.rstrip(_SIGNS)
            if letters != word and letters.lower().isalpha():
                self[word] = found = self[letters] + self[word[len(letters) :]]
                return found
        self[word] = found = np.array(self.coder.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        return found

    def learn(self, words: set[str]) -> None:
        new = [] if self.in_runs else list(words.difference(self))
        for w, e in zip(new, self.coder.encode_batch_fast(new, add_special_tokens=False), strict=True):
            self[w] = np.array(e.ids, "<u4").tobytes()

    def bound(self) -> None:
        """Forget what was encoded once it takes much memory."""
        for known in (self, self.runs):
            if len(known) > CACHED_WORDS:
                known.clear()


def token_pieces(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", keep_ids: bool = False) -> DataFrame:
    """``key, piece, start, length, ids_crc32`` of each text's tokens, ended by token 1 and cut
    every ``CAPACITY`` tokens; with ``keep_ids`` also the token ids.

    NULL texts are empty and give the end token alone. The tokenizer works within white space, so
    each word is encoded once and looked up after that.
    """
    with open(tokenizer, encoding="utf-8") as f:
        definition = f.read()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordTokens(definition)
        end = np.array([END_TOKEN], "<u4").tobytes()
        for batch in batches:
            values = texts(batch["_text"])
            for i, j in portions(values, 1_000_000):
                out = []
                split = [t.replace("\n", " ").split(" ") for t in values[i:j]]
                known.bound()
                if not known.in_runs:
                    known.learn(set().union(*split))
                for k, words in zip(batch["_key"][i:j], split, strict=True):
                    ids = b"".join(map(known.__getitem__, words)) + end
                    for at in range(0, len(ids), 4 * CAPACITY):
                        part = ids[at : at + 4 * CAPACITY]
                        row = (k, at // (4 * CAPACITY), at // 4, len(part) // 4, zlib.crc32(part))
                        out.append((*row, np.frombuffer(part, "<u4").astype(np.int32)) if keep_ids else row)
                yield pd.DataFrame(out, columns=names)

    names = ["_key", "piece", "start", "length", "ids_crc32", *["ids"] * keep_ids]
    kind = docs.schema[key].dataType.simpleString()
    schema = f"_key {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * keep_ids
    found = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).mapInPandas(cut, schema)
    return found.withColumnRenamed("_key", key)


def with_places(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; needs ``length`` from 1 to ``capacity``.

    Pieces must read the same each time, as a written table does. Sequences have no gaps.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots, taken, first = [], dict.fromkeys(counts, 0), 0
    for filling, n in pack_lengths(counts, capacity):
        at = 0
        for length in sorted(set(filling), reverse=True):
            each = filling.count(length)
            slots.append((length, taken[length], first, each, at))
            taken[length] += n * each
            at += each * length
        first += n
    table = np.array(sorted(slots), np.int64).reshape(-1, 5)
    starts = (table[:, 0] << 48) + table[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(starts, (length.to_numpy() << 48) + rank.to_numpy(), side="right") - 1
        _, taken, first, each, offset = table[at].T if len(at) else np.zeros((5, 0), np.int64)
        nth = rank.to_numpy() - taken
        return pd.DataFrame({"sequence_id": first + nth // each, "offset": offset + nth % each * length.to_numpy()})

    parts = max(1, -(-sum(counts.values()) // RANKED_TOGETHER))
    columns = pieces.columns
    dealt = pieces.withColumn("_part", F.pmod(F.xxhash64(*[c for c in columns if c != "ids"]), F.lit(parts)))
    before = dealt.groupBy("length", "_part").agg(F.count("*").alias("_n"))
    before = before.select(
        "length", "_part", (F.sum("_n").over(Window.partitionBy("length").orderBy("_part")) - F.col("_n")).alias("_before")
    )
    own = F.row_number().over(Window.partitionBy("length", "_part").orderBy(*[c for c in columns if c != "ids"]))
    ranked = dealt.withColumn("_own", own).join(before, ["length", "_part"])
    placed = ranked.withColumn("_place", place("length", F.col("_before") + F.col("_own") - 1))
    return placed.select(*columns, "_place.sequence_id", "_place.offset")


def pack_documents(docs: DataFrame, tokenizer: str | None = None, keep_ids: bool = False) -> DataFrame:
    """Cut ``doc_id, text`` into pieces and place them; ``tokenizer`` is a file, by default
    ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    return with_places(written(token_pieces(docs, tokenizer, keep_ids=keep_ids), "pieces"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 4096 tokens."""
    return pack_documents(read(spark, data_dir, "documents"))
