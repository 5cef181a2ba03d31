"""Encode texts as SentencePiece ids and decode them: the likeliest split into pieces.

Every piece has a log score; the Viterbi search takes the split with the largest sum. Pieces lie in
a double-array trie over their UTF-8 bytes. All start places of a batch walk the trie together, and
the search then moves through all words side by side. Spaces become the marker ``▁``; no piece
continues after a space, so words are split alone and once each. Characters that no piece covers
fall back to their bytes.

Model files of the merging kind hold ranks instead of log scores. Those become the log
probabilities of a Zipf distribution over the ranks.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_right
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import portions, read, texts

MODEL = "piece_bpe_32k.model"
SPACE = "▁"
UNKNOWN_PENALTY = 10.0
CACHED_WORDS = 200_000
CELLS = 1_000_000
NORMAL, UNKNOWN, USER, BYTE, MERGING = 1, 2, 4, 6, 2
_CHUNK = re.compile(r" *[^ ]+| +")


def double_array(keys: list[bytes], values: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``base, check, value``: state s goes to base[s] + byte where check there is s."""
    size = 4 * sum(map(len, keys)) + (1 << 16)
    base, check, value = (np.full(size, x, np.int32) for x in (0, -1, -1))
    used, look = bytearray(size), 1
    used[0] = 1
    order = sorted(range(len(keys)), key=keys.__getitem__)
    keys, values = [keys[i] for i in order], [values[i] for i in order]
    waiting = deque([(0, 0, 0, len(keys))])
    check[0] = 0
    while waiting:
        state, depth, low, high = waiting.popleft()
        if low < high and len(keys[low]) == depth:
            value[state] = values[low]
            low += 1
        starts = [i for i in range(low, high) if i == low or keys[i][depth] != keys[i - 1][depth]]
        if not starts:
            continue
        codes = [keys[i][depth] for i in starts]
        free, tries = used.find(0, max(look, codes[0] + 1)), 0
        while any(used[free - codes[0] + c] for c in codes):
            free, tries = used.find(0, free + 1), tries + 1
        if tries > 30:  # the cells before are too crowded
            look = free
        at = free - codes[0]
        base[state] = at
        for c, i, j in zip(codes, starts, [*starts[1:], high], strict=True):
            check[at + c], used[at + c] = state, 1
            waiting.append((at + c, depth + 1, i, j))
    end = used.rfind(1) + 257
    return base[:end], check[:end], value[:end]


@dataclass
class PieceModel:
    pieces: list[str]
    scores: np.ndarray
    kinds: np.ndarray

    def __post_init__(self):
        use = [i for i, k in enumerate(self.kinds) if k in (NORMAL, USER)]
        if any(SPACE in self.pieces[i].lstrip(SPACE) for i in use):
            raise ValueError("pieces that continue after a space are not supported")
        self.signs_apart = not any(re.search(r"[^\W\d_][.,]", self.pieces[i]) for i in use)
        self.trie = double_array([self.pieces[i].encode() for i in use], use)
        self.unknown = float(self.scores[use].min()) - UNKNOWN_PENALTY
        self.reach = max(4, *(len(self.pieces[i].encode()) for i in use))
        self.size = np.array([*(len(p.encode()) for p in self.pieces), 4, 3, 2, 1])
        self.bytes = np.full(256, np.flatnonzero(self.kinds == UNKNOWN)[0])
        for i in np.flatnonzero(self.kinds == BYTE):
            self.bytes[int(self.pieces[i][1:-1], 16)] = i
        self.plain = [
            bytes([int(p[1:-1], 16)]) if k == BYTE else p.encode() if k in (NORMAL, USER) else b""
            for p, k in zip(self.pieces, self.kinds, strict=True)
        ]

    def split(self, words: list[str]) -> list[bytes]:
        """The ids of each word's likeliest split, as the bytes of an int32 array."""
        coded = [w.encode("utf-8", "replace") for w in words]
        order = sorted(range(len(coded)), key=lambda i: len(coded[i]))
        lengths = [len(coded[i]) for i in order]
        out, i = [b""] * len(coded), bisect_right(lengths, 0)
        while i < len(order):
            longest = lengths[i] + lengths[i] // 4
            j = min(bisect_right(lengths, longest), i + max(1, CELLS // (longest * min(longest, self.reach))))
            ids, ends = self._search([coded[k] for k in order[i:j]])
            start = 0
            for k, end in zip(order[i:j], (4 * ends).tolist(), strict=True):
                out[k], start = ids[start:end], end
            i = j
        return out

    def _search(self, words: list[bytes]) -> tuple[bytes, np.ndarray]:
        """The ids of words of similar length, end to end, and where each word's end.

        Row i of the tables belongs to the i-th byte of every word. ``best`` is the largest sum of
        scores up to there and ``last`` the piece that ends there; a character without a piece
        counts as minus its number of bytes.
        """
        n, length = len(words), np.array([len(w) for w in words])
        rows, reach = int(length.max()), min(int(length.max()), self.reach)
        joined = np.frombuffer(b"".join(words), np.uint8)
        text = np.zeros((n, rows + reach), np.uint8)
        text[np.arange(rows + reach) < length[:, None]] = joined
        text = np.ascontiguousarray(text.T)
        flat, (base, check, value) = text.ravel(), self.trie
        best, last = np.full((rows + reach + 1, n), -np.inf), np.zeros((rows + reach + 1, n), np.int32)
        best[0] = 0
        step = max(1, CELLS // (reach * n))
        for top in range(0, rows, step):
            part = text[top : min(top + step, rows)]
            score, piece = np.full((len(part), reach, n), -np.inf, np.float32), np.zeros((len(part), reach, n), np.int32)
            begins = (part & 0xC0) != 0x80
            begins &= np.arange(top, top + len(part))[:, None] < length
            row, word = np.nonzero(begins)
            at, cell, state = (row + top) * n + word, row * (reach * n) + word, np.zeros(len(row), np.int32)
            lead = flat[at]
            width = 1 + (lead >= 0xC0) + (lead >= 0xE0).astype(np.int64) + (lead >= 0xF0)
            alone = cell + (width - 1) * n
            for _ in range(reach):
                code = flat[at]
                to = base[state] + code
                on = np.flatnonzero((check[to] == state) & (code > 0))
                if not len(on):
                    break
                at, cell, state = at[on], cell[on], to[on]
                found = value[state]
                hit = np.flatnonzero(found >= 0)
                score.ravel()[cell[hit]], piece.ravel()[cell[hit]] = self.scores[found[hit]], found[hit]
                at, cell = at + n, cell + n
            lost = score.ravel()[alone] == -np.inf
            score.ravel()[alone[lost]], piece.ravel()[alone[lost]] = self.unknown, -width[lost]
            for i in range(len(part)):
                here = slice(top + i + 1, top + i + 1 + reach)
                total = best[top + i] + score[i]
                better = total > best[here]
                np.copyto(best[here], total, where=better)
                np.copyto(last[here], piece[i], where=better)
        at, live, path, count = length.copy(), np.arange(n), [], np.zeros(n, np.int64)
        while len(live):
            ids = last[at[live], live]
            path.append((live, ids))
            count[live] += 1
            at[live] -= self.size[ids]
            live = live[at[live] > 0]
        ends = np.cumsum(count)
        out = np.empty(int(ends[-1]), np.int32)
        for i, (live, ids) in enumerate(path, 1):
            out[ends[live] - i] = ids
        if (out < 0).any():
            size, many = self.size[out], np.where(out < 0, -out, 1)
            before = np.cumsum(many)
            nth = np.arange(before[-1]) - np.repeat(before - many, many)
            code = joined[np.repeat(np.cumsum(size) - size, many) + nth]
            ends = before[ends - 1]
            out = np.where(np.repeat(out < 0, many), self.bytes[code], np.repeat(out, many)).astype(np.int32)
        return out.tobytes(), ends


def load(path: str) -> PieceModel:
    """Read a SentencePiece model file."""
    from sentencepiece import sentencepiece_model_pb2

    proto = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as f:
        proto.ParseFromString(f.read())
    kinds = np.array([p.type for p in proto.pieces])
    scores = np.array([p.score for p in proto.pieces], np.float32)
    if proto.trainer_spec.model_type == MERGING:
        rank = np.cumsum(kinds == NORMAL)
        scores = np.where(kinds == NORMAL, -np.log(rank + 9.0) - np.log(np.log(len(rank) / 10 + 1)), 0).astype(np.float32)
    return PieceModel([p.piece for p in proto.pieces], scores, kinds)


class WordPieces(dict):
    """Ids of words as bytes, split once each; emptied when it has ``CACHED_WORDS``."""

    def __init__(self, model: PieceModel):
        super().__init__()
        self.model = model

    def learn(self, words: set[str]) -> None:
        if len(self) > CACHED_WORDS:
            self.clear()
        new = words.difference(self)
        signed = [w for w in new if w[-1] in ".," and w[-2:-1].isalpha()] if self.model.signs_apart else []
        new = list(new.difference(signed).union(w[:-1] for w in signed).union(".,").difference(self))
        self.update(zip(new, self.model.split([w.replace(" ", SPACE) for w in new]), strict=True))
        for w in signed:
            self[w] = self[w[:-1]] + self[w[-1]]


def encode_texts(known: WordPieces, values: list[str]) -> list[np.ndarray]:
    """The ids of each text; an empty text has none."""
    split = [_CHUNK.findall(" " + t) if t else [] for t in values]
    known.learn(set().union(*split))
    return [np.frombuffer(b"".join(map(known.__getitem__, s)), np.int32) for s in split]


def decode_ids(model: PieceModel, ids: np.ndarray) -> str:
    """The text of ids; ``▁`` in a text comes back as a space."""
    return b"".join(map(model.plain.__getitem__, ids.tolist())).decode("utf-8", "replace").replace(SPACE, " ")[1:]


def encoder(model: PieceModel):
    """A column function from texts to arrays of ids. NULL and empty texts have no ids."""

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = WordPieces(model)
        for batch in batches:
            values = texts(batch)
            yield pd.Series([x for i, j in portions(values) for x in encode_texts(known, values[i:j])], dtype=object)

    return encode


def decoder(model: PieceModel):
    """A column function from arrays of ids back to texts, NULL to the empty text."""

    @F.pandas_udf("string")
    def decode(ids: pd.Series) -> pd.Series:
        return pd.Series(["" if x is None else decode_ids(model, x) for x in ids], dtype=object)

    return decode


def document_pieces(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """The ids of every document, their number, and whether decoding gives the text back.

    ``model_file`` is by default ``piece_bpe_32k.model`` in the folder that ``TOKENIZER_DIR`` names.
    Texts are encoded and decoded in one pass, about a million characters at a time.
    """
    model = load(model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL))

    def code(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordPieces(model)
        for batch in batches:
            values = texts(batch.pop("text"))
            for i, j in portions(values, 1_000_000):
                ids = encode_texts(known, values[i:j])
                same = [decode_ids(model, x) == t for x, t in zip(ids, values[i:j], strict=True)]
                yield batch.iloc[i:j].assign(n_pieces=[len(x) for x in ids], round_trip=same, ids=ids)

    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInPandas(code, f"doc_id {kind}, n_pieces int, round_trip boolean, ids array<int>")
