"""Toxicity scores from a small bidirectional gated recurrent network over words.

Every word enters as the sum of a word vector and character vectors (its beginnings and its
character triples), so insults built from known parts are seen in words never met before. A
forward and a backward recurrent pass read a window of words, attention pools their states, and
the document takes the score of its highest window; windows overlap and cover the whole text.
A label belongs to a whole document, so training picks the window that speaks loudest for it.

All labelled texts teach the network, but for a sixth that calibrates the scores: each task steps through its
own in numpy, and the tasks' networks are averaged. The result goes to the tasks with the job, about 2 MB.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import written
from .tables import Ids, adam_step, add_rows, averaged, fold, likely_among, platt, portions, read, sigmoid, texts

WINDOW, STRIDE = 64, 48
WIDTH, HIDDEN = 16, 12
SLOTS = 1 << 15
ROUNDS, RATE, BATCH = 6, 0.015, 384
TEXTS_A_ROUND, TEXTS_A_TASK = 1_000, 1_200
REJECT_FROM = 0.3
_TOKEN = re.compile(r"\S{1,24}")
_EDGES = ".,;:!?\"'()[]{}|*_-"


def word_features(words: list[str]) -> np.ndarray:
    """Slots of each word's vectors: itself, its beginnings of 2 to 8 characters, its character
    triples. Slot 0 is unused and stands for no feature."""
    cleaned = [w.lower().strip(_EDGES)[:24] for w in words]
    chars = np.array(cleaned, "U24").view(np.uint32).reshape(len(words), 24).astype(np.uint64)
    size = (chars > 0).sum(1)
    begin = np.zeros_like(chars)
    h = np.full(len(words), 7, np.uint64)
    for i in range(24):
        h = (h ^ chars[:, i]) * np.uint64(0x9E3779B97F4A7C15)
        h ^= h >> np.uint64(29)
        begin[:, i] = h
    triples = chars[:, :-2] * np.uint64(0x2545F4914F6CDD1D) + chars[:, 1:-1] * np.uint64(0xD6E8FEB86659FD93) + chars[:, 2:]
    triples = (triples ^ (triples >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    hashed = np.concatenate([h[:, None] * np.uint64(3), begin[:, 1:8], triples[:, :14]], 1)
    slots = 1 + ((hashed >> np.uint64(40)) % np.uint64(SLOTS - 1)).astype(np.int64)
    there = np.concatenate(
        [size[:, None] > 0, np.arange(2, 9) <= size[:, None], np.arange(3, 17) <= size[:, None]], 1
    )
    return np.where(there, slots, 0)


@dataclass
class ToxicityModel:
    params: dict
    scale: float = 1.0
    shift: float = 0.0
    base: float = 0.0

    def word_vectors(self, words: list[str]) -> np.ndarray:
        slots = word_features(words)
        return self.params["emb"][slots].sum(1) / np.sqrt(np.maximum((slots > 0).sum(1), 1))[:, None].astype("f4")


def _windows(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``document, start, length`` of every window over texts laid end to end."""
    n = np.where(lengths > 0, 1 + np.maximum(0, -(-(lengths - WINDOW) // STRIDE)), 0)
    doc = np.repeat(np.arange(len(lengths)), n)
    k = np.arange(len(doc)) - np.repeat(np.cumsum(n) - n, n)
    start = np.cumsum(lengths) - lengths
    return doc, start[doc] + k * STRIDE, np.minimum(WINDOW, lengths[doc] - k * STRIDE)


def _forward(p: dict, x: np.ndarray, mask: np.ndarray, keep: bool = False):
    """Logit of each window. ``x``: time, window, width; ``mask``: time, window."""
    steps, n, _ = x.shape
    both = np.stack([x, x[::-1]], 1)
    live = np.stack([mask, mask[::-1]], 1)[..., None]
    h = np.zeros((2, n, HIDDEN), "f4")
    states, kept = np.empty((steps, 2, n, HIDDEN), "f4"), []
    for t in range(steps):
        gx = np.matmul(both[t], p["w"]) + p["b"]
        gh = np.matmul(h, p["u"])
        zr = sigmoid(gx[..., : 2 * HIDDEN] + gh[..., : 2 * HIDDEN])
        z, r = zr[..., :HIDDEN], zr[..., HIDDEN:]
        c = np.tanh(gx[..., 2 * HIDDEN :] + r * gh[..., 2 * HIDDEN :])
        new = h + live[t] * (1 - z) * (c - h)
        if keep:
            kept.append((h, z, r, c, gh[..., 2 * HIDDEN :]))
        h = states[t] = new
    s = np.concatenate([states[:, 0], states[::-1, 1]], -1)
    a = s @ p["att"] + (mask - 1) * 1e4  # places past the end get no attention
    a = np.exp(a - a.max(0))
    a /= a.sum(0)
    pooled = (a[..., None] * s).sum(0)
    return pooled @ p["out"] + p["bias"][0], (both, live, kept, s, a, pooled)


def _backward(p: dict, kept: tuple, d: np.ndarray) -> tuple[dict, np.ndarray]:
    """Gradients for logit gradients ``d``, and those of the inputs."""
    both, live, steps, s, a, pooled = kept
    g = {k: np.zeros_like(v) for k, v in p.items() if k != "emb"}
    g["out"], g["bias"] = pooled.T @ d, np.array([d.sum()], "f4")
    dp = d[:, None] * p["out"]
    da = a * ((s * dp).sum(-1) - (pooled * dp).sum(-1))
    g["att"] = np.einsum("tn,tnh->h", da, s)
    ds = a[..., None] * dp + da[..., None] * p["att"]
    ds = np.stack([ds[..., :HIDDEN], ds[::-1, :, HIDDEN:]], 1)
    dh, dx = np.zeros_like(ds[0]), np.empty_like(both)
    for t in range(len(steps) - 1, -1, -1):
        h, z, r, c, ghc = steps[t]
        dh = dh + ds[t]
        dl = dh * live[t]
        dc = dl * (1 - z) * (1 - c * c)
        dz = -dl * (c - h) * z * (1 - z)
        dr = dc * ghc * r * (1 - r)
        dgx = np.concatenate([dz, dr, dc], -1)
        dgh = np.concatenate([dz, dr, dc * r], -1)
        g["w"] += np.matmul(both[t].transpose(0, 2, 1), dgx)
        g["b"] += dgx.sum(1, keepdims=True)
        g["u"] += np.matmul(h.transpose(0, 2, 1), dgh)
        dx[t] = np.matmul(dgx, p["w"].transpose(0, 2, 1))
        dh = dh * (1 - live[t] * (1 - z)) + np.matmul(dgh, p["u"].transpose(0, 2, 1))
    return g, dx[:, 0] + dx[::-1, 1]


def _words_of(ids: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word number and mask of every place in the windows: time, window."""
    at = np.arange(int(size.max()))[:, None]
    mask = at < size
    return ids[np.where(mask, start + at, start)], mask.astype("f4")


def window_logits(model: ToxicityModel, vectors, ids, start, size, block: int = 2048) -> np.ndarray:
    out = np.empty(len(start), "f4")
    order = np.argsort(size, kind="stable")
    for i in range(0, len(order), block):
        at = order[i : i + block]
        words, mask = _words_of(ids, start[at], size[at])
        out[at] = _forward(model.params, vectors[words], mask)[0]
    return out


def learn_texts(p: dict, batches: Iterator[pd.DataFrame], weights: np.ndarray, begins: bool, rate: float, seed: int) -> int:
    """Teach ``p`` the texts in ``batches(text, y)``; returns their number.

    A network that ``begins`` learns from all windows. Later a text speaks through its loudest one, and
    a harmless text also through all others that the network takes for toxic.
    """
    rng, state, read = np.random.default_rng(seed), {}, 0
    for batch in batches:
        values, labels = texts(batch["text"]), batch["y"].to_numpy()
        for i, j in portions(values, 3_000_000):
            split = [_TOKEN.findall(t) for t in values[i:j]]
            y, lengths = labels[i:j], np.array([len(s) for s in split])
            read += len(y)
            doc, start, size = _windows(lengths)
            if not len(doc):
                continue
            store = Ids(lambda words: word_features(words).astype(np.int32))
            ids = store.number([w for s in split for w in s])
            slots, use = store.rows, np.arange(len(doc))
            norm = np.sqrt(np.maximum((slots > 0).sum(1), 1))[:, None].astype("f4")
            if not begins:
                parts = [p["emb"][slots[k : k + 20_000]].sum(1) for k in range(0, len(slots), 20_000)]
                logits = window_logits(ToxicityModel(p), np.concatenate(parts) / norm, ids, start, size)
                order = np.lexsort((-logits, doc))
                loud = (y[doc] == 0) & (logits > 0)
                loud[order[np.r_[True, doc[order][1:] != doc[order][:-1]]]] = True
                use = np.flatnonzero(loud)
            use = rng.permutation(use)
            size_of_batch = min(BATCH, max(16, len(use) // 16))
            for k in range(0, len(use), size_of_batch):
                at = use[k : k + size_of_batch]
                words, mask = _words_of(ids, start[at], size[at])
                known, inverse = np.unique(words, return_inverse=True)
                inverse = inverse.reshape(words.shape)
                dropped = slots[known] * (rng.random(slots[known].shape) > 0.15)
                vectors = p["emb"][dropped].sum(1) / norm[known]
                logit, kept = _forward(p, vectors[inverse], mask, keep=True)
                target = y[doc[at]]
                d = weights[target] * (sigmoid(logit) - target) / len(at)
                g, dx = _backward(p, kept, d.astype("f4"))
                dv = add_rows(inverse.ravel(), (dx * mask[..., None]).reshape(-1, WIDTH), len(known)) / norm[known]
                word, feature = np.nonzero(dropped)
                g["emb"] = add_rows(dropped[word, feature].astype(np.int16), dv[word], SLOTS)  # short numbers sort faster
                adam_step(p, g, state, rate)
    return read


def fit(rows: DataFrame, text: str = "text", label: str = "label", seed: int = 5) -> ToxicityModel:
    """Fit on all ``rows`` with label 0 or 1; NULL texts are empty.

    A sixth of the texts, by a hash, only calibrates the scores. The others are dealt to ``ROUNDS``, after
    each of which the tasks' networks are averaged; few texts are shown in several rounds. With only one
    kind of label, or no rows, every text gets the same score.
    """
    found = rows.where(F.col(label).isin(0, 1)).select(F.coalesce(text, F.lit("")).alias("text"), F.col(label).cast("int").alias("y"))
    found = written(found.withColumn("part", F.pmod(F.xxhash64("text"), F.lit(6 * ROUNDS)).cast("int")), "labelled")
    count = dict(found.groupBy("y").count().collect())
    toxic, n = count.get(1, 0), sum(count.values())
    rng = np.random.default_rng(seed)
    init = lambda *s: (rng.standard_normal(s) / np.sqrt(s[-2] if len(s) > 1 else s[0])).astype("f4")
    p = {
        "emb": 0.1 * rng.standard_normal((SLOTS, WIDTH)).astype("f4"), "w": init(2, WIDTH, 3 * HIDDEN),
        "u": init(2, HIDDEN, 3 * HIDDEN), "b": np.zeros((2, 1, 3 * HIDDEN), "f4"),
        "att": init(2 * HIDDEN), "out": init(2 * HIDDEN), "bias": np.zeros(1, "f4"),
    }
    p["emb"][0] = 0
    base = float(np.log((toxic + 0.5) / (n - toxic + 0.5)))
    if not 0 < toxic < n:
        return ToxicityModel(p, 0.0, base, base)
    weights = np.array([n / (2 * count[y]) for y in (0, 1)])
    learnt = found.where(F.col("part") >= ROUNDS)
    parts = min(ROUNDS, max(1, n // TEXTS_A_ROUND))
    for i in range(ROUNDS):
        shown = learnt.where(F.col("part") % parts == i % parts).select("text", "y").coalesce(max(1, n // parts // TEXTS_A_TASK))
        rate = RATE * (1 - i / ROUNDS) + 1e-4
        p = averaged(shown, p, lambda own, batches, rate=rate, i=i: learn_texts(own, batches, weights, i == 0, rate, seed + i))
    model = ToxicityModel(p, 1.0, 0.0, base)

    def levels(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        loudest = _scorer(model)
        for batch in batches:
            logit = loudest(texts(batch["text"]))
            there = np.isfinite(logit)
            yield pd.DataFrame({"y": batch["y"][there], "level": np.floor(1000 * logit[there].clip(-40, 40)).astype(np.int64)})

    # What was held back, counted by its logit in thousandths.
    held = found.where(F.col("part") < ROUNDS).select("text", "y").mapInPandas(levels, "y int, level long")
    held = held.groupBy("y", "level").count().orderBy("level", "y").toPandas()
    model.scale, model.shift = platt(held["level"].to_numpy() / 1000, held["y"].to_numpy(float), held["count"].to_numpy(float))
    return model


def _scorer(model: ToxicityModel):
    """A function from texts to the logits of their loudest windows; texts without a word get minus infinity."""
    store = Ids(model.word_vectors)

    def loudest(values: list[str]) -> np.ndarray:
        best = np.full(len(values), -np.inf)
        for i, j in portions(values, 1_000_000):
            split = [_TOKEN.findall(t) for t in values[i:j]]
            ids = store.number([w for s in split for w in s])
            doc, start, size = _windows(np.array([len(s) for s in split]))
            if len(doc):
                np.maximum.at(best, i + doc, window_logits(model, store.rows, ids, start, size))
        return best

    return loudest


def with_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", to: str = "toxicity") -> DataFrame:
    """``docs`` with column ``to``: how likely the text is toxic, 0 to 1.

    All words of a text are read. Texts without a word (NULL, empty, white space) get the share
    of toxic rows among the labelled ones. A column already called ``to`` is replaced.
    """

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        loudest = _scorer(model)
        for batch in batches:
            logit = loudest(texts(batch))
            there = np.isfinite(logit)
            yield pd.Series(sigmoid(np.where(there, model.scale * np.where(there, logit, 0) + model.shift, model.base)))

    return docs.withColumn(to, score(F.col(text)))


def labelled(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``text, label`` of all labelled documents outside the fold kept for measuring.

    Only their texts are moved. They are dealt by a hash of their ids, so that each task learns from a mix
    of them in whatever order the documents are stored.
    """
    known = labels.select("doc_id", F.col("toxic").alias("label")).where((fold("doc_id", 4) != 2) & F.col("toxic").isin(0, 1)).distinct()
    found = likely_among(docs.select("doc_id", "text"), known, "doc_id")
    return found.join(known.hint("merge"), "doc_id").select("text", "label")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document, having learnt from three quarters of the labelled ones.

    Returns ``doc_id, held_out`` (in the quarter kept for measuring), ``score`` and ``predicted``.
    """
    docs = read(spark, data_dir, "documents")
    model = fit(labelled(docs, read(spark, data_dir, "labels")))
    scored = with_toxicity(docs.select("doc_id", "text"), model, to="score")
    return scored.select(
        "doc_id",
        (fold("doc_id", 4) == 2).alias("held_out"),
        "score",
        (F.col("score") >= REJECT_FROM).cast("int").alias("predicted"),
    )
