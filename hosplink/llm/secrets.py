"""Find credentials in texts: fixed patterns, and a small convolutional network for the rest.

Three patterns give the base findings: ``assign`` (a value given to a password, token or key),
``access`` (access key ids) and ``hex`` (long hexadecimal runs). Every run of 16 or more key-like
characters is a candidate, also where a pattern finds a part of it; a convolution over the characters of the candidate and of the
text around it, fitted in numpy, says whether it looks like what the patterns find. All different
candidates in all documents are the labelled examples: three quarters teach the network, where they
lie, and half of the times they are shown with their context blanked, so that the shape of the value counts
too. The threshold is the highest that keeps ``RECALL`` of all findings in the last quarter, seen without their context.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import written
from .tables import adam_step, add_rows, averaged, platt, read, sigmoid, texts

KINDS = ("assign", "access", "hex", "model")
ROUNDS, SHOWN, EXAMPLES_A_TASK = 3, 60_000, 50_000
RECALL = 0.95
BEFORE, INSIDE, AFTER = 20, 32, 4
WIDTH, FILTERS = 5, 16
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_KEYWORDS = (b"passw", b"secret", b"token", b"api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
SPANS = "array<struct<kind:string,start:int,end:int>>"


def base_findings(text: str) -> list[tuple[int, int, int]]:
    """``start, kind, end`` of the pattern findings, in order; places are code points."""
    found = [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    low = text.encode("utf-8", "surrogatepass").lower()
    if any(k in low for k in _KEYWORDS):
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    return sorted(found)


def candidates(text: str, base: list[tuple[int, int, int]]) -> list[tuple[int, int, bool]]:
    """``start, end, touches a base finding`` of every key-like run."""
    starts, ends = [], []
    for start, _, end in base:  # findings that overlap become one stretch
        if ends and start < ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    found = []
    for m in _CANDIDATE.finditer(text):
        i = bisect_right(ends, m.start())
        found.append((m.start(), m.end(), i < len(ends) and starts[i] < m.end()))
    return found


def encode(text: str, start: int, end: int) -> list[np.ndarray]:
    """Character codes of a candidate with its context; a long candidate gives several pieces."""
    before = text[max(0, start - BEFORE) : start].rjust(BEFORE, "\0")
    after = text[end : end + AFTER].ljust(AFTER, "\0")
    pieces = []
    for i in range(start, end, INSIDE):
        inside = text[i : min(i + INSIDE, end)].ljust(INSIDE, "\0")
        codes = np.array([ord(c) if c < "\x7f" else 127 for c in before + inside + after], np.int64)
        codes[BEFORE : BEFORE + INSIDE] += 128
        pieces.append(codes)
    return pieces


@dataclass
class SecretModel:
    params: dict | None = None
    scale: float = 1.0
    shift: float = 0.0
    threshold: float = 1.0

    def scores(self, codes: np.ndarray) -> np.ndarray:
        logits = [_forward(self.params, codes[i : i + 4096])[0] for i in range(0, len(codes), 4096)]
        return sigmoid(self.scale * np.concatenate(logits) + self.shift)


def _forward(p: dict, codes: np.ndarray):
    steps = codes.shape[1] - WIDTH + 1
    h = p["bias"] + sum(p["conv"][i][codes[:, i : i + steps]] for i in range(WIDTH))
    h = np.maximum(h, 0)
    pooled = np.concatenate([h.max(1), h.mean(1)], 1)
    return pooled @ p["out"] + p["base"][0], (h, pooled)


def _step(p: dict, codes: np.ndarray, y: np.ndarray, weight: np.ndarray, state: dict, rate: float) -> None:
    logit, (h, pooled) = _forward(p, codes)
    d = (weight * (sigmoid(logit) - y) / len(y)).astype("f4")
    dp = d[:, None] * p["out"]
    steps = h.shape[1]
    dh = np.repeat(dp[:, None, FILTERS:] / steps, steps, 1)
    n, f = np.arange(len(h))[:, None], np.arange(FILTERS)
    dh[n, h.argmax(1), f] += dp[:, :FILTERS]
    dh *= h > 0
    flat = dh.reshape(-1, FILTERS)
    conv = np.stack([add_rows(codes[:, i : i + steps].ravel(), flat, 256) for i in range(WIDTH)])
    grads = {"conv": conv + 1e-5 * p["conv"], "bias": flat.sum(0), "out": pooled.T @ d, "base": d.sum(keepdims=True)}
    adam_step(p, grads, state, rate)


def _codes_of(batch: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Character codes of examples, and the same with their context blanked."""
    codes = np.frombuffer(b"".join(batch["codes"]), "u1").reshape(len(batch), -1).astype(np.int64)
    bare = codes.copy()
    bare[:, :BEFORE] = bare[:, BEFORE + INSIDE :] = 32
    return codes, bare


def _examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = {
            (encode(t, start, end)[0].astype("u1").tobytes(), int(known))
            for t in texts(batch["text"])
            for start, end, known in candidates(t, base_findings(t))
        }
        if found:
            yield pd.DataFrame(list(found), columns=["codes", "y"])


def fit(docs: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 3) -> SecretModel:
    """Fit on all findings and all other candidates in all documents; both labels weigh the same.

    Tasks learn from their own examples and their networks are averaged, ``ROUNDS`` times. Few
    examples are shown more often, until ``SHOWN`` have been seen. Without examples of both labels,
    the model adds nothing to the patterns.
    """
    found = docs.select(F.col(text).alias("text")).mapInPandas(_examples, "codes binary, y int").distinct()
    found = found.withColumn("learn", F.crc32("codes") % 4 > 0).sortWithinPartitions("codes", "y")
    found = written(found, "examples")
    count = dict(found.groupBy("y").count().collect())
    n = sum(count.values())
    if min(count.get(0, 0), count.get(1, 0)) < 3:
        return SecretModel()
    rng = np.random.default_rng(seed)
    p = {
        "conv": 0.1 * rng.standard_normal((WIDTH, 256, FILTERS)).astype("f4"), "bias": np.zeros(FILTERS, "f4"),
        "out": 0.1 * rng.standard_normal(2 * FILTERS).astype("f4"), "base": np.zeros(1, "f4"),
    }
    weights = np.array([n / (2 * count[y]) for y in (0, 1)])
    times = max(1, min(60, SHOWN // n) // ROUNDS)
    shared = found.coalesce(-(-n // EXAMPLES_A_TASK))

    def learn(own: dict, batches: Iterator[pd.DataFrame]) -> int:
        draw, state, read = np.random.default_rng(seed), {}, 0
        for batch in batches:
            (codes, bare), y = _codes_of(batch), batch["y"].to_numpy()
            read += len(y)
            for _ in range(times):
                at = draw.permutation(len(y))
                for i in range(0, len(at), 128):
                    part = at[i : i + 128]
                    shown = np.where(draw.random(len(part))[:, None] < 0.5, codes[part], bare[part])
                    _step(own, shown, y[part], weights[y[part]], state, 0.01)
        return read

    for _ in range(ROUNDS):
        p = averaged(shared.where("learn").select("codes", "y"), p, learn)

    def levels(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            logit = _forward(p, _codes_of(batch)[1])[0]
            yield pd.DataFrame({"y": batch["y"], "level": np.floor(1000 * logit.clip(-40, 40)).astype(np.int64)})

    # What was held back, counted by its logit in thousandths.
    held = shared.where("not learn").select("codes", "y").mapInPandas(levels, "y int, level long")
    held = held.groupBy("y", "level").count().orderBy("level", "y").toPandas()
    logit, target, times_seen = held["level"].to_numpy() / 1000, held["y"].to_numpy(float), held["count"].to_numpy(float)
    model = SecretModel(p)
    model.scale, model.shift = platt(logit, target, times_seen)
    kept = np.cumsum(times_seen * target)
    lowest = logit[np.searchsorted(kept, int((1 - RECALL) * (kept[-1] - 1)), side="right")] if target.any() else np.inf
    model.threshold = float(sigmoid(model.scale * lowest + model.shift)) if target.any() else np.inf
    return model


def _spans(model: SecretModel, values: list[str]) -> list[list[tuple[int, int, int]]]:
    """``start, kind, end`` of each text's findings, in order."""
    spans, places, codes = [], [], []
    for i, t in enumerate(values):
        base = base_findings(t)
        spans.append(set(base))
        for start, end, _ in candidates(t, base) if model.params else []:
            pieces = encode(t, start, end)
            codes += pieces
            places += [(i, start, end)] * len(pieces)
    if codes:
        for at in np.flatnonzero(model.scores(np.stack(codes)) >= model.threshold):
            i, start, end = places[at]
            spans[i].add((start, 3, end))
    return [sorted(x) for x in spans]


def finder(model: SecretModel):
    """A column function from texts to their findings."""

    @F.pandas_udf(SPANS)
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([[{"kind": KINDS[k], "start": s, "end": e} for s, k, e in x] for x in _spans(model, texts(batch))])

    return find


def with_secrets(docs: DataFrame, model: SecretModel, text: str = "text", to: str = "secrets") -> DataFrame:
    """``docs`` with column ``to``: the findings of the whole text as ``kind, start, end``.

    They are ordered by start and then kind; places are code points, the end exclusive. NULL and
    empty texts have none. Findings of kind ``model`` are those of the network, which can overlap
    what the patterns find.
    """
    return docs.withColumn(to, finder(model)(F.col(text)))


def redact(docs: DataFrame, model: SecretModel, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """Replace every finding in ``text`` by ``mark``; a column ``n_chars`` follows the new text.

    Texts are searched and cut in one function, so that a task has one Python process and not two.
    """

    @F.pandas_udf("string")
    def cut(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            out = []
            for t, found in zip(batch, _spans(model, texts(batch)), strict=True):
                parts, at = [], 0
                for start, _, end in found:
                    if end > at:
                        parts += [t[at:start], mark] if start >= at else []
                        at = end
                out.append("".join([*parts, t[at:]]) if parts else t)
            yield pd.Series(out, dtype=object)

    found = docs.withColumn(text, cut(F.col(text)))
    return found.withColumn("n_chars", F.length(text).cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else found


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list the findings of every document.

    ``base_sha256`` is the digest of the pattern findings, written ``kind:start:end`` and joined by
    commas; ``spans`` lists all findings in the same way.
    """
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    found = with_secrets(docs, fit(docs))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *[count(kind) for kind in KINDS[:3]],
        F.sha2(joined(F.filter("secrets", lambda s: s["kind"] != "model")), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"),
        count("model"),
    )
