"""Small helpers shared by the operators of this package."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MARKS = 1 << 25


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fold(key: str, folds: int) -> F.Column:
    """The fold of a row: crc32 of its key as text, modulo ``folds``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def likely_among(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """``rows`` without most of those whose ``key`` is not in ``keys``, so that a join with ``keys`` moves fewer.

    No row with a key in ``keys`` is lost. Keys are marked by a hash in 64-bit words, about a byte a key,
    which go to every task; above ``MARKS`` marks more of the other rows stay.
    """
    marks = min(MARKS, 1 << max(10, (8 * keys.count()).bit_length()))
    slot = F.pmod(F.xxhash64(key), F.lit(marks))
    bit = F.expr("shiftleft(1L, cast(_slot % 64 as int))")
    word = F.floor(F.col("_slot") / 64)
    marked = keys.select(slot.alias("_slot")).groupBy(word.alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    found = rows.withColumn("_slot", slot).join(F.broadcast(marked), word == F.col("_word"))
    return found.where(F.col("_bits").bitwiseAND(bit) != 0).select(*rows.columns)


class Ids(dict):
    """Numbers strings in order of first sight and describes new ones in bulk.

    ``describe`` gets a list of new strings and returns one array row for each; ``rows`` holds
    them all. The store is emptied between batches once it has ``limit`` entries, so its memory
    is bounded and results do not depend on what it holds.
    """

    def __init__(self, describe: Callable[[list[str]], np.ndarray], limit: int = 300_000):
        super().__init__()
        self.describe, self.limit, self.rows = describe, limit, None

    def __missing__(self, key: str) -> int:
        self[key] = n = len(self)
        return n

    def number(self, strings: list[str]) -> np.ndarray:
        if len(self) > self.limit:
            self.clear()
            self.rows = None
        known = len(self)
        ids = np.fromiter(map(self.__getitem__, strings), np.int64, len(strings))
        if len(self) > known:
            new = self.describe(list(self)[known:] if known else list(self))
            self.rows = new if self.rows is None else np.concatenate([self.rows, new])
        return ids


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def adam_step(params: dict, grads: dict, state: dict, rate: float) -> None:
    """One update of every array in ``params`` in place."""
    state["t"] = t = state.get("t", 0) + 1
    for k, g in grads.items():
        m, v = state.get(k) or (np.zeros_like(g), np.zeros_like(g))
        m += 0.1 * (g - m)
        v += 0.001 * (g * g - v)
        state[k] = m, v
        params[k] -= rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)


def averaged(rows: DataFrame, params: dict, learn: Callable[[dict, Iterator[pd.DataFrame]], int]) -> dict:
    """``params`` after every partition of ``rows`` has taught a copy of them: the copies' average.

    ``learn`` changes its copy in place and returns how much it has read, which is the copy's weight.
    """
    size = 8192

    def teach(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = {k: v.copy() for k, v in params.items()}
        n = learn(own, batches)
        if n:
            flat = np.concatenate([own[k].ravel() for k in params]).astype("f4")
            parts = range(0, len(flat), size)
            yield pd.DataFrame({"part": list(parts), "n": n, "numbers": [flat[i : i + size].tobytes() for i in parts]})

    def mean(copies: pd.DataFrame) -> pd.DataFrame:
        copies = copies.sort_values(["n", "numbers"])  # sums do not depend on who came first
        total = sum(n * np.frombuffer(x, "f4").astype(float) for n, x in zip(copies["n"], copies["numbers"], strict=True))
        return pd.DataFrame({"part": copies["part"].iloc[:1], "numbers": [(total / copies["n"].sum()).astype("f4").tobytes()]})

    taught = rows.mapInPandas(teach, "part long, n long, numbers binary")
    found = taught.groupBy("part").applyInPandas(mean, "part long, numbers binary").toPandas().sort_values("part")
    if found.empty:
        return params
    ends = np.cumsum([v.size for v in params.values()])
    flat = np.split(np.frombuffer(b"".join(found["numbers"]), "f4").copy(), ends[:-1])
    return {k: x.reshape(v.shape) for (k, v), x in zip(params.items(), flat, strict=True)}


def add_rows(ids: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """Sum ``rows`` that share an id into an array of ``size`` rows."""
    out = np.zeros((size, rows.shape[1]), rows.dtype)
    order = np.argsort(ids, kind="stable")
    at = ids[order]
    if len(at):
        first = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
        out[at[first]] = np.add.reduceat(rows[order], first, axis=0)
    return out


def platt(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """``a, b`` so that sigmoid(a x + b) fits labels ``y``: Newton steps, halved until they help.

    A weak pull of ``a`` towards 1 and ``b`` towards 0 keeps the fit finite on separable rows.
    """
    inputs = np.stack([x, np.ones_like(x)], 1)
    start = np.array([1.0, 0.0])

    def loss(ab: np.ndarray) -> float:
        m = inputs @ ab
        return float((weight * (np.logaddexp(0, m) - y * m)).sum() + 0.5 * ((ab - start) ** 2).sum())

    ab = start.copy()
    for _ in range(30):
        p = sigmoid(inputs @ ab)
        g = inputs.T @ (weight * (p - y)) + (ab - start)
        step = np.linalg.solve((inputs * (weight * p * (1 - p))[:, None]).T @ inputs + np.eye(2), g)
        while loss(ab - step) > loss(ab) and np.abs(step).max() > 1e-6:
            step /= 2
        ab = ab - step
    return float(max(ab[0], 0.05)), float(ab[1])


def texts(batch: pd.Series) -> list[str]:
    """The texts of a column, NULL as the empty text."""
    return [x if isinstance(x, str) else "" for x in batch]


def portions(values: list[str], chars: int = 4_000_000) -> list[tuple[int, int]]:
    """Runs of texts with about ``chars`` characters together; a longer text is a run of its own."""
    ends, total = [], 0
    for i, t in enumerate(values, 1):
        total += len(t)
        if total >= chars:
            ends.append(i)
            total = 0
    ends = [*ends, len(values)] if not ends or ends[-1] < len(values) else ends
    return list(zip([0, *ends[:-1]], ends, strict=True)) if values else []


def usable(vector: F.Column) -> F.Column:
    """Whether a vector has a direction: not NULL or zero, no NULL or non-finite component."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def tied(near: np.ndarray) -> np.ndarray:
    """The smallest index that each row of a symmetric link matrix can reach."""
    label = np.arange(len(near))
    while True:
        new = np.minimum(label, np.where(near, label, len(near)).min(1, initial=len(near)))
        new = new[new]
        if (new == label).all():
            return label
        label = new
