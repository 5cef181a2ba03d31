"""Nearest vectors by inner product, from balanced posting lists.

Vectors are lifted by one component so that the largest inner product becomes the smallest distance.
A bounded sample is halved again and again into equal parts, whose means are the centroids of the
posting lists. Every vector goes to its nearest centroid, and one near a boundary also to the
others whose distance is close to that. Centroids are found by walking a graph that links each
centroid to its neighbours. How many of its nearest lists a query reads is measured: ``TRIED`` queries are
compared with all rows, and the number is the smallest that finds ``RECALL`` of their true neighbours.
Each list is compared in blocks of bounded size; a block returns its best few.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import written
from .tables import read, usable

NEAREST = 20
SAMPLE = 20_000
LIST = 1_000
COPIES, COPY_RATIO = 3, 1.03
TRIED, RECALL = 200, 0.96
NEIGHBOURS, ENTRIES = 24, 32
BLOCK = 4_000
ROWS = 500


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


def _halve(x: np.ndarray, parts: int, rng: np.random.Generator) -> list[np.ndarray]:
    """Means of ``parts`` equally large parts of ``x``, a power of two."""
    if parts == 1 or len(x) < 2:
        return [x.mean(0)]
    a, b = x[rng.choice(len(x), 2, replace=False)]
    for _ in range(6):
        side = x @ (b - a)
        order = np.argsort(side, kind="stable")
        low, high = x[order[: len(x) // 2]], x[order[len(x) // 2 :]]
        a, b = low.mean(0), high.mean(0)
    return _halve(low, parts // 2, rng) + _halve(high, parts // 2, rng)


class PostingLists:
    """Centroids of the lists, and the graph that finds them."""

    def __init__(self, sample: np.ndarray, longest: float, total: int, seed: int = 13):
        rng = np.random.default_rng(seed)
        self.longest = longest
        parts = min(total // LIST, len(sample) // 8)
        self.centroids = np.array(_halve(self.lift(sample), 1 << max(0, parts.bit_length() - 1), rng))
        self.norms = (self.centroids**2).sum(1)
        apart = self.norms - 2 * self.centroids @ self.centroids.T
        self.graph = np.argsort(apart, 1, kind="stable")[:, : NEIGHBOURS + 1]
        self.entries = rng.permutation(len(self.centroids))[:ENTRIES]

    def lift(self, x: np.ndarray) -> np.ndarray:
        x = x / self.longest
        return np.concatenate([x, np.sqrt(np.maximum(0, 1 - (x**2).sum(1, keepdims=True)))], 1)

    def nearest(self, x: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``n`` nearest centroids of each row and their distances.

        The walk starts at fixed entries and keeps the nearest centroids met so far, at least eight;
        it looks at their neighbours until no nearer one turns up. Where it would meet most centroids
        anyway, all are compared at once.
        """
        beam = min(max(n, 8), len(self.centroids))
        if beam * NEIGHBOURS >= len(self.centroids):
            d = np.maximum(0, self.norms - 2 * x @ self.centroids.T + 1)
            best = np.argsort(d, 1, kind="stable")[:, :n]
            return best, np.sqrt(np.take_along_axis(d, best, 1))
        found = np.broadcast_to(self.entries, (len(x), len(self.entries)))
        while True:
            reach = np.sort(np.concatenate([found, self.graph[found].reshape(len(x), -1)], 1), 1)
            again = np.concatenate([np.zeros((len(x), 1), bool), reach[:, 1:] == reach[:, :-1]], 1)
            d = np.full(reach.shape, np.inf)
            row, at = np.nonzero(~again)
            met = reach[row, at]
            d[row, at] = np.maximum(0, self.norms[met] - 2 * np.einsum("ij,ij->i", x[row], self.centroids[met]) + 1)
            best = np.argsort(d, 1, kind="stable")[:, :beam]
            new = np.take_along_axis(reach, best, 1)
            if new.shape == found.shape and (new == found).all():
                return new[:, :n], np.sqrt(np.take_along_axis(d, best, 1)[:, :n])
            found = new

    def choose(self, x: np.ndarray, n: int, ratio: float) -> tuple[np.ndarray, np.ndarray]:
        """``row, list`` of the lists within ``ratio`` of each row's nearest, ``n`` at most."""
        lists, d = self.nearest(x, n)
        row, at = np.nonzero((d <= ratio * d[:, :1] + 1e-9) & np.isfinite(d))
        return row, lists[row, at]


def _direction(x: np.ndarray) -> np.ndarray:
    """Queries as points among the lifted vectors."""
    return np.pad(x / np.linalg.norm(x, axis=1, keepdims=True), ((0, 0), (0, 1)))


def _per_row(row: np.ndarray, lists: np.ndarray, n: int) -> list[np.ndarray]:
    return np.split(lists.astype(np.int32), np.cumsum(np.bincount(row, minlength=n))[:-1])


def lists_to_read(rows: DataFrame, index: PostingLists) -> int:
    """The number of lists in which ``TRIED`` queries find ``RECALL`` of their nearest rows."""
    tried = rows.where("asks").select("id", "vector").orderBy(F.xxhash64("id"), "id").limit(TRIED).toPandas()
    if not len(tried):
        return 1
    q_ids, q = tried["id"].to_numpy(), _matrix(tried["vector"])
    order = index.nearest(_direction(q), len(index.centroids))[0]
    place = np.argsort(order, 1) + 1

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = pd.DataFrame(columns=["query", "less", "id", "vector"], dtype=object)
        for batch in batches:
            for i in range(0, len(batch), 4 * ROWS):
                part = batch.iloc[i : i + 4 * ROWS]
                ids = part["id"].to_numpy()
                less = -(q @ _matrix(part["vector"]).T)
                less[q_ids[:, None] == ids] = np.inf
                at = np.lexsort((np.broadcast_to(ids, less.shape), less), 1)[:, :NEAREST]
                query = np.repeat(np.arange(len(q)), at.shape[1])
                new = part.iloc[at.ravel()].assign(query=query, less=less[query, at.ravel()])
                new = new[new["less"] < np.inf]
                best = pd.concat([best, new]) if len(best) else new
                best = best.sort_values(["query", "less", "id"]).groupby("query").head(NEAREST)
        yield best[["query", "less", "id", "vector"]]

    element = rows.schema["vector"].dataType.simpleString()
    found = rows.select("id", "vector").mapInPandas(compare, f"query int, less double, id long, vector {element}")
    first = F.slice(F.array_sort(F.collect_list(F.struct("less", "id", "vector"))), 1, NEAREST)
    near = found.groupBy("query").agg(first.alias("found")).select("query", F.explode("found.vector").alias("vector")).toPandas()
    if not len(near):
        return 1
    row, lists = index.choose(index.lift(_matrix(near["vector"])), COPIES, COPY_RATIO)
    holders = _per_row(row, lists, len(near))
    needs = [place[k, at].min() for k, at in zip(near["query"], holders, strict=True)]
    return int(np.quantile(needs, RECALL, method="higher"))


def _best_in_block(block: pd.DataFrame) -> pd.DataFrame:
    asks = block["asks"].to_numpy()
    if asks.all() or not asks.any():
        return pd.DataFrame(columns=["query_id", "found"], dtype=object)
    q_ids, ids = block["id"].to_numpy()[asks], block["id"].to_numpy()[~asks]
    q, x = _matrix(block["vector"][asks]), _matrix(block["vector"][~asks])
    out = []
    for i in range(0, len(q), 256):
        close = q[i : i + 256] @ x.T
        close[q_ids[i : i + 256, None] == ids] = -np.inf
        k = min(NEAREST, len(ids))
        least = np.partition(close, len(ids) - k, 1)[:, len(ids) - k]
        for row, query, floor in zip(close, range(i, i + len(close)), least, strict=True):
            at = np.flatnonzero((row >= floor - 1e-9 * max(1.0, abs(floor))) & (row > -np.inf)) if floor > -np.inf else np.flatnonzero(row > -np.inf)
            score = (x[at] * q[query]).sum(1)  # the same sum in every block, unlike a matrix product
            best = np.lexsort((ids[at], -score))[:NEAREST]
            out.append((q_ids[query], [(-s, v) for s, v in zip(score[best].tolist(), ids[at][best].tolist(), strict=True)]))
    return pd.DataFrame(out, columns=["query_id", "found"])


def nearest_vectors(vectors: DataFrame, asks: str, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``NEAREST`` rows of the largest inner product with
    each row for which the SQL condition ``asks`` holds, itself left out.

    Ties go to the smaller key. Vectors without a direction (NULL, empty, zero, NULL or
    non-finite components) neither ask nor are found, nor do those of another length than
    most of the sample have. Repeated rows are one row.
    """
    rows = vectors.where(usable(F.col(vector))).select(
        F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"), F.expr(asks).alias("asks")
    ).dropDuplicates(["id", "vector"])
    rows = written(rows, "vectors")
    sample = rows.select("id", "vector").orderBy(F.xxhash64("id"), "id").limit(SAMPLE).toPandas()["vector"]
    schema = "query_id long, rank int, vec_id long, score double"
    if not len(sample):
        return vectors.sparkSession.createDataFrame([], schema)
    size = int(sample.map(len).mode()[0])
    rows = rows.where(F.size("vector") == size)
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))
    total, longest = rows.agg(F.count("*"), F.max(length)).first()
    index = PostingLists(_matrix(sample[sample.map(len) == size]), longest * (1 + 1e-9), total)
    lists_read = lists_to_read(rows, index)

    def post(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = _matrix(batch["vector"])
            for i in range(0, len(x), ROWS):
                part, lifted = batch.iloc[i : i + ROWS], index.lift(x[i : i + ROWS])
                row, at = index.choose(lifted, COPIES, COPY_RATIO)
                yield part.assign(lists=_per_row(row, at, len(part)), asks=False)
                query = np.flatnonzero(part["asks"].fillna(False).to_numpy(bool))
                if len(query):
                    lists = index.nearest(_direction(x[i : i + ROWS][query]), lists_read)[0]
                    yield part.iloc[query].assign(lists=list(lists.astype(np.int32)), asks=True)

    element = rows.schema["vector"].dataType.simpleString()
    posted = written(rows.mapInPandas(post, f"id long, vector {element}, asks boolean, lists array<int>"), "lists")
    posted = posted.withColumn("list", F.explode("lists")).drop("lists")
    blocks = posted.groupBy("list").agg(
        F.ceil(F.count_if(~F.col("asks")) / BLOCK).alias("blocks"), F.ceil(F.count_if("asks") / BLOCK).alias("ask_blocks")
    )
    dealt = posted.join(blocks, "list")
    part = F.xxhash64("id")
    every = lambda n: F.sequence(F.lit(0), F.greatest(F.col(n), F.lit(1)) - 1)
    units = dealt.where("asks").withColumn("a", F.pmod(part, F.greatest("ask_blocks", F.lit(1)))).withColumn("b", F.explode(every("blocks")))
    units = units.unionByName(
        dealt.where("not asks").withColumn("b", F.pmod(part, F.greatest("blocks", F.lit(1)))).withColumn("a", F.explode(every("ask_blocks")))
    )
    found = units.select("list", "a", "b", "id", "vector", "asks").groupBy("list", "a", "b").applyInPandas(
        _best_in_block, "query_id long, found array<struct<less:double,vec_id:long>>"
    )
    # A vector kept in several lists is found several times, side by side once sorted.
    met = found.groupBy("query_id").agg(F.array_sort(F.flatten(F.collect_list("found"))).alias("met"))
    new = lambda x, i: (i == 0) | (x["vec_id"] != F.get("met", i - 1)["vec_id"])
    best = met.select("query_id", F.slice(F.filter("met", new), 1, NEAREST).alias("found"))
    ranked = best.select("query_id", F.posexplode("found").alias("rank", "one"))
    return ranked.select("query_id", (F.col("rank") + 1).alias("rank"), "one.vec_id", (-F.col("one.less")).alias("score"))


def search_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest_vectors(read(spark, data_dir, "embeddings"), asks="vec_id % 20 = 0")
