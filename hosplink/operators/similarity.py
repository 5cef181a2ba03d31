"""Token-sort name similarity and exact best-match search without materialising all pairs.

Score of two names already in normal form (tokens sorted and joined with one space)::

    score = 200 * LCS(a, b) / (len(a) + len(b))      (100 when both are empty)

with LCS the longest common subsequence in code points.

Search runs in Spark groups: clients are split into buckets per block (a district, or one block
for a global search) and the registry side into tiles, so a hot block is spread over many tasks
and no task holds more than one tile of candidates. Inside a group, candidates are visited in
order of an upper bound on their score — the multiset overlap of characters bounds the LCS — and
the visit stops once no remaining candidate can beat (or tie earlier than) the result, so exact
LCS runs only on plausible candidates. Partial results per tile are merged with a grouped
reduction. The result is exact: every candidate is either scored or proved unable to matter.

Most names have a close match. ``close_pairs`` finds these with an ordinary join instead: two names
that score high enough share one of their rarest characters and are about as long.
"""

from __future__ import annotations

import heapq
import math
import sys
from collections import Counter

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# The grouped-map search ships by value, so executors need numpy and pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


# Clients per task and candidates per tile; both only shape the work, not the result.
CLIENTS_PER_BUCKET = 2_000
CANDIDATES_PER_TILE = 20_000


def lcs_length(a: str, b: str) -> int:
    """Length of the longest common subsequence, bit-parallel over the positions of ``a``."""
    if not a or not b:
        return 0
    masks: dict[str, int] = {}
    for i, ch in enumerate(a):
        masks[ch] = masks.get(ch, 0) | (1 << i)
    full = (1 << len(a)) - 1
    v = full
    for ch in b:
        u = v & masks.get(ch, 0)
        v = ((v + u) | (v - u)) & full
    return len(a) - bin(v).count("1")


def token_sort_score(a: str, b: str) -> float:
    """Score of two names in normal form."""
    total = len(a) + len(b)
    if total == 0:
        return 100.0
    return 200.0 * lcs_length(a, b) / total


class _Candidates:
    """Candidate names of one group, indexed by character for overlap bounds."""

    def __init__(self, norms: list[str]):
        self.norms = norms
        self.lengths = np.fromiter((len(s) for s in norms), dtype=np.int64, count=len(norms))
        postings: dict[str, tuple[list[int], list[int]]] = {}
        for row, s in enumerate(norms):
            for ch, n in Counter(s).items():
                p = postings.setdefault(ch, ([], []))
                p[0].append(row)
                p[1].append(n)
        self.postings = {ch: (np.asarray(r, dtype=np.int64), np.asarray(n, dtype=np.int64)) for ch, (r, n) in postings.items()}

    def overlap(self, name: str) -> np.ndarray:
        out = np.zeros(len(self.norms), dtype=np.int64)
        for ch, n in Counter(name).items():
            p = self.postings.get(ch)
            if p is not None:
                out[p[0]] += np.minimum(p[1], n)
        return out


def _by_bound(bound: np.ndarray, order: np.ndarray, first: int = 64):
    """Yield candidate rows by descending bound (ties by order), best chunk first.

    Each chunk is picked with ``argpartition`` and only the chunk is sorted, so a search that
    settles early costs time linear in the number of candidates instead of a full sort.
    """
    remaining = np.arange(bound.size)
    size = first
    while remaining.size:
        if remaining.size > size:
            part = np.argpartition(-bound[remaining], size - 1)
            chunk, remaining = remaining[part[:size]], remaining[part[size:]]
        else:
            chunk, remaining = remaining, remaining[:0]
        yield from chunk[np.lexsort((order[chunk], -bound[chunk]))]
        size *= 4


def _ranked(name: str, cands: _Candidates, order: np.ndarray, k: int) -> list[tuple[int, int, int]]:
    """Top ``k`` candidates as ``(lcs, total_length, row)``, best score first, ties by order.

    Scores are ``lcs / total`` as correctly rounded doubles, so equal fractions compare equal.
    Candidates are visited by descending upper bound; the visit stops once the bound falls below
    the weakest kept score (every later candidate is bounded lower still), and a candidate tied
    with it but later in order is skipped.
    """
    la = len(name)
    totals = cands.lengths + la
    bound_lcs = np.minimum(cands.overlap(name), np.minimum(cands.lengths, la))
    bound = np.where(totals == 0, 1.0, bound_lcs / np.maximum(totals, 1))
    top: list[tuple] = []  # min-heap: weakest = lowest score, then latest order
    for row in _by_bound(bound, order):
        if len(top) == k:
            w_score, w_neg_order = top[0][0], top[0][1]
            if bound[row] < w_score:
                break
            if bound[row] == w_score and -order[row] < w_neg_order:
                continue
        total = int(totals[row])
        lcs = lcs_length(name, cands.norms[row]) if total else 0
        score = 1.0 if total == 0 else lcs / total
        entry = (score, -int(order[row]), lcs, total, int(row))
        if len(top) < k:
            heapq.heappush(top, entry)
        elif entry[:2] > top[0][:2]:
            heapq.heapreplace(top, entry)
    top.sort(key=lambda e: (-e[0], -e[1]))
    return [(e[2], e[3], e[4]) for e in top]


def _score(lcs: int, total: int) -> float:
    return 100.0 if total == 0 else 200.0 * lcs / total


def _rarest(names: pd.Series, seen: dict[str, int], score: float) -> pd.Series:
    """The characters of each name that one scoring ``score`` (0 to 1) with it must share one of.

    The n-th occurrence of a character counts as one of its own, so shared characters bound the LCS.
    A partner has at least ``length * score / (2 - score)`` of the characters in common. Without the
    rarest ones, one more than it may lack, too few would be left.
    """

    def pick(name: str) -> list[str]:
        times: Counter = Counter()
        marked = []
        for ch in name:
            times[ch] += 1
            marked.append((seen.get(ch, 0), ch, times[ch]))
        # A little less than the exact bound, against rounding.
        shared = math.ceil(len(name) * score / (2 - score) - 1e-9)
        return [f"{ch}{n}" for _, ch, n in sorted(marked)[: len(name) - shared + 1]]

    return names.map(pick)


def close_pairs(left: DataFrame, right: DataFrame, score: float) -> DataFrame:
    """Every pair of names that scores at least ``score`` (above 0, up to 100), from ``left(left_norm)``
    and ``right(right_norm)``; names must be distinct. Returns ``left_norm, right_norm, score``.

    Characters are ordered by how many right names hold them; there are no more of them than Unicode has.
    """
    letters = right.select(F.explode(F.array_distinct(F.split("right_norm", ""))).alias("c")).groupBy("c").count()
    seen = {r["c"]: r["count"] for r in letters.collect()}
    part = score / 100

    @F.pandas_udf("array<string>")
    def rarest(names: pd.Series) -> pd.Series:
        return _rarest(names, seen, part)

    @F.pandas_udf("double")
    def scored(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([token_sort_score(x, y) for x, y in zip(a, b, strict=True)], dtype=float)

    a = left.select("left_norm", F.explode(rarest("left_norm")).alias("_c"))
    b = right.select("right_norm", F.explode(rarest("right_norm")).alias("_of"))
    shorter, longer = F.least(F.length("left_norm"), F.length("right_norm")), F.greatest(F.length("left_norm"), F.length("right_norm"))
    pairs = a.join(b, (F.col("_c") == F.col("_of")) & (longer * F.lit(part) <= shorter * F.lit(2 - part) + F.lit(1e-9)))
    pairs = pairs.select("left_norm", "right_norm").distinct()
    return pairs.withColumn("score", scored("left_norm", "right_norm")).where(F.col("score") >= score)


def _group_search(k: int):
    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        cols = ["left_id", "right_id", "right_order", "score", "lcs", "total"]
        if left.empty or right.empty:
            return pd.DataFrame({c: pd.Series(dtype=t) for c, t in zip(cols, ["str", "str", "int64", "float64", "int64", "int64"])})
        right = right.sort_values("right_order", kind="stable").reset_index(drop=True)
        cands = _Candidates(right["right_norm"].tolist())
        order = right["right_order"].to_numpy(dtype=np.int64)
        out: dict[str, list] = {c: [] for c in cols}
        for left_id, name in zip(left["left_id"], left["left_norm"]):
            for lcs, total, row in _ranked(name, cands, order, k):
                out["left_id"].append(left_id)
                out["right_id"].append(right["right_id"].iat[row])
                out["right_order"].append(int(order[row]))
                out["score"].append(_score(lcs, total))
                out["lcs"].append(lcs)
                out["total"].append(total)
        return pd.DataFrame(out)

    return search


_RESULT_SCHEMA = "left_id string, right_id string, right_order bigint, score double, lcs bigint, total bigint"


def top_matches(left: DataFrame, right: DataFrame, k: int = 1, block: bool = False) -> DataFrame:
    """Top-k right rows per left row by token-sort score, ties to the smaller ``right_order``.

    ``left``: ``left_id, left_norm`` (and ``block`` when blocking). ``right``: ``right_id,
    right_norm, right_order`` (and ``block``). ``right_order`` must be unique. Returns
    ``left_id, right_id, right_order, score, rank``; left rows whose block has no right rows
    get nothing.
    """
    # Tiles spread the work; the right side is copied only where one task would get too many left rows.
    def buckets_for(n):
        return F.greatest(F.lit(1), F.ceil(n / F.lit(CLIENTS_PER_BUCKET))).cast("int")

    def tiles_for(n):
        return F.greatest(F.lit(1), F.ceil(n / F.lit(CANDIDATES_PER_TILE))).cast("int")

    if block:
        left_sizes = left.groupBy("block").agg(F.count(F.lit(1)).alias("_nl"))
        right_sizes = right.groupBy("block").agg(F.count(F.lit(1)).alias("_nr"))
        shape = left_sizes.join(right_sizes, on="block").select(
            "block", buckets_for(F.col("_nl")).alias("_buckets"), tiles_for(F.col("_nr")).alias("_tiles")
        )
        left = left.join(shape, on="block")
        right = right.join(shape, on="block")
    else:
        # One block: its two sizes are scalars, so the shape is a pair of literals.
        n_left, n_right = left.count(), right.count()
        if n_left == 0 or n_right == 0:
            return left.sparkSession.createDataFrame([], _RESULT_SCHEMA + ", rank int").drop("lcs", "total")
        left = left.select(
            "*", F.lit("").alias("block"), buckets_for(F.lit(n_left)).alias("_buckets"), tiles_for(F.lit(n_right)).alias("_tiles")
        )
        right = right.select(
            "*", F.lit("").alias("block"), buckets_for(F.lit(n_left)).alias("_buckets"), tiles_for(F.lit(n_right)).alias("_tiles")
        )
    # Left rows: one bucket by hash, copied to every tile of their block.
    lk = left.select(
        "block",
        F.pmod(F.xxhash64("left_id"), F.col("_buckets")).cast("int").alias("_bucket"),
        F.explode(F.sequence(F.lit(0), F.col("_tiles") - 1)).alias("_tile"),
        "left_id",
        "left_norm",
    )
    # Right rows: one tile by hash, copied to every bucket of their block.
    rk = right.select(
        "block",
        F.explode(F.sequence(F.lit(0), F.col("_buckets") - 1)).alias("_bucket"),
        F.pmod(F.xxhash64("right_id", "right_order"), F.col("_tiles")).cast("int").alias("_tile"),
        "right_id",
        "right_norm",
        "right_order",
    )
    keys = ["block", "_bucket", "_tile"]
    partial = (
        lk.groupBy(*keys)
        .cogroup(rk.groupBy(*keys))
        .applyInPandas(_group_search(k), _RESULT_SCHEMA)
    )
    # Merge per-tile results: at most k x tiles rows per left row.
    ranking = Window.partitionBy("left_id").orderBy(F.col("score").desc(), F.col("right_order").asc())
    return (
        partial.withColumn("rank", F.row_number().over(ranking))
        .where(F.col("rank") <= k)
        .select("left_id", "right_id", "right_order", "score", F.col("rank").cast("int"))
    )
