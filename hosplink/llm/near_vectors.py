"""Near-duplicate embeddings, found with a forest of random-projection trees.

Every tree splits the vectors again and again at the median of a random direction. A vector within
``SPILL`` of a split goes to both sides, so two near vectors seldom part, and hardly ever in all
trees. Vectors of one leaf and one label are compared in blocks of bounded size. A block returns
how much weight each vector's links have and one link that ties it to its group, never the
pairs; a pair that shares several leaves counts in the first.

Copies of one vector are a single vector with a weight. The split points come from a bounded sample
(``SAMPLE`` vectors); every vector is sent through the trees.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..session import written
from .tables import read, tied, usable

SIMILARITY = 0.98
TREES = 4
SPILL = 0.035
SAMPLE = 20_000
LEAF = 2_000
BLOCK = 1_000


class Forest:
    """Random-projection trees over unit vectors; leaves have numbers that differ between trees."""

    def __init__(self, sample: np.ndarray, leaf: int, seed: int = 11):
        self.rng, self.trees, self.leaves = np.random.default_rng(seed), [], 0
        for _ in range(TREES):
            self.trees.append(self._grow(sample, max(leaf, 8)))

    def _grow(self, x: np.ndarray, leaf: int):
        if len(x) > leaf:
            direction = self.rng.standard_normal(x.shape[1])
            direction /= np.linalg.norm(direction)
            at = x @ direction
            cut = np.quantile(at, self.rng.uniform(0.4, 0.6))
            low = at < cut
            if 0 < low.sum() < len(x):
                return direction, cut, self._grow(x[low], leaf), self._grow(x[~low], leaf)
        self.leaves += 1
        return self.leaves

    def place(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``row, leaf`` for every leaf that a row of ``x`` reaches."""
        rows, leaves = [], []

        def go(node, at: np.ndarray) -> None:
            if isinstance(node, int):
                rows.append(at)
                leaves.append(np.full(len(at), node))
            elif len(at):
                side = x[at] @ node[0] - node[1]
                go(node[2], at[side < SPILL])
                go(node[3], at[side >= -SPILL])

        for tree in self.trees:
            go(tree, np.arange(len(x)))
        return np.concatenate(rows), np.concatenate(leaves)


def _unit(vectors: pd.Series) -> np.ndarray:
    x = np.stack(vectors.to_numpy()).astype(np.float64)
    x /= np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _links_in_block(block: pd.DataFrame) -> pd.DataFrame:
    """``id, links, to``: weight of the vectors linked to each one here, and one of its group."""
    block = block.sort_values("id")
    ids, weight, own = block["id"].to_numpy(), block["n"].to_numpy(), block["own"].to_numpy()
    x = _unit(block["vector"])
    near = x @ x.T >= SIMILARITY
    np.fill_diagonal(near, False)
    if block["i"].iloc[0] != block["j"].iloc[0]:
        near &= own[:, None] != own
    at = np.flatnonzero(near.any(1))
    if not len(at):
        return pd.DataFrame({"id": [], "links": [], "to": []}, dtype=np.int64)
    near, ids, weight = near[np.ix_(at, at)], ids[at], weight[at]
    leaf = block["leaf"].iloc[0]
    earlier = [set(x[x < leaf].tolist()) for x in block["leaves"].iloc[at]]
    column = {x: i for i, x in enumerate(sorted(set().union(*earlier)))}
    shared = np.zeros((len(at), len(column)), "f4")
    for i, s in enumerate(earlier):
        shared[i, [column[x] for x in s]] = 1
    near &= shared @ shared.T == 0
    return pd.DataFrame({"id": ids, "links": near @ weight, "to": ids[tied(near)]})


def near_vector_groups(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """``key, n_links, component_id`` for every row of ``vectors``.

    Rows with equal labels link where their cosine is at least 0.98. ``n_links`` counts the other
    rows linked directly, ``component_id`` is the smallest key reachable. Rows with a NULL label or a
    vector without a direction (NULL, empty, zero, NULL or non-finite components) link with
    nothing, nor do vectors of different lengths. Repeated rows count as copies of each other.
    """
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"), F.col(label).alias("label"))
    good = usable(F.col("vector")) & F.col("label").isNotNull()
    distinct = rows.where(good).groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("n"))
    distinct = written(distinct, "vectors")
    total = distinct.count()
    sample = distinct.select("id", "vector").orderBy(F.xxhash64("id")).limit(SAMPLE).toPandas()["vector"]
    forests = {}
    for size, part in sample.groupby(sample.map(len)):
        forests[size] = Forest(_unit(part), int(LEAF * len(sample) / total))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, part in batch.groupby(batch["vector"].map(len)):
                x = _unit(part["vector"])
                row, leaf = forests[size].place(x) if size in forests else (np.arange(len(x)), np.zeros(len(x), int))
                order = np.argsort(row, kind="stable")
                row, leaf = row[order], leaf[order]
                leaves = np.split(leaf, np.searchsorted(row, np.arange(1, len(x))))
                out = part.iloc[row].assign(leaf=leaf, size=size)
                out["leaves"] = [leaves[i] for i in row]
                yield out[["label", "vector", "id", "n", "leaf", "size", "leaves"]]

    kind = distinct.schema["label"].dataType.simpleString()
    element = distinct.schema["vector"].dataType.simpleString()
    placed = distinct.mapInPandas(
        place, f"label {kind}, vector {element}, id long, n long, leaf int, size int, leaves array<int>"
    )
    placed = written(placed, "leaves")
    spot = ["label", "size", "leaf"]
    blocks = placed.groupBy(*spot).agg(F.ceil(F.count("*") / BLOCK).alias("blocks"), F.count("*").alias("_n"))
    units = (
        placed.join(blocks.where("_n > 1"), spot)
        .withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("i", F.least("own", "other"))
        .withColumn("j", F.greatest("own", "other"))
        .select(*spot, "i", "j", "own", "id", "n", "vector", "leaves")
    )
    found = units.groupBy(*spot, "i", "j").applyInPandas(_links_in_block, "id long, links long, to long")
    found = written(found, "links")
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("to").alias("b")))
    weight = found.groupBy("id").agg(F.sum("links").alias("links"))
    known = (
        distinct.join(weight, "id", "left")
        .join(groups.withColumnRenamed("node", "id"), "id", "left")
        .select(
            "label", "vector", (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
    linked = rows.where(good).join(known, ["label", "vector"]).select("id", "n_links", "component_id")
    alone = rows.where(~good).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return linked.unionByName(alone).withColumnRenamed("id", key)


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding with its number of links, its group, and whether it is the one to keep."""
    groups = near_vector_groups(read(spark, data_dir, "embeddings"))
    return groups.withColumn("kept", F.col("vec_id") == F.col("component_id"))
