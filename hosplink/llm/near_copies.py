"""Near-copies of texts: BagMinHash signatures, banding, then the exact overlap of shingles.

A text is the multiset of its runs of five words. Two texts are near-copies when the weighted
Jaccard similarity of their multisets (shared runs over all runs, repeats counted) is at least
0.8; groups follow such links transitively.

1. *Signatures.* Every run of words drives Poisson processes over its count: one process for the
   first occurrence and one for each doubling after it, whose points fall on a level and count
   only below the run's own count. Points are dealt to the signature's places and each place keeps
   the earliest. Two texts agree in a place with a probability equal to their similarity. A run
   stops as soon as its next point comes later than every place's, so a text costs about as many
   points as it has runs, whatever the signature's length.
2. *Bands.* Texts that agree in a whole band of places fall into one bucket. At 0.8 a pair misses
   all bands once in 20,000 pairs.
3. *Checks.* Copies of the same words are one text from here on. In every bucket each text is
   compared with the bucket's first; this settles large groups in linear work. Buckets that still
   hold texts of separate groups are compared in full, in blocks of bounded size whose pairs
   are counted inside a task and never become rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..session import written
from .tables import read, tied

RUN = 5
SIMILARITY = 0.8
BANDS, ROWS = 25, 5
PLACES = BANDS * ROWS
BLOCK = 256
BROADCAST_IDS = 1_000_000
WORDS_AT_ONCE = 1_000_000


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _unit(x: np.ndarray) -> np.ndarray:
    """Hashes as numbers above 0 and at most 1."""
    return ((x >> np.uint64(11)).astype(np.float64) + 1) / 2.0**53


def runs(word_hashes: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``text, run, count`` of every different run of words; a shorter text is one run."""
    lengths = np.array([len(w) for w in word_hashes], np.int64)
    flat = np.concatenate([*word_hashes, np.zeros(RUN, np.int64)]).astype(np.uint64)
    n = np.where(lengths > 0, np.maximum(lengths - RUN + 1, 1), 0)
    doc = np.repeat(np.arange(len(n)), n)
    at = np.arange(len(doc)) - np.repeat(np.cumsum(n) - n, n) + np.repeat(np.cumsum(lengths) - lengths, n)
    size = np.minimum(lengths, RUN)[doc]
    h = size.astype(np.uint64)
    for i in range(RUN):
        h = np.where(i < size, _mix(h * np.uint64(0x9E3779B97F4A7C15) + flat[at + i]), h)
    key = np.sort((doc.astype(np.uint64) << np.uint64(43)) | (h >> np.uint64(21)))
    first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]]) if len(key) else np.zeros(0, np.int64)
    count = np.diff(np.r_[first, len(key)])
    return (key[first] >> np.uint64(43)).astype(np.int64), key[first] & np.uint64((1 << 43) - 1), count


def signatures(text: np.ndarray, run: np.ndarray, count: np.ndarray, n_texts: int) -> np.ndarray:
    """The BagMinHash signature of each text, one row of ``PLACES`` numbers."""
    places_time = np.full(n_texts * PLACES, np.inf)
    places = np.zeros(n_texts * PLACES, np.uint64)
    doublings = np.ceil(np.log2(np.maximum(count, 1))).astype(np.int64) + 1
    at = np.repeat(np.arange(len(run)), doublings)
    level = np.arange(len(at)) - np.repeat(np.cumsum(doublings) - doublings, doublings)
    doc, weight = text[at], count[at]
    low = np.where(level > 0, 2.0 ** (level - 1), 0)
    span = np.maximum(low, 1)
    seed = _mix(run[at] * np.uint64(64) + level.astype(np.uint64))
    time = np.zeros(len(at))
    step = 0
    while len(doc):
        step += 1
        point = _mix(seed + np.uint64(step * 0x9E3779B97F4A7C15 % 2**64))
        time = time - np.log(_unit(_mix(point + np.uint64(1)))) / (span * PLACES)
        place = doc * PLACES + (_mix(point + np.uint64(2)) % np.uint64(PLACES)).astype(np.int64)
        counts = (low + span * _unit(_mix(point + np.uint64(3))) <= weight) & (time < places_time[place])
        late_first = np.flatnonzero(counts)[np.argsort(-time[counts], kind="stable")]
        places_time[place[late_first]] = time[late_first]
        places[place[late_first]] = point[late_first]
        last = places_time.reshape(n_texts, PLACES).max(1)
        on = time < last[doc]
        doc, weight, low, span, seed, time = (x[on] for x in (doc, weight, low, span, seed, time))
    return places.reshape(n_texts, PLACES)


def _portions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Cut batches where their words add up, so that long texts do not add up in memory."""
    for batch in batches:
        group = np.cumsum([len(w) for w in batch["_words"]]) // WORDS_AT_ONCE
        for _, part in batch.groupby(group, sort=False):
            yield part


def _banded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for part in _portions(batches):
        s = signatures(*runs(list(part["_words"])), len(part)).reshape(len(part), BANDS, ROWS)
        h = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(part), BANDS))
        for i in range(ROWS):
            h = _mix(h * np.uint64(0x9E3779B97F4A7C15) + s[:, :, i])
        yield pd.DataFrame({"id": part["id"], "copy": part["copy"], "bands": list(h.astype(np.int64))})


def _run_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each text's runs as a set: the second occurrence of a run is an element of its own."""
    for part in _portions(batches):
        text, run, count = runs(list(part["_words"]))
        nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        items = _mix(np.repeat(run, count) * np.uint64(0x9E3779B97F4A7C15) + nth.astype(np.uint64)).astype(np.int64)
        ends = np.searchsorted(np.repeat(text, count), np.arange(1, len(part)))
        yield pd.DataFrame({"id": part["id"], "runs": np.split(items, ends)})


def _links_in_block(members: pd.DataFrame) -> pd.DataFrame:
    """Links among the texts of a block that tie its groups together, one per text at most."""
    members = members.drop_duplicates("id").sort_values("id")
    ids, sets = members["id"].to_numpy(), list(members["runs"])
    size = np.array([len(s) for s in sets], "f4")
    _, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), size.astype(int))
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared = np.zeros((len(sets), len(sets)), "f4")
    for i in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, [i, i + 4096])
        has = np.zeros((len(sets), 4096), "f4")
        has[row[a:b], column[a:b] - i] = 1
        shared += has @ has.T
    near = shared >= np.float32(SIMILARITY) * (size[:, None] + size - shared) - 1e-3
    label = tied(near)
    joined = label != np.arange(len(sets))
    return pd.DataFrame({"a": ids[joined], "b": ids[label[joined]]})


def near_copy_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, group_id`` for every row: the smallest key among the text's near-copies.

    Words are runs of characters other than white space, in lower case. Texts of fewer than five
    words are compared as one run. Texts without a word (NULL, empty) are near-copies of nothing.
    Rows that repeat a key count as copies of each other's text. Keys must not be NULL; other
    columns are ignored.
    """
    word_list = F.filter(F.split(F.lower(F.col(text)), r"\s+"), lambda w: w != "")
    rows = docs.select(F.col(key).cast("long").alias("id"), word_list.alias("_list")).where(F.size("_list") > 0)
    rows = rows.select(
        "id",
        F.concat_ws("-", F.xxhash64("_list"), F.hash("_list"), F.size("_list")).alias("copy"),
        F.transform("_list", lambda w: F.xxhash64(w)).alias("_words"),
    )
    signed = written(rows.mapInPandas(_banded, "id long, copy string, bands array<long>"), "signatures")
    firsts = signed.groupBy("copy").agg(F.min("id").alias("id"))
    copies = signed.select("id", "copy").join(firsts.withColumnRenamed("id", "first"), "copy")
    banded = signed.join(firsts, ["id", "copy"], "left_semi").select("id", F.explode("bands").alias("band"))
    buckets = banded.groupBy("band").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    buckets = written(banded.join(buckets.where("first < last").drop("last"), "band").distinct(), "buckets")

    met = written(buckets.select("id").distinct(), "met")
    if met.count() <= BROADCAST_IDS:
        met = F.broadcast(met)
    sets = rows.select("id", "_words").join(met, "id", "left_semi").mapInPandas(_run_sets, "id long, runs array<long>")
    sets = written(sets, "runs")

    pairs = buckets.where("id > first").select("id", "first").distinct()
    shared = F.size(F.array_intersect("runs", "_runs"))
    with_first = (
        pairs.join(sets, "id")
        .join(sets.select(F.col("id").alias("first"), F.col("runs").alias("_runs")), "first")
        .where(shared >= SIMILARITY * (F.size("runs") + F.size("_runs") - shared))
        .select(F.col("id").alias("a"), F.col("first").alias("b"))
    )
    star = written(with_first, "links")
    label = connected_components(star)

    members = buckets.join(label.withColumnRenamed("node", "id"), "id", "left").select(
        "band", "id", F.coalesce("component", "id").alias("part")
    )
    open_buckets = (
        members.groupBy("band")
        .agg(F.min("part").alias("_low"), F.max("part").alias("_high"), F.count("*").alias("n"))
        .where("_low < _high and n > 2")
        .select("band", F.ceil(F.col("n") / BLOCK).alias("blocks"))
    )
    own = F.pmod(F.xxhash64("id"), F.col("blocks"))
    units = members.join(open_buckets, "band").select(
        "band", "id", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    )
    in_blocks = (
        units.select("band", "id", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
        .join(sets, "id")
        .groupBy("band", "i", "j")
        .applyInPandas(_links_in_block, "a long, b long")
    )
    groups = connected_components(star.unionByName(in_blocks)).select(F.col("node").alias("first"), "component")
    found = copies.join(groups, "first", "left").select("id", F.coalesce("component", "first").alias("_group"))
    found = found.groupBy("id").agg(F.min("_group").alias("_group"))
    return docs.select(F.col(key).alias("_key")).join(
        found, F.col("_key") == F.col("id"), "left"
    ).select(F.col("_key").alias(key), F.coalesce("_group", F.col("_key").cast("long")).alias("group_id"))


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its near-copy group and whether it is the one to keep."""
    groups = near_copy_groups(read(spark, data_dir, "documents"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("group_id"))
