"""Find passages that repeat with a fixed period, as looping text does, and keep each loop once.

A run is a stretch of words in which every word equals the one a period before it, at least twice as
long as its smallest period and 12 words long, and which no neighbouring word extends.

Periods below 32 are found by comparing the words with themselves at each distance. Longer ones are
sought scale by scale, periods from P to 2P at a time: of the passages of P/2 words in each window of
P words, the one with the least hash is marked. A run repeats its windows at the distance of its
period, and so their marks. Pairs of equal marks at a distance within the scale are grown in both
directions as far as the words agree.

Passages with a short period of their own, P/8 words or less, are not marked, as each would equal very
many others. A run without any marks is then a short loop that breaks once and starts again; these
follow from pairs of short runs that touch. So every run is found, and no text is cut short.

Texts are read whole, many at a time, in portions of about a million characters. NULL texts have no
words. Words are separated by the white space of ASCII.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import portions, texts

SHORTEST = 12  # words in a run
SCANNED = 32  # periods below this are found by direct comparison
WORDS = re.compile(r"[^\x20\x09-\x0D]+")
RUNS = "array<struct<start: long, length: long, period: long>>"


def _extremes(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The least or greatest value of each window, from running ones within blocks of its width."""
    n = len(values)
    fill = np.full(-n % width, values[-1], values.dtype)
    blocks = np.concatenate([values, fill]).reshape(-1, width)
    to_right = pick.accumulate(blocks, axis=1).ravel()
    to_left = pick.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return pick(to_left[: n - width + 1], to_right[width - 1 : n])


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return h ^ (h >> np.uint64(29))


def _agree(x: np.ndarray, i: int, distance: int, step: int) -> int:
    """How many words from ``i`` on, going by ``step`` (1 or -1), equal those ``distance`` further right."""
    done, size = 0, 32
    while True:
        if step > 0:
            a = x[i + done : i + done + size]
            b = x[i + done + distance : i + done + distance + size]
        else:
            end = i - done + 1
            a = x[max(0, end - size) : end][::-1]
            b = x[max(0, end - size) + distance : end + distance][::-1]
        n = min(len(a), len(b))
        differ = np.flatnonzero(a[:n] != b[:n])
        if len(differ):
            return done + int(differ[0])
        done += n
        if n < size:
            return done
        size *= 2


class _Found(dict):
    """The smallest period found for each ``(start, length)``."""

    def add(self, start: int, matched: int, period: int) -> None:
        length = matched + period
        if length >= max(SHORTEST, 2 * period) and self.get((start, length), period) >= period:
            self[start, length] = period


def _scan(x: np.ndarray, found: _Found) -> None:
    for period in range(1, min(SCANNED, len(x))):
        breaks = np.flatnonzero(x[period:] != x[:-period])
        ends = np.concatenate([[-1], breaks, [len(x) - period]])
        long = np.flatnonzero(np.diff(ends) > max(SHORTEST - period, period))
        for start, end in zip(ends[long].tolist(), ends[long + 1].tolist(), strict=True):
            found.add(start + 1, end - start - 1, period)


def _pairs(marks: np.ndarray, hashes: np.ndarray, low: int, high: int) -> np.ndarray:
    """``distance, position`` of marks with equal hashes from ``low`` to ``high`` - 1 words apart."""
    order = np.lexsort((marks, hashes))
    at, value, out, ahead = marks[order], hashes[order], [], 1
    left = np.arange(len(at))
    while len(left := left[left + ahead < len(at)]):
        apart = at[left + ahead] - at[left]
        # Marks of one hash come in order, so once the next is too far, all later ones are.
        near = (value[left + ahead] == value[left]) & (apart < high)
        left, apart = left[near], apart[near]
        fits = apart >= low
        out.append(np.stack([apart[fits], at[left[fits]]], 1))
        ahead += 1
    pairs = np.concatenate(out) if out else np.zeros((0, 2), np.int64)
    return pairs[np.lexsort((pairs[:, 1], pairs[:, 0]))]


def _seeded(x: np.ndarray, scale: int, hashes: np.ndarray, within: np.ndarray, found: _Found) -> None:
    """Add the runs with periods from ``scale`` to twice that which repeat a mark.

    ``hashes`` are those of the passages of ``scale // 2`` words that begin at the places ``within``.
    """
    size = scale // 2
    value = hashes.copy()
    short = np.zeros(len(x) + 1, np.int32)
    for (start, length), period in found.items():
        if length >= size and period <= size // 4:
            short[start] += 1
            short[start + length - size + 1] -= 1
    none = np.uint64(2**64 - 1)
    value[np.cumsum(short)[within] > 0] = none
    window = size + 1
    if len(value) < window:
        return
    least = _extremes(value, window, np.minimum)
    edge = np.zeros(window - 1, np.uint64)
    marked = np.flatnonzero((_extremes(np.concatenate([edge, least, edge]), window, np.maximum) == value) & (value != none))
    reached = {}
    for distance, at in _pairs(within[marked], value[marked], scale, 2 * scale).tolist():
        if at < reached.get(distance, 0):
            continue
        ahead, back = _agree(x, at, distance, 1), _agree(x, at - 1, distance, -1) if at else 0
        reached[distance] = at + max(ahead, 1)
        found.add(at - back, ahead + back, distance)


def _restarted(x: np.ndarray, low: int, high: int, found: _Found) -> None:
    """Add the runs made of a loop that breaks once and starts again, for loops with periods in a range."""
    loops = sorted((p, start, start + length) for (start, length), p in found.items() if low <= p < high)
    for (p, a, b), (q, c, d) in zip(loops, loops[1:]):
        if p != q or c > b:
            continue
        # Where the first loop is in step with the beginning of the second.
        tail, begin = x[max(a, b - 2 * p) : b].tobytes(), x[c : c + p].tobytes()
        at = tail.find(begin)
        while at >= 0 and at % x.itemsize:
            at = tail.find(begin, at + 1)
        if at < 0:
            continue
        nearest = (c - max(a, b - 2 * p) - at // x.itemsize) % p or p
        for distance in range(nearest, min(b - a, d - c) + p, p):
            start, end = max(a, c - distance), min(b, d - distance)
            if end - start < distance:
                continue
            # Where both loops end at once, the words beyond may still agree.
            if start == a == c - distance and start:
                start -= _agree(x, start - 1, distance, -1)
            if end == b == d - distance:
                end += _agree(x, end, distance, 1)
            found.add(start, end - start, distance)


def find_runs(lines: list[list]) -> list[list[tuple[int, int, int]]]:
    """``start, length, period`` of every run in each list of words, by start, then period."""
    known: dict = {}
    lengths = np.array([len(words) for words in lines], np.int64)
    starts = np.cumsum(lengths + 1) - lengths - 1
    # One array for all lists; after each comes a number that occurs once.
    x = np.empty(int(lengths.sum()) + len(lines), np.int64)
    for i, (words, start) in enumerate(zip(lines, starts.tolist(), strict=True)):
        x[start : start + len(words)] = [known.setdefault(w, len(known)) for w in words]
        x[start + len(words)] = -1 - i
    found = _Found()
    if len(x):
        _scan(x, found)
    _restarted(x, 1, SCANNED, found)
    scale, size = SCANNED, 1
    hashes, within = _mix(x.astype(np.uint64) + np.uint64(1)), np.arange(len(x))
    while (lengths >= 2 * scale).any():
        # Only texts that can hold two such periods go on; their passages double until they fit the scale.
        keep = np.repeat(lengths >= 2 * scale, lengths + 1)[within]
        hashes, within = hashes[keep], within[keep]
        while size < scale // 2:
            hashes = _mix(hashes[: max(0, len(hashes) - size)] * np.uint64(3) + hashes[size:])
            within, size = within[: len(hashes)], 2 * size
        _seeded(x, scale, hashes, within, found)
        _restarted(x, scale, 2 * scale, found)
        scale *= 2
    runs = [[] for _ in lines]
    for (start, length), period in found.items():
        i = int(np.searchsorted(starts, start, side="right")) - 1
        runs[i].append((start - int(starts[i]), length, period))
    return [sorted(r, key=lambda run: (run[0], run[2])) for r in runs]


def without_repeats(words: list[str], runs: list[tuple[int, int, int]]) -> list[str]:
    """``words`` without those that a run contains after its first period."""
    dropped = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        dropped[start + period] += 1
        dropped[start + length] -= 1
    gone = np.cumsum(dropped[:-1]) > 0
    return [w for w, g in zip(words, gone.tolist(), strict=True) if not g] if runs else words


def with_runs(docs: DataFrame, text: str = "text", runs: str = "runs", collapsed: str = "collapsed") -> DataFrame:
    """``docs`` with every run of a text's words and the text with each loop kept once.

    Words of the collapsed text are joined by one space. Columns of ``docs`` with the new names are
    replaced.
    """

    @F.pandas_udf(f"runs {RUNS}, collapsed string")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values, out = texts(batch), []
            for i, j in portions(values, 1_000_000):
                split = [WORDS.findall(t) for t in values[i:j]]
                for words, found in zip(split, find_runs(split), strict=True):
                    out.append(([dict(zip(("start", "length", "period"), r, strict=True)) for r in found], " ".join(without_repeats(words, found))))
            yield pd.DataFrame(out, columns=["runs", "collapsed"])

    kept = [F.col(f"`{c}`") for c in docs.columns if c not in (runs, collapsed)]
    found = docs.select(*kept, search(F.col(text)).alias("_found_runs"))
    return found.select(*kept, F.col("_found_runs.runs").alias(runs), F.col("_found_runs.collapsed").alias(collapsed))


def run_report(docs: DataFrame) -> DataFrame:
    """For each of ``docs(doc_id, text)`` its number of runs, the longest one and digests.

    Ties for the longest run go to the smallest start, then period; without runs it is NULL.
    ``runs_sha256`` is the digest of all runs as lines, ``collapsed_sha256`` that of the text with
    each loop kept once.
    """
    found = with_runs(docs.select("doc_id", "text"))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("s"), (-r["period"]).alias("p"))))
    sums = found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        longest.alias("_top"),
        F.sha2(F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
    length, period = F.col("_top.length"), -F.col("_top.p")
    return sums.select(
        "doc_id",
        "n_runs",
        (-F.col("_top.s")).alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(length * 1000 / period).cast("long").alias("exponent_milli"),
        "runs_sha256",
        "collapsed_sha256",
    )
