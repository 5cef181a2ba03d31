"""Repair conversations whose turns are missing, repeated, cut off or given to the wrong role.

A sound conversation opens with one system turn or none, then user and assistant answer each other,
the assistant last. Each row is kept (free), given the role its place needs (3), or deleted (4);
an empty turn can be inserted anywhere (3). Blank and repeated rows must go, and a row that breaks
off costs 3 more unless it goes. ``K``, ``R``, ``D`` and ``I`` spell the cheapest edits; of equally
cheap ones the alphabetically first is taken.

What the rest of a conversation costs depends only on the roles and faults of its remaining rows. So
every conversation is written as a word of such signs, and the words are read from their ends as
paths of one automaton, in which equal endings are the same nodes. Words sorted from the end visit
each node once: its cheapest edits from every state of the grammar are worked out then, for all
conversations that share it. A task holds only the nodes of the word it is reading.

Rows are ordered by turn, NULL first, then by role and text: texts by their first 64 characters, then
by digest. NULL roles and texts are empty ones; an unknown role fits no place and is changed or
deleted. Rows with a NULL conversation id form one conversation. The order of a conversation is read
row by row in one task, however long it is, without holding its texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import written

KEEP, REROLE, DELETE, INSERT = 0, 3, 4, 3
TRUNCATED = 3  # added for a row that breaks off and is not deleted

# The grammar's states: at the start, after system, after user, after assistant.
ACCEPTS = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
ENDS = (0, 3)
# The role that changed and inserted rows take in each state.
FILLER = ("user", "user", "assistant", "user")

# One sign for each row: what its role begins with, by its fault.
FAULTS = {"none": "sua?", "truncated": "SUA!", "blank": "bcde", "duplicate": "ghij"}

_CONTENT = r"[^\x20\x09-\x0D]"
_ORDER = ("turn", "role", "_head", "_digest")
COUNTS = "gaps long, blank long, duplicate long, truncated long, illegal long"


def _ordered_rows(rows: DataFrame) -> DataFrame:
    clean = rows.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    return clean.withColumns({"_head": F.substring("text", 1, 64), "_digest": F.unhex(F.md5("text"))})


def _with_signs(rows: DataFrame) -> DataFrame:
    """Ordered rows without their texts, each with the sign of its role and first fault."""
    text = F.col("text")
    blank = ~text.rlike(_CONTENT)
    breaks_off = ~text.rlike(r"[.!?][\x20\x09-\x0D]*\z")
    narrow = rows.select("conv_id", *_ORDER, blank.alias("_blank"), breaks_off.alias("_cut"))
    nth = F.row_number().over(Window.partitionBy("conv_id", "role", "_digest").orderBy("turn"))
    initial = F.position(F.substring("role", 1, 1), F.lit("sua"))
    place = F.when((F.col("role") == "") | (initial == 0), 4).otherwise(initial)
    signs = (
        F.when(F.col("_blank"), FAULTS["blank"])
        .when(F.col("_nth") > 1, FAULTS["duplicate"])
        .when(F.col("_cut"), FAULTS["truncated"])
        .otherwise(FAULTS["none"])
    )
    return narrow.withColumn("_nth", nth).select("conv_id", *_ORDER, "_nth", signs.substr(place, F.lit(1)).alias("_sign"))


def _runs(ids: pa.Array) -> list[tuple[int, int]]:
    """Where runs of equal ids begin and end."""
    codes = ids.dictionary_encode(null_encoding="encode").indices.to_numpy(zero_copy_only=False)
    starts = np.flatnonzero(np.r_[True, codes[1:] != codes[:-1]])
    return list(zip(starts.tolist(), [*starts[1:].tolist(), len(codes)], strict=True))


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation: its signs in order and the gaps in its turns."""

    def finished():
        ids, signs, gaps = zip(*done, strict=True)
        return pa.RecordBatch.from_arrays(
            [pa.concat_arrays(ids), pa.array(["".join(s) for s in signs], pa.string()), pa.array(gaps, pa.int64())],
            ["conv_id", "signs", "gaps"],
        )

    open_id, signs, first, last, distinct, done = None, [], None, None, 0, []

    def close():
        done.append((open_id, signs, 0 if first is None else last - first + 1 - distinct))

    for batch in batches:
        if not batch.num_rows:
            continue
        ids, turns, sign = batch["conv_id"], batch["turn"].to_pylist(), batch["_sign"].to_pylist()
        for i, j in _runs(ids):
            if open_id is None or ids[i] != open_id[0]:
                if open_id is not None:
                    close()
                open_id, signs, first, last, distinct = ids.slice(i, 1), [], None, None, 0
            signs.append("".join(sign[i:j]))
            seen = sorted({t for t in turns[i:j] if t is not None})
            if seen:
                distinct += len(seen) - (seen[0] == last)
                first, last = seen[0] if first is None else first, seen[-1]
        if done:
            yield finished()
            done = []
    if open_id is not None:
        close()
        yield finished()


def _with_inserts(best: list[tuple]) -> list[tuple]:
    """Let an inserted turn lead to a cheaper state; two in a row would only lead back after a user."""
    step = lambda state, to: min(best[state], (INSERT + best[to][0], "I", to))
    best[2], best[3] = step(2, 3), step(3, 2)
    best[0], best[1] = step(0, 2), step(1, 2)
    return best


def end_node() -> list[tuple]:
    """Cost, first edit and next state from each state where no row is left."""
    return _with_inserts([(0, "", s) if s in ENDS else (float("inf"), "", s) for s in range(4)])


def node(sign: str, rest: list[tuple]) -> list[tuple]:
    """The same where a row with ``sign`` comes before the rows of the node ``rest``."""
    best = []
    for state, accepted in enumerate(ACCEPTS):
        options = [(DELETE + rest[state][0], "D", state)]
        if sign != "-":
            extra = TRUNCATED if sign in FAULTS["truncated"] else 0
            kept, filled = accepted.get(sign.lower()), accepted[FILLER[state][0]]
            if kept is not None:
                options.append((KEEP + extra + rest[kept][0], "K", kept))
            options.append((REROLE + extra + rest[filled][0], "R", filled))
        best.append(min(options))
    return _with_inserts(best)


def _audits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The cheapest edits of each word; words come sorted from their ends."""
    path, read, cost, audit = [end_node()], "", 0, ""
    for batch in batches:
        costs, audits = [], []
        for word in batch["_from_end"].to_pylist():
            if word != read:
                del path[len(commonprefix([word, read])) + 1 :]
                for sign in word[len(path) - 1 :]:
                    path.append(node(sign, path[-1]))
                at, state, edits = len(word), 0, []
                cost, read = path[at][0][0], word
                while path[at][state][1]:
                    _, edit, state_after = path[at][state]
                    edits.append(edit)
                    at, state = at - (edit != "I"), state_after
                audit = "".join(edits)
            costs.append(cost)
            audits.append(audit)
        columns = [c for c in batch.schema.names if c != "_from_end"]
        yield pa.RecordBatch.from_arrays(
            [*[batch[c] for c in columns], pa.array(costs, pa.int64()), pa.array(audits, pa.string())],
            [*columns, "cost", "audit"],
        )


def audit(rows: DataFrame) -> DataFrame:
    """Faults and cheapest edits of each conversation in ``rows(conv_id, turn, role, text)``.

    Returns ``conv_id``; ``gaps``, the turn numbers missing between the first and the last; the rows
    that are ``blank``, ``duplicate`` or ``truncated``, each counted for its first such fault;
    ``illegal``, the neighbours whose roles may not follow each other; ``cost`` and ``audit``.
    """
    kind = rows.schema["conv_id"].dataType.simpleString()
    signed = _with_signs(_ordered_rows(rows)).repartition("conv_id").sortWithinPartitions("conv_id", *_ORDER, "_nth")
    words = written(signed.select("conv_id", "turn", "_sign").mapInArrow(_words, f"conv_id {kind}, signs string, gaps long"), "words")
    signs = F.col("signs")
    count = lambda fault: F.length(F.regexp_replace(signs, f"[^{FAULTS[fault]}]", "")).cast("long").alias(fault)
    counted = words.select("conv_id", "gaps", *[count(f) for f in ("blank", "duplicate", "truncated")], _illegal(signs), _from_end(signs))
    dealt = counted.repartitionByRange("_from_end", "conv_id").sortWithinPartitions("_from_end")
    return dealt.mapInArrow(_audits, f"conv_id {kind}, {COUNTS}, cost long, audit string")


def _illegal(signs: F.Column) -> F.Column:
    initials = F.translate(signs, "".join(FAULTS.values()), "sua?" * 4)
    # A legal pair is a sign followed by one that may come next.
    legal = F.regexp_count(initials, F.lit("[sa](?=u)|u(?=a)"))
    return F.greatest(F.length(signs) - 1 - legal, F.lit(0)).cast("long").alias("illegal")


def _from_end(signs: F.Column) -> F.Column:
    must_go = FAULTS["blank"] + FAULTS["duplicate"]
    return F.reverse(F.translate(signs, must_go, "-" * len(must_go))).alias("_from_end")


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Carry out the edits: each conversation's audit comes first, then its rows in order."""
    edits, at, state, position = "", 0, 0, 0
    for batch in batches:
        out = []
        columns = [batch[c].to_pylist() for c in ("_audit", "role", "text")]
        for row, (given, role, text) in enumerate(zip(*columns, strict=True)):
            if given is not None:
                edits, at, state, position = given, 0, 0, 0
            else:
                edit, at = edits[at], at + 1
                if edit == "R":
                    role = FILLER[state]
                if edit != "D":
                    out.append((row, position, edit, role, text))
                    state, position = ACCEPTS[state][role[0]], position + 1
            while edits[at : at + 1] == "I":
                out.append((row, position, "I", FILLER[state], ""))
                state, position, at = ACCEPTS[state][FILLER[state][0]], position + 1, at + 1
        row, position_, edit, role, text = zip(*out, strict=True) if out else [()] * 5
        yield pa.RecordBatch.from_arrays(
            [
                batch["conv_id"].take(pa.array(row, pa.int64())),
                pa.array(position_, pa.int64()),
                *[pa.array(c, pa.string()) for c in (edit, role, text)],
            ],
            ["conv_id", "position", "edit", "role", "text"],
        )


def repaired_rows(rows: DataFrame, audits: DataFrame) -> DataFrame:
    """The conversations of ``rows`` after the edits in ``audits``: ``conv_id, position, edit, role, text``.

    A conversation's rows follow each other in one partition, in order. Deleted rows are left out.
    """
    kind = rows.schema["conv_id"].dataType.simpleString()
    texts = _ordered_rows(rows).withColumn("_audit", F.lit(None).cast("string"))
    both = texts.unionByName(audits.select("conv_id", F.col("audit").alias("_audit")), allowMissingColumns=True)
    ordered = both.repartition("conv_id").sortWithinPartitions("conv_id", F.col("_audit").isNull(), *_ORDER)
    return ordered.select("conv_id", "_audit", "role", "text").mapInArrow(
        _edited, f"conv_id {kind}, position long, edit string, role string, text string"
    )


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    open_id, digest = None, None
    line = lambda i, j: "\n".join(map("{}:{}".format, roles[i:j], texts[i:j])).encode()
    result = lambda ids, hashes: pa.RecordBatch.from_arrays([ids, pa.array(hashes, pa.string())], ["conv_id", "repaired_sha256"])
    for batch in batches:
        if not batch.num_rows:
            continue
        ids, roles, texts = batch["conv_id"], batch["role"].to_pylist(), batch["text"].to_pylist()
        done, hashes = [], []
        for i, j in _runs(ids):
            if open_id is not None and ids[i] == open_id[0]:
                digest.update(b"\n" + line(i, j))
                continue
            if open_id is not None:
                done.append(open_id)
                hashes.append(digest.hexdigest())
            open_id, digest = ids.slice(i, 1), hashlib.sha256(line(i, j))
        if done:
            yield result(pa.concat_arrays(done), hashes)
    if open_id is not None:
        yield result(open_id, [digest.hexdigest()])


def repair_report(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """``audit`` of every conversation in ``ids(conv_id)`` with ``repaired_sha256``, the digest of its
    repaired ``role:text`` lines.

    A conversation without rows has zeros, no edits and the digest of an empty text.
    """
    audits = written(audit(rows), "audits")
    kind = rows.schema["conv_id"].dataType.simpleString()
    digests = repaired_rows(rows, audits).mapInArrow(_digests, f"conv_id {kind}, repaired_sha256 string")
    known = audits.select(F.col("conv_id").alias("_of"), *audits.columns[1:])
    found = ids.select("conv_id").distinct().join(known, F.col("conv_id").eqNullSafe(F.col("_of")), "left").drop("_of")
    hashes = digests.select(F.col("conv_id").alias("_of"), "repaired_sha256")
    found = found.join(hashes, F.col("conv_id").eqNullSafe(F.col("_of")), "left").drop("_of")
    nothing = dict.fromkeys(audits.columns[1:], 0) | {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return found.na.fill(nothing)
