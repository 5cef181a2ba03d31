"""Deal documents into shards of nearly equal size, copies of one text together.

Groups of equal texts go to the shards by size, the largest first, each to the shard that holds
least at that moment. Groups of one size are alike, so only their number matters: the driver gets a
count for each group size, never the groups, and hands each size out in one step. There are at
most as many sizes as the square root of twice the bytes. Executors then look up each group's place
in the order of sizes.

NULL texts are empty ones. A group larger than a fair share fills a shard by itself, since it must
stay together. Rows with equal ids or texts each get a place of their own.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import written
from .tables import read

SHARDS = 8
# A size with more groups than this is levelled before the heap hands out the rest.
FEW = 64


def deal(sizes: Iterable[tuple[int, int]], shards: int = SHARDS) -> list[tuple[int, list[int]]]:
    """How many groups of each size every shard gets, from ``(size, groups)``; largest sizes first.

    A shard's next groups raise its load by ``size`` each, and the least loaded shard is always next.
    So while a shard lies below the level that all groups together can reach, it gets groups until it
    is there; the heap hands out those that are left.
    """
    loads, dealt = [0] * shards, []
    for size, groups in sorted(sizes, reverse=True):
        given = [0] * shards
        if groups > FEW:
            below = lambda level: [max(0, -((load - level) // size)) for load in loads]
            low, high = min(loads), min(loads) + groups * size
            while low < high:
                middle = (low + high + 1) // 2
                low, high = (middle, high) if sum(below(middle)) <= groups else (low, middle - 1)
            given = below(low)
        heap = [(load + n * size, shard) for shard, (load, n) in enumerate(zip(loads, given, strict=True))]
        heapq.heapify(heap)
        for _ in range(groups - sum(given)):
            load, shard = heap[0]
            heapq.heapreplace(heap, (load + size, shard))
            given[shard] += 1
        loads = [load + n * size for load, n in zip(loads, given, strict=True)]
        dealt.append((size, given))
    return dealt


def numbered(df: DataFrame, name: str) -> DataFrame:
    """``df`` written with ``_task``, the task that wrote a row, and ``_row``, its number there from 0."""
    row = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    return written(df.select("*", F.spark_partition_id().alias("_task"), row.alias("_row")), name)


def group_shards(groups: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``groups(group, size)`` with its ``shard``; sizes are positive, groups distinct."""
    spark = groups.sparkSession
    ordered = groups.select("group", "size").repartitionByRange(F.desc("size"), "group").sortWithinPartitions(F.desc("size"))
    ordered = numbered(ordered, "groups")
    counts = [tuple(r) for r in ordered.groupBy("size").count().collect()]
    # Where each size begins in the order of all groups, and where each shard's part of it ends.
    plan, start = [], 0
    for size, given in deal(counts, shards):
        ends, at = [], start
        for n in given:
            at += n
            ends.append(at)
        plan.append((size, ends))
        start = at
    ends = spark.createDataFrame(plan, "size long, _ends array<long>")
    tasks = ordered.groupBy("_task").agg(F.max("_row").alias("_last"))
    before = F.sum(F.col("_last") + 1).over(Window.orderBy("_task")) - F.col("_last") - 1
    place = F.col("_row") + F.col("_before")
    found = ordered.join(tasks.select("_task", before.alias("_before")), "_task").join(ends, "size")
    return found.select("group", "size", F.size(F.filter("_ends", lambda end: end <= place)).alias("shard"))


def with_slots(rows: DataFrame) -> DataFrame:
    """``rows`` with ``slot``, which counts the rows of each ``shard`` from 0 without gaps.

    Each task counts its own rows; only their number for each task and shard is added up.
    """
    own = numbered(rows.sortWithinPartitions("shard"), "dealt")
    counts = own.groupBy("_task", "shard").agg(F.count("*").alias("_n"), F.min("_row").alias("_first"))
    before = F.sum("_n").over(Window.partitionBy("shard").orderBy("_task")) - F.col("_n")
    starts = counts.select("_task", "shard", (before - F.col("_first")).alias("_shift"))
    return own.join(starts, ["_task", "shard"]).select(*rows.columns, (F.col("_row") + F.col("_shift")).alias("slot"))


def document_places(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` of every document; size is its bytes plus 1."""
    content = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    sized = docs.select(
        "doc_id",
        (F.octet_length(content) + F.lit(1)).cast("long").alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.unhex(F.sha2(content, 256)).alias("_text"),
    )
    sized = written(sized, "sized")
    groups = sized.groupBy("_text").agg(F.sum("size").alias("size")).withColumnRenamed("_text", "group")
    found = group_shards(groups, shards).select(F.col("group").alias("_text"), "shard")
    return with_slots(sized.join(found, "_text").drop("_text"))


def write_shards(docs: DataFrame, places: DataFrame, folder: str) -> None:
    """Write the documents into a folder for each shard: ``shard=0``, ``shard=1`` and so on.

    Document ids must be distinct. Fails if ``folder`` exists.
    """
    docs.join(places.select("doc_id", "shard", "slot"), "doc_id").write.partitionBy("shard").parquet(folder)


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and place of every document, with shards of nearly equal bytes."""
    places = document_places(read(spark, data_dir, "documents"))
    return places.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
