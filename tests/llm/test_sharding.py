"""Shards against a plain heap over all groups; the texts are made up."""

import heapq
import random
import zlib

import pytest
from hosplink.llm import sharding


def loads_by_heap(sizes, shards):
    heap = [(0, s) for s in range(shards)]
    for size in sorted(sizes, reverse=True):
        load, shard = heap[0]
        heapq.heapreplace(heap, (load + size, shard))
    return sorted(load for load, _ in heap)


@pytest.mark.parametrize("seed", range(30))
def test_sizes_are_dealt_as_by_a_heap(seed):
    rng = random.Random(seed)
    sizes = {rng.randrange(1, 10**rng.randrange(1, 6)): rng.choice([1, 3, 70, 500]) for _ in range(rng.randrange(1, 40))}
    shards = rng.randrange(1, 12)
    loads = [0] * shards
    for size, given in sharding.deal(sizes.items(), shards):
        assert sum(given) == sizes[size]
        loads = [load + size * n for load, n in zip(loads, given, strict=True)]
    assert sorted(loads) == loads_by_heap([s for s, n in sizes.items() for _ in range(n)], shards)


def test_documents_keep_their_copies_and_fill_every_slot(spark, scratch):
    rng = random.Random(1)
    texts = [None, "", "é", *["word " * rng.randrange(1, 300) for _ in range(400)], *["hot text " * 5] * 300]
    rows = [(i, t, 5, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard int, size string").repartition(7)
    found = sharding.document_places(docs).collect()
    assert sorted(r.doc_id for r in found) == list(range(len(texts)))
    groups, shards = {}, {}
    for r in found:
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 1, zlib.crc32(data))
        shards.setdefault(r.shard, []).append(r)
        groups.setdefault(data, []).append(r)
    assert all(len({r.shard for r in g}) == 1 for g in groups.values())
    assert all(sorted(r.slot for r in s) == list(range(len(s))) for s in shards.values())
    loads = sorted(sum(r.size for r in s) for s in shards.values())
    assert loads == loads_by_heap([sum(r.size for r in g) for g in groups.values()], 8)
    places = sharding.document_places(docs)
    sharding.write_shards(docs.select("doc_id", "text"), places, scratch + "/out")
    assert spark.read.parquet(scratch + "/out").count() == len(texts)


def test_no_documents_and_repeated_ids(spark):
    docs = spark.createDataFrame([(None, "a"), (1, "b"), (1, "b")], "doc_id long, text string")
    found = sharding.document_places(docs)
    assert sorted((str(r.doc_id), r.size) for r in found.collect()) == [("1", 2), ("1", 2), ("None", 2)]
    assert sharding.document_places(docs.limit(0)).count() == 0
