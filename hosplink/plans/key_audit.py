"""Which rows of the landed tables find no partner in the joins that build the marts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import written
from .rfm import unique_lines

# Child column -> the parent column that its keys should be found in.
JOINS = {
    "sales_transactions.client_code": "client_list.client_code",
    "client_grade_history.client_code": "client_list.client_code",
    "sales_transactions.ykiho": "registry_upsert.ykiho",
    "client_list.ykiho": "registry_upsert.ykiho",
    "detail_responses.ykiho": "registry_upsert.ykiho",
    "sales_transactions.sku": "sku_equipment_map.sku",
    "equipment_catalog.sku": "sku_equipment_map.sku",
    "equipment_catalog.udi_barcode": "device_catalog.barcode",
}


def _tidy(key: Column, parent: Column) -> Column:
    """A key without white space around it, in upper case but for facility ids, where case matters."""
    bare = F.regexp_replace(key, r"(?U)^\s+|\s+$", "")
    return F.when(parent.endswith(".ykiho"), bare).otherwise(F.upper(bare))


def _keys(tables: dict[str, DataFrame], names: dict[str, str]) -> DataFrame:
    """``column, parent, key`` of every row; ``names`` maps a ``table.column`` to its parent."""
    parts = []
    for table in sorted({n.split(".")[0] for n in names}):
        found = [(n, p) for n, p in names.items() if n.startswith(f"{table}.")]
        entry = lambda n, p: F.struct(F.lit(n).alias("column"), F.lit(p).alias("parent"), F.col(n.split(".")[1]).alias("key"))
        parts.append(tables[table].select(F.inline(F.array(*[entry(n, p) for n, p in found]))))
    return reduce(DataFrame.unionByName, parts)


def orphan_keys(counts: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """``child, parent, key, rows, mendable`` of the keys in ``counts`` that no parent row has.

    A mendable key equals a parent's once white space around both and, but for facility ids, case
    are left aside.
    """
    parents = _keys(tables, {p: p for p in JOINS.values()}).where(F.col("key").isNotNull()).select("parent", "key").distinct()
    tidy = _tidy(F.col("key"), F.col("parent")).alias("tidy")
    lost = counts.where(F.col("key").isNotNull()).join(parents, ["parent", "key"], "left_anti").select("*", tidy)
    near = parents.select("parent", tidy).distinct().withColumn("mendable", F.lit(True))
    return lost.join(near, ["parent", "tidy"], "left").select(
        "child", "parent", "key", "rows", F.coalesce("mendable", F.lit(False)).alias("mendable")
    )


def join_key_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per join of ``JOINS``: rows, rows without a key, and rows whose key has no partner.

    The orphan keys themselves are written to the shared folder under ``orphan_keys``. Sales lines
    count once, other repeated rows each time.
    """
    lines = unique_lines(tables["sales_transactions"], ["line_id", "client_code", "ykiho", "sku"])
    keys = _keys(tables | {"sales_transactions": lines}, JOINS).withColumnRenamed("column", "child")
    counts = written(keys.groupBy("child", "parent", "key").agg(F.count("*").alias("rows")), "join_keys")
    orphans = written(orphan_keys(counts, tables), "orphan_keys")
    every = counts.groupBy("child", "parent").agg(
        F.sum("rows").alias("rows"), F.sum(F.when(F.col("key").isNull(), F.col("rows"))).alias("null_rows")
    )
    lost = orphans.groupBy("child", "parent").agg(
        F.sum("rows").alias("orphan_rows"), F.count("*").alias("orphan_keys"),
        F.sum(F.when(F.col("mendable"), F.col("rows"))).alias("mendable_rows"),
    )
    joins = counts.sparkSession.createDataFrame(list(JOINS.items()), "child string, parent string")
    out = joins.join(every, ["child", "parent"], "left").join(lost, ["child", "parent"], "left")
    return out.na.fill(0).select("child", "parent", "rows", "null_rows", "orphan_rows", "orphan_keys", "mendable_rows")
