"""Exact order statistics and quantile scores without a global sort in one task.

Exact quantiles need the values at given ranks. A ranking window over the whole table runs in a
single partition, and ``percentile`` keeps every distinct value of a group in one buffer; both
stop scaling with the data. Instead:

1. collapse the values to a histogram ``(key, value, count)`` — hot values become one row;
2. range-partition the histogram by ``(key, value)`` so each partition holds a contiguous value
   range, and count rows per partition (a few rows per partition and key);
3. from those counts find the partition holding each target rank, and rank values inside just
   those partitions.

Only the partition counts and the selected values reach the driver; both are bounded by the
number of partitions and targets, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType


def _positions(n: int, p: Fraction) -> tuple[int, int, float]:
    """Lower rank, upper rank and fraction of position p * (n - 1), computed exactly."""
    scaled = (n - 1) * p.numerator
    lo = scaled // p.denominator
    frac = (scaled % p.denominator) / p.denominator
    return lo, min(lo + 1, n - 1), frac


def order_statistics(
    df: DataFrame,
    key: str,
    value: str,
    probabilities: Sequence[Fraction],
    partitions: int | None = None,
) -> DataFrame:
    """Linearly interpolated quantiles of ``value`` per ``key`` at exact probabilities.

    Returns ``(key, p_index, n, lo_value, hi_value, frac, quantile)`` with one row per key and
    probability: ``quantile = lo_value + frac * (hi_value - lo_value)`` as a double, where
    ``lo_value`` and ``hi_value`` are the values at ranks ``floor(p (n-1))`` and the next one, in
    the value's own type. NULL values are ignored.

    Only per-partition counts (a few rows per partition and key) and the picked values (two
    per key and probability) reach the driver.
    """
    spark = df.sparkSession
    nparts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    key_type = df.schema[key].dataType
    value_type = df.schema[value].dataType
    hist = (
        df.where(F.col(value).isNotNull())
        .groupBy(key, value)
        .agg(F.count(F.lit(1)).alias("_cnt"))
        .repartitionByRange(nparts, F.col(key), F.col(value))
        .withColumn("_pid", F.spark_partition_id())
        # Partition ids must stay fixed between the count pass and the pick pass.
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    blocks = hist.groupBy(key, "_pid").agg(F.sum("_cnt").alias("_bcnt"), F.min(value).alias("_bmin")).collect()
    per_key: dict = {}
    for b in blocks:
        per_key.setdefault(b[key], []).append((b["_bmin"], b["_pid"], b["_bcnt"]))
    wanted = []  # (key, p_index, n, lo, hi, frac)
    located = {}  # (key, rank) -> (pid, rank within the partition)
    for k, bl in per_key.items():
        bl.sort(key=lambda x: x[0])
        n = sum(c for _, _, c in bl)
        starts, acc = [], 0
        for _, pid, c in bl:
            starts.append((acc, pid, c))
            acc += c
        for i, p in enumerate(probabilities):
            lo, hi, frac = _positions(n, Fraction(p))
            wanted.append((k, i, n, lo, hi, frac))
            for rank in (lo, hi):
                for start, pid, c in starts:
                    if start <= rank < start + c:
                        located[(k, rank)] = (pid, rank - start)
                        break
    targets = spark.createDataFrame(
        [(k, pid, r, local) for (k, r), (pid, local) in located.items()],
        StructType([
            StructField(key, key_type), StructField("_pid", IntegerType()),
            StructField("_rank", LongType()), StructField("_local", LongType()),
        ]),
    )
    in_block = Window.partitionBy(key, "_pid").orderBy(value)
    needed = targets.select(key, "_pid").distinct()
    rows = hist.join(F.broadcast(needed), on=[key, "_pid"]).withColumn(
        "_cstart", F.sum("_cnt").over(in_block.rowsBetween(Window.unboundedPreceding, -1))
    ).withColumn("_cstart", F.coalesce(F.col("_cstart"), F.lit(0)))
    picked = (
        F.broadcast(targets).join(rows, on=[key, "_pid"])
        .where((F.col("_local") >= F.col("_cstart")) & (F.col("_local") < F.col("_cstart") + F.col("_cnt")))
        .select(key, "_rank", value)
        .collect()
    )
    hist.unpersist()
    values = {(r[key], r["_rank"]): r[value] for r in picked}
    out = []
    for k, i, n, lo, hi, frac in wanted:
        lo_v, hi_v = values[(k, lo)], values[(k, hi)]
        q = float(lo_v) + frac * (float(hi_v) - float(lo_v))
        out.append((k, i, n, lo_v, hi_v, frac, q))
    schema = StructType([
        StructField(key, key_type), StructField("p_index", IntegerType()), StructField("n", LongType()),
        StructField("lo_value", value_type), StructField("hi_value", value_type),
        StructField("frac", DoubleType()), StructField("quantile", DoubleType()),
    ])
    return spark.createDataFrame(out, schema)


QUINTILES = tuple(Fraction(k, 5) for k in range(6))


def quintile_cut_points(df: DataFrame, columns: Sequence[str]) -> dict[str, list]:
    """The exact values at ranks ``floor((n-1) k / 5)``, k = 1..4, for each column.

    The columns are stacked into one ``(metric, value)`` table (as exact decimals), so one
    histogram pass serves all of them. Returns ``{column: [c1, c2, c3, c4]}``; a column with no
    values maps to an empty list. The result is at most 4 values per column.
    """
    stacked = _stack(df, columns)
    stats = order_statistics(stacked, "metric", "value", QUINTILES[1:5])
    cuts: dict[str, list] = {c: [None] * 4 for c in columns}
    for row in stats.select("metric", "p_index", "lo_value").collect():
        cuts[row["metric"]][row["p_index"]] = row["lo_value"]
    return {c: ([] if any(v is None for v in vals) else vals) for c, vals in cuts.items()}


def _stack(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    entries = [
        F.struct(F.lit(c).alias("metric"), F.col(c).cast("decimal(38,2)").alias("value")) for c in columns
    ]
    return df.select(F.explode(F.array(*entries)).alias("e")).select("e.metric", "e.value")


def quintile_bin(col: Column, cuts: list) -> Column:
    """Closed-right quintile bin 1..5 of a value given its four cut points; NULL stays NULL.

    A value above the k-th cut point has more than ``(n-1) k / 5`` values strictly below it, so
    ``1 + #(value > c_k)`` equals ``max(1, ceil(5 r / (n - 1)))`` with r values below; equal
    values share a bin and a single value falls in bin 1.
    """
    if not cuts:
        return F.lit(None).cast("int")
    dec = col.cast("decimal(38,2)")
    total = F.lit(1)
    for c in cuts:
        total = total + F.when(dec > F.lit(c).cast("decimal(38,2)"), 1).otherwise(0)
    return F.when(col.isNotNull(), total.cast("int"))


def quintile_edges(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Exact interpolated quintile edges q0..q100 of each column, one row per column."""
    stacked = _stack(df, columns)
    stats = order_statistics(stacked, "metric", "value", QUINTILES)
    names = ["q0", "q20", "q40", "q60", "q80", "q100"]
    return stats.groupBy("metric").agg(
        *[F.max(F.when(F.col("p_index") == i, F.col("quantile"))).alias(n) for i, n in enumerate(names)]
    )


def approx_quintile_edges(df: DataFrame, columns: Sequence[str], rank_error: float = 0.01) -> DataFrame:
    """Quintile edges within ``rank_error * n`` ranks, from Spark's mergeable quantile sketch.

    ``percentile_approx`` returns actual values and its accuracy parameter bounds the rank error
    by ``n / accuracy``; one partial sketch per partition is merged, so the cost is one scan.
    """
    accuracy = max(int(round(2.0 / rank_error)), 100)
    stacked = _stack(df, columns)
    probs = [float(p) for p in QUINTILES]
    names = ["q0", "q20", "q40", "q60", "q80", "q100"]
    agg = stacked.groupBy("metric").agg(
        F.percentile_approx("value", probs, accuracy).alias("qs")
    )
    return agg.select(
        "metric", *[F.col("qs")[i].cast("double").alias(n) for i, n in enumerate(names)]
    )
