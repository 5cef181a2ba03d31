"""Recency, frequency and monetary (RFM) grading of customers from sales lines.

Sales exports repeat some lines (same ``line_id``, every column equal); each line counts once.
The dedup shuffles by ``line_id``, which spreads even a customer holding a third of all lines
over every partition; the per-customer aggregate that follows is partial on the map side, so
its shuffle carries one row per customer and partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.labels import SEGMENTS, segment_label
from ..operators.quantiles import approx_quintile_edges, quintile_bin, quintile_cut_points, quintile_edges
from ..session import written

AS_OF = "2025-06-30 00:00:00"
METRICS = ("Recency", "Frequency", "Monetary")
_DAY_MICROS = 86_400_000_000


def unique_lines(sales: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``line_id``: the export repeats a line only as an exact copy.

    Because copies agree in every column, de-duplicating the needed columns (``line_id``
    included) as whole rows gives one row per line. That is a hash aggregate with a map-side
    partial step, where keeping the first row per ``line_id`` would sort every line.
    """
    df = sales.select(*columns) if columns else sales
    if "line_id" not in df.columns:
        raise ValueError("line_id must be among the columns")
    return df.distinct()


def days_before(ts, as_of: str = AS_OF):
    """Whole days from ``ts`` to the as-of time, floored: negative when ``ts`` is later."""
    micros = F.timestamp_diff("MICROSECOND", ts, F.lit(as_of).cast("timestamp_ntz"))
    return F.floor(micros / F.lit(_DAY_MICROS)).cast("bigint")


def rfm_metrics(
    sales: DataFrame, key: str = "ykiho", as_of: str = AS_OF, drop_null_key: bool = True
) -> DataFrame:
    """Per customer: days since the last line, lines with an order id, and total amount.

    Returns ``key, Recency, Frequency, Monetary``. Lines after the as-of time stay (negative
    recency); returns count with their negative amounts; no amount at all gives 0.
    """
    if drop_null_key:
        sales = sales.where(F.col(key).isNotNull())
    lines = unique_lines(sales, [key, "line_id", "sales_date", "order_id", "amount"])
    agg = lines.groupBy(key).agg(
        F.max("sales_date").alias("_last"),
        F.count("order_id").alias("Frequency"),
        F.sum("amount").alias("_amount"),
    )
    return agg.select(
        key,
        days_before(F.col("_last"), as_of).alias("Recency"),
        F.col("Frequency").cast("bigint").alias("Frequency"),
        F.coalesce(F.col("_amount"), F.lit(0)).cast("decimal(28,2)").alias("Monetary"),
    )


def rfm_scores(metrics: DataFrame, key: str = "ykiho") -> DataFrame:
    """Quintile scores 1..5 (recency reversed), their total and the segment label.

    The twelve cut points are exact order statistics over all customers; they are the only
    values brought to the driver, and scoring is then a projection.
    """
    metrics = written(metrics, "metrics")
    cuts = quintile_cut_points(metrics, METRICS)
    r = (F.lit(6) - quintile_bin(F.col("Recency"), cuts["Recency"])).cast("int")
    f = quintile_bin(F.col("Frequency"), cuts["Frequency"])
    m = quintile_bin(F.col("Monetary"), cuts["Monetary"])
    scored = metrics.select(
        key,
        "Recency",
        "Frequency",
        "Monetary",
        r.alias("R_Score"),
        f.alias("F_Score"),
        m.alias("M_Score"),
    ).withColumn("RFM_Score", (F.col("R_Score") + F.col("F_Score") + F.col("M_Score")).cast("int"))
    return scored.withColumn("Segment", segment_label(F.col("RFM_Score")))


def rfm_segments(sales: DataFrame, key: str = "ykiho", as_of: str = AS_OF) -> DataFrame:
    """RFM grading per facility id (lines without one dropped)."""
    return rfm_scores(rfm_metrics(sales, key, as_of), key)


def rfm_segments_by_client(sales: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """RFM grading per internal client code, including clients not linked to a facility."""
    return rfm_scores(rfm_metrics(sales, "client_code", as_of, drop_null_key=False), "client_code")


def metric_quintile_edges(metrics: DataFrame) -> DataFrame:
    return quintile_edges(metrics, METRICS)


def metric_approx_quintile_edges(metrics: DataFrame, rank_error: float = 0.01) -> DataFrame:
    return approx_quintile_edges(metrics, METRICS, rank_error)


def segment_counts(segments: DataFrame) -> DataFrame:
    """Customers per segment in the fixed order VIP, Loyal, Potential, Risk, with zeros."""
    spark = segments.sparkSession
    labels = spark.createDataFrame(
        [(s, i) for i, s in enumerate(SEGMENTS, start=1)], "Segment string, segment_rank int"
    )
    counts = segments.groupBy("Segment").agg(F.count(F.lit(1)).alias("customers"))
    return (
        labels.join(counts, on="Segment", how="left")
        .select("Segment", "segment_rank", F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"))
        # Four rows: order them in one partition rather than range-partition a global sort.
        .coalesce(1)
        .sortWithinPartitions("segment_rank")
    )


# The RFM outputs stated as SQL (DuckDB dialect, tables as views under their names),
# independent of the Spark plan; tests compare the jobs with these statements.
RFM_METRICS_SQL = """
WITH lines AS (SELECT DISTINCT * FROM sales_transactions)
SELECT ykiho,
       CAST(floor((epoch_us(TIMESTAMP '2025-06-30 00:00:00') - epoch_us(max(sales_date))) / 86400000000.0) AS BIGINT) AS Recency,
       CAST(count(order_id) AS BIGINT) AS Frequency,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS Monetary
FROM lines WHERE ykiho IS NOT NULL GROUP BY ykiho
"""

_SEGMENTS_BODY = """
, ranked AS (
  SELECT *, count(*) OVER () AS n,
         rank() OVER (ORDER BY Recency) - 1 AS rr,
         rank() OVER (ORDER BY Frequency) - 1 AS rf,
         rank() OVER (ORDER BY Monetary) - 1 AS rm
  FROM m),
scored AS (
  SELECT *,
         CAST(6 - CASE WHEN n = 1 THEN 1 ELSE greatest(1, ceil(5.0 * rr / (n - 1))) END AS INTEGER) AS R_Score,
         CAST(CASE WHEN n = 1 THEN 1 ELSE greatest(1, ceil(5.0 * rf / (n - 1))) END AS INTEGER) AS F_Score,
         CAST(CASE WHEN n = 1 THEN 1 ELSE greatest(1, ceil(5.0 * rm / (n - 1))) END AS INTEGER) AS M_Score
  FROM ranked)
SELECT {key}, Recency, Frequency, Monetary, R_Score, F_Score, M_Score,
       CAST(R_Score + F_Score + M_Score AS INTEGER) AS RFM_Score,
       CASE WHEN R_Score + F_Score + M_Score >= 13 THEN 'VIP (최우수)'
            WHEN R_Score + F_Score + M_Score >= 9 THEN 'Loyal (우수)'
            WHEN R_Score + F_Score + M_Score >= 5 THEN 'Potential (잠재)'
            ELSE 'Risk (이탈위험)' END AS Segment
FROM scored
"""

RFM_SEGMENTS_SQL = "WITH m AS (" + RFM_METRICS_SQL + ")" + _SEGMENTS_BODY.format(key="ykiho")

RFM_SEGMENTS_BY_CLIENT_SQL = (
    "WITH m AS ("
    + RFM_METRICS_SQL.replace("SELECT ykiho,", "SELECT client_code,")
    .replace("FROM lines WHERE ykiho IS NOT NULL GROUP BY ykiho", "FROM lines GROUP BY client_code")
    + ")"
    + _SEGMENTS_BODY.format(key="client_code")
)

SEGMENT_COUNTS_SQL = (
    "WITH s AS (WITH m AS (" + RFM_METRICS_SQL + ")" + _SEGMENTS_BODY.format(key="ykiho") + """),
labels AS (SELECT * FROM (VALUES ('VIP (최우수)', 1), ('Loyal (우수)', 2), ('Potential (잠재)', 3), ('Risk (이탈위험)', 4)) t(Segment, segment_rank))
SELECT l.Segment, CAST(l.segment_rank AS INTEGER) AS segment_rank,
       CAST(count(s.Segment) AS BIGINT) AS customers
FROM labels l LEFT JOIN s ON s.Segment = l.Segment GROUP BY l.Segment, l.segment_rank
"""
)

QUANTILE_EDGES_SQL = (
    "WITH m AS (" + RFM_METRICS_SQL + """),
v AS (SELECT 'Recency' AS metric, CAST(Recency AS DOUBLE) AS x FROM m
      UNION ALL SELECT 'Frequency', CAST(Frequency AS DOUBLE) FROM m
      UNION ALL SELECT 'Monetary', CAST(Monetary AS DOUBLE) FROM m)
SELECT metric,
       quantile_cont(x, 0.0) AS q0, quantile_cont(x, 0.2) AS q20, quantile_cont(x, 0.4) AS q40,
       quantile_cont(x, 0.6) AS q60, quantile_cont(x, 0.8) AS q80, quantile_cont(x, 1.0) AS q100
FROM v GROUP BY metric
"""
)

SALES_LINE_DEDUP_SQL = "SELECT DISTINCT * FROM sales_transactions"


def segment_transitions(sales: DataFrame, earlier: str = "2024-12-31 00:00:00", later: str = AS_OF) -> DataFrame:
    """How facilities moved between segments from one as-of time to a later one.

    Each grading uses only lines dated before its as-of time. A facility graded only at the
    later time shows a NULL earlier segment (a new customer). One row per (from, to) pair with
    the number of facilities.
    """
    before = sales.where(F.col("sales_date") < F.lit(earlier).cast("timestamp_ntz"))
    upto = sales.where(F.col("sales_date") < F.lit(later).cast("timestamp_ntz"))
    a = rfm_segments(before, as_of=earlier).select("ykiho", F.col("Segment").alias("from_segment"))
    b = rfm_segments(upto, as_of=later).select("ykiho", F.col("Segment").alias("to_segment"))
    moves = b.join(a, on="ykiho", how="left")
    return moves.groupBy("from_segment", "to_segment").agg(F.count(F.lit(1)).cast("bigint").alias("facilities"))


def churn_watch(sales: DataFrame, as_of: str = AS_OF, factor: float = 2.0) -> DataFrame:
    """Facilities overdue for an order relative to their own ordering rhythm.

    Lines reduce to distinct (facility, order day) pairs first — at most one row per calendar
    day per facility, so even the largest facility's window is bounded by the days in the
    data. ``typical_gap`` is the median gap in days between consecutive order days; a facility is
    overdue when the days since its last order day exceed ``factor`` times it. Returns and lines
    from the as-of time on are no orders; a single order day tells no rhythm.
    """
    days = (
        sales.where(F.col("ykiho").isNotNull() & F.col("order_id").isNotNull() & (F.col("quantity") > 0))
        .where(F.col("sales_date") < F.lit(as_of).cast("timestamp_ntz"))
        .select("ykiho", F.to_date("sales_date").alias("day"))
        .distinct()
    )
    by_facility = Window.partitionBy("ykiho").orderBy("day")
    gaps = days.withColumn("gap", F.datediff("day", F.lag("day").over(by_facility)))
    per = gaps.groupBy("ykiho").agg(
        F.max("day").alias("last_order_day"),
        F.count(F.lit(1)).cast("bigint").alias("order_days"),
        F.percentile(F.col("gap"), 0.5).alias("typical_gap"),
    )
    since = F.datediff(F.lit(as_of).cast("timestamp_ntz").cast("date"), F.col("last_order_day")).cast("bigint")
    return per.select(
        "ykiho",
        "last_order_day",
        "order_days",
        since.alias("days_since"),
        "typical_gap",
    ).where(F.col("days_since") > F.lit(factor) * F.col("typical_gap"))
