"""What clients buy and could buy: margins, sales around grade changes, products bought together,
recommendations, sales for owned equipment, coverage."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import int_from_text
from ..session import written
from .rfm import AS_OF, unique_lines

_MONEY = "decimal(28,2)"
PAIRS_AT_ONCE = 1 << 26


def sku_key(sku: Column) -> Column:
    """A SKU as both sides of a join compare it: upper case, no white space around it."""
    return F.upper(F.regexp_replace(sku, r"(?U)^\s+|\s+$", ""))


def _total(amount: Column) -> Column:
    return F.coalesce(F.sum(amount), F.lit(0)).cast(_MONEY)


def client_product_margin(sales: DataFrame, prices: DataFrame) -> DataFrame:
    """Margin per client and SKU, each line costed at the purchase price valid on its day.

    Prices become periods that end where the SKU's next price starts, so a line meets at most one.
    Amounts of lines before a SKU's first price are ``unpriced_amount``.
    """
    starts = prices.where(F.col("unit_cost").isNotNull()).groupBy(sku_key(F.col("sku")).alias("sku"), "valid_from").agg(
        F.max_by("unit_cost", F.struct("recorded_at", "price_id")).alias("unit_cost")
    )
    until = F.lead("valid_from").over(Window.partitionBy("sku").orderBy("valid_from"))
    periods = starts.withColumn("until", until).withColumnRenamed("sku", "_sku")
    lines = unique_lines(sales, ["line_id", "client_code", "sku", "sales_date", "quantity", "amount"])
    lines = lines.where(F.col("sku").isNotNull() & F.col("amount").isNotNull()).withColumn("sku", sku_key(F.col("sku")))
    valid = (F.col("sales_date") >= F.col("valid_from")) & (F.col("until").isNull() | (F.col("sales_date") < F.col("until")))
    costed = lines.join(periods, (F.col("sku") == F.col("_sku")) & valid, "left")
    priced = F.col("unit_cost").isNotNull()
    out = costed.groupBy("client_code", "sku").agg(
        _total(F.when(priced, F.col("amount"))).alias("revenue"),
        _total(F.col("quantity") * F.col("unit_cost")).alias("cost"),
        _total(F.when(~priced, F.col("amount"))).alias("unpriced_amount"),
    )
    margin = (F.col("revenue") - F.col("cost")).cast(_MONEY).alias("margin")
    return out.select("client_code", "sku", "revenue", "cost", margin, "unpriced_amount")


CLIENT_PRODUCT_MARGIN_SQL = """
WITH lines AS (
  SELECT DISTINCT line_id, client_code, upper(trim(sku)) AS sku, sales_date, quantity, amount
  FROM sales_transactions WHERE sku IS NOT NULL AND amount IS NOT NULL),
costed AS (
  SELECT l.*, p.unit_cost FROM lines l
  LEFT JOIN purchase_prices p
    ON upper(trim(p.sku)) = l.sku AND p.valid_from <= l.sales_date AND p.unit_cost IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY l.line_id ORDER BY p.valid_from DESC, p.recorded_at DESC, p.price_id DESC) = 1)
SELECT client_code, sku,
       coalesce(sum(amount) FILTER (unit_cost IS NOT NULL), 0) AS revenue,
       coalesce(sum(quantity * unit_cost), 0) AS cost,
       coalesce(sum(amount) FILTER (unit_cost IS NOT NULL), 0) - coalesce(sum(quantity * unit_cost), 0) AS margin,
       coalesce(sum(amount) FILTER (unit_cost IS NULL), 0) AS unpriced_amount
FROM costed GROUP BY client_code, sku
"""


def grade_change_sales(history: DataFrame, sales: DataFrame, days: int = 180, as_of: str = AS_OF) -> DataFrame:
    """Sales in the ``days`` before and after each change of a client's subjective grade.

    ``complete`` tells whether the time after the change had passed by the as-of time.
    """
    span = F.expr(f"INTERVAL {days} DAYS")
    before = F.lag("grade").over(Window.partitionBy("client_code").orderBy("graded_at", "change_id"))
    changes = history.where(F.col("grade").isNotNull()).withColumn("grade_before", before).where("grade != grade_before")
    lines = unique_lines(sales, ["line_id", "client_code", "sales_date", "amount"]).where(F.col("amount").isNotNull())
    lines = lines.select(F.col("client_code").alias("_client"), "sales_date", "amount")
    near = (F.col("sales_date") >= F.col("graded_at") - span) & (F.col("sales_date") < F.col("graded_at") + span)
    met = changes.join(lines, (F.col("client_code") == F.col("_client")) & near, "left")
    earlier = F.col("sales_date") < F.col("graded_at")
    return met.groupBy("change_id", "client_code", "graded_at", "grade_before", F.col("grade").alias("grade_after")).agg(
        _total(F.when(earlier, F.col("amount"))).alias("amount_before"),
        _total(F.when(~earlier, F.col("amount"))).alias("amount_after"),
    ).withColumn("complete", F.col("graded_at") + span <= F.lit(as_of).cast("timestamp_ntz"))


GRADE_CHANGE_SALES_SQL = """
WITH graded AS (
  SELECT *, lag(grade) OVER (PARTITION BY client_code ORDER BY graded_at, change_id) AS grade_before
  FROM client_grade_history WHERE grade IS NOT NULL),
lines AS (SELECT DISTINCT line_id, client_code, sales_date, amount FROM sales_transactions)
SELECT g.change_id, g.client_code, g.graded_at, g.grade_before, g.grade AS grade_after,
       coalesce(sum(l.amount) FILTER (l.sales_date >= g.graded_at - INTERVAL 180 DAY AND l.sales_date < g.graded_at), 0) AS amount_before,
       coalesce(sum(l.amount) FILTER (l.sales_date >= g.graded_at AND l.sales_date < g.graded_at + INTERVAL 180 DAY), 0) AS amount_after,
       g.graded_at + INTERVAL 180 DAY <= TIMESTAMP '2025-06-30 00:00:00' AS complete
FROM graded g LEFT JOIN lines l ON l.client_code = g.client_code
WHERE g.grade <> g.grade_before GROUP BY ALL
"""


def bought_together(sales: DataFrame) -> DataFrame:
    """Pairs of SKUs that orders hold together, with how much more often than by chance (``lift``)."""
    held = sales.where((F.col("quantity") > 0) & F.col("order_id").isNotNull() & F.col("sku").isNotNull())
    held = held.select("order_id", sku_key(F.col("sku")).alias("sku")).distinct()
    total = held.select(F.count_distinct("order_id")).first()[0]
    held = held.where("sku != ''")
    counts = held.groupBy("sku").agg(F.count("*").alias("n"))
    a, b = held.withColumnRenamed("sku", "sku_a"), held.withColumnRenamed("sku", "sku_b")
    pairs = a.join(b, "order_id").where("sku_a < sku_b").groupBy("sku_a", "sku_b").agg(F.count("*").alias("orders"))
    pairs = pairs.join(counts.select(F.col("sku").alias("sku_a"), F.col("n").alias("orders_a")), "sku_a")
    pairs = pairs.join(counts.select(F.col("sku").alias("sku_b"), F.col("n").alias("orders_b")), "sku_b")
    lift = F.col("orders").cast("double") * total / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("sku_a", "sku_b", "orders", "orders_a", "orders_b", lift.alias("lift"))


BOUGHT_TOGETHER_SQL = """
WITH lines AS (
  SELECT DISTINCT order_id, upper(trim(sku)) AS sku FROM sales_transactions
  WHERE quantity > 0 AND order_id IS NOT NULL AND sku IS NOT NULL),
held AS (SELECT * FROM lines WHERE sku <> ''),
counts AS (SELECT sku, count(*) AS n FROM held GROUP BY sku)
SELECT a.sku AS sku_a, b.sku AS sku_b, count(*) AS orders, any_value(x.n) AS orders_a, any_value(y.n) AS orders_b,
       count(*) * CAST((SELECT count(DISTINCT order_id) FROM lines) AS DOUBLE) / (any_value(x.n) * any_value(y.n)) AS lift
FROM held a JOIN held b ON a.order_id = b.order_id AND a.sku < b.sku
JOIN counts x ON x.sku = a.sku JOIN counts y ON y.sku = b.sku GROUP BY a.sku, b.sku
"""


def _numbered(values: DataFrame, to: str) -> tuple[DataFrame, int]:
    """``values``, a column without repeats, numbered from 0 in its order; and how many there are."""
    name = values.columns[0]
    rows = written(values.orderBy(name).withColumn("_at", F.monotonically_increasing_id()), "numbers")
    part, place = F.shiftright("_at", 33), F.col("_at").bitwiseAND((1 << 33) - 1)
    first, total = {}, 0
    for r in rows.groupBy(part.alias("part")).count().orderBy("part").collect():
        first[r["part"]] = total
        total += r["count"]
    before = F.create_map(*[F.lit(x) for pair in first.items() for x in pair])[part] if first else F.lit(0)
    return rows.select(name, (before + place).cast("int").alias(to)), total


def _best_unheld(held: np.ndarray, both: np.ndarray, weight: np.ndarray, block: int, blocks: int, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Numbers and scores of the block's SKUs that go best with those held."""
    score = np.zeros(both.shape[1])
    for i in range(0, len(held), 2048):
        score += weight[held[i : i + 2048]] @ both[held[i : i + 2048]]
    score = np.floor(score * weight[block::blocks] * 1e6 + 0.5) / 1e6
    score[held[held % blocks == block] // blocks] = 0
    least = np.partition(score, -limit)[-limit] if len(score) > limit else 0
    at = np.flatnonzero((score >= least) & (score > 0))
    at = at[np.argsort(-score[at], kind="stable")[:limit]]
    return at * blocks + block, score[at]


def product_recommendations(sales: DataFrame, limit: int = 10) -> DataFrame:
    """Per client, the SKUs it never bought that go best with those it did.

    Two SKUs go together by the cosine of the sets of clients that hold them; a SKU's score for a
    client is the sum over all SKUs the client holds. Equal scores are ranked by SKU. Lines without
    a client, returns and empty SKUs do not count.

    Every task scores a block of the SKUs. The clients' lists of SKUs stream through it twice, to
    count the clients of every pair with the block and then to score, so that neither pairs nor
    scores but each client's best become rows. A task holds about ``PAIRS_AT_ONCE`` counts.
    """
    held = sales.where((F.col("quantity") > 0) & F.col("client_code").isNotNull())
    held = written(held.select("client_code", sku_key(F.col("sku")).alias("sku")).where("sku != ''").distinct(), "held")
    skus, n_skus = _numbered(held.select("sku").distinct(), "number")
    blocks = max(1, -(-(n_skus**2) // PAIRS_AT_ONCE), min(n_skus, held.sparkSession.sparkContext.defaultParallelism))

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now = None
        for batch in batches:
            for (block, scoring), part in batch.groupby(["block", "scoring"]):
                if now != block:
                    now, weight = block, None
                    clients, both = np.zeros(n_skus), np.zeros((n_skus, len(range(block, n_skus, blocks))), np.int32)
                if not scoring:
                    for own in part["held"]:
                        clients[own] += 1
                        columns = own[own % blocks == block] // blocks
                        for i in range(0, len(own), 2048):
                            both[own[i : i + 2048, None], columns] += 1
                    continue
                weight = 1 / np.sqrt(clients) if weight is None else weight
                found = [_best_unheld(own, both, weight, block, blocks, limit) for own in part["held"]]
                yield pd.DataFrame({
                    "client_code": np.repeat(part["client_code"].to_numpy(object), [len(x) for x, _ in found]),
                    "number": np.concatenate([x for x, _ in found]), "score": np.concatenate([x for _, x in found]),
                })

    lists = written(held.join(skus, "sku").groupBy("client_code").agg(F.collect_list("number").alias("held")), "lists")
    dealt = lists.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    dealt = dealt.withColumn("scoring", F.explode(F.array(F.lit(False), F.lit(True))))
    dealt = dealt.repartitionById(blocks, "block").sortWithinPartitions("block", "scoring")
    scored = dealt.mapInPandas(best, "client_code string, number int, score double")
    rank = F.row_number().over(Window.partitionBy("client_code").orderBy(F.desc("score"), "number"))
    top = scored.withColumn("rank", rank).where(F.col("rank") <= limit)
    return top.join(skus, "number").select("client_code", "rank", "sku", "score")


PRODUCT_RECOMMENDATIONS_SQL = """
WITH held AS (
  SELECT DISTINCT client_code, upper(trim(sku)) AS sku FROM sales_transactions
  WHERE quantity > 0 AND client_code IS NOT NULL AND trim(sku) <> ''),
counts AS (SELECT sku, count(*) AS n FROM held GROUP BY sku),
near AS (
  SELECT a.sku, b.sku AS other, count(*) / sqrt(any_value(x.n) * any_value(y.n)) AS near
  FROM held a JOIN held b ON a.client_code = b.client_code AND a.sku <> b.sku
  JOIN counts x ON x.sku = a.sku JOIN counts y ON y.sku = b.sku GROUP BY a.sku, b.sku),
scored AS (
  SELECT h.client_code, n.sku, round(sum(n.near), 6) AS score FROM held h JOIN near n ON n.other = h.sku
  WHERE NOT EXISTS (SELECT 1 FROM held o WHERE o.client_code = h.client_code AND o.sku = n.sku)
  GROUP BY h.client_code, n.sku)
SELECT client_code, CAST(row_number() OVER (PARTITION BY client_code ORDER BY score DESC, sku) AS INTEGER) AS rank, sku, score
FROM scored WHERE score > 0 QUALIFY rank <= 10
"""


def equipment_sales_gaps(
    equipment: DataFrame, catalog: DataFrame, mapping: DataFrame, clients: DataFrame, sales: DataFrame, as_of: str = AS_OF
) -> DataFrame:
    """Per facility and class of equipment it owns: a year's consumable sales beside the usual ones.

    ``usual_amount`` is what owners that buy spend per unit, times the facility's units. A SKU that
    serves several classes counts in each; lines without a facility take their client's.
    """
    classes = catalog.where(F.col("equip_class").isNotNull()).select("equip_class", "equip_sku", sku_key(F.col("sku")).alias("sku"))
    paired = mapping.select("equip_sku", sku_key(F.col("sku")).alias("sku")).distinct()
    serving = classes.select("equip_class", "sku").unionByName(
        classes.select("equip_class", "equip_sku").distinct().join(paired, "equip_sku").select("equip_class", "sku")
    ).where(F.col("sku").isNotNull()).distinct()
    owned = equipment.join(classes.select(F.col("equip_class").alias("oftCdNm")).distinct(), "oftCdNm", "left_semi")
    owned = owned.groupBy("ykiho", F.col("oftCdNm").alias("equip_class")).agg(F.sum(int_from_text("oftCnt")).cast("bigint").alias("units"))
    end = F.lit(as_of).cast("timestamp_ntz")
    recent = (F.col("sales_date") >= end - F.expr("INTERVAL 1 YEAR")) & (F.col("sales_date") < end) & F.col("amount").isNotNull()
    lines = unique_lines(sales.where(recent), ["line_id", "client_code", "ykiho", "sku", "amount"])
    linked = clients.where(F.col("ykiho").isNotNull()).groupBy("client_code").agg(F.min("ykiho").alias("_ykiho"))
    lines = lines.join(linked, "client_code", "left").select(
        F.coalesce("ykiho", "_ykiho").alias("ykiho"), sku_key(F.col("sku")).alias("sku"), "amount"
    )
    # One row per facility and SKU meets the classes.
    spent = lines.where(F.col("ykiho").isNotNull()).groupBy("ykiho", "sku").agg(F.sum("amount").alias("amount"))
    spent = spent.join(serving, "sku").groupBy("ykiho", "equip_class").agg(F.sum("amount").alias("amount"))
    out = owned.join(spent, ["ykiho", "equip_class"], "left").withColumn("amount", F.coalesce("amount", F.lit(0)).cast(_MONEY))
    usual = out.where("units > 0 AND amount > 0").groupBy("equip_class").agg(
        (F.sum("amount").cast("double") / F.sum("units")).alias("per_unit")
    )
    return out.join(usual, "equip_class", "left").select(
        "ykiho", "equip_class", "units", "amount", (F.col("units") * F.col("per_unit")).alias("usual_amount")
    )


def market_coverage(facilities: DataFrame, prospects: DataFrame, metrics: DataFrame) -> DataFrame:
    """Per district and facility class: registry facilities, how many are clients, what they spend."""
    open_ids = prospects.select("ykiho", F.lit(1).alias("_open"))
    rows = facilities.join(open_ids, "ykiho", "left").join(metrics.select("ykiho", "Monetary"), "ykiho", "left")
    out = rows.groupBy("sgguCdNm", "clCdNm").agg(
        F.count("*").alias("facilities"),
        F.count_if(F.col("_open").isNull()).alias("client_facilities"),
        F.coalesce(F.sum("Monetary"), F.lit(0)).cast("decimal(38,2)").alias("amount"),
    )
    clients = F.col("client_facilities")
    return out.select(
        "sgguCdNm", "clCdNm", "facilities", "client_facilities", (clients / F.col("facilities")).alias("coverage"),
        "amount", F.when(clients > 0, F.col("amount").cast("double") / clients).alias("amount_per_client"),
    )
