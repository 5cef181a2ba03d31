import random
from datetime import datetime

from conftest import data_dir
from hosplink import jobs
from hosplink.plans import commerce


def test_market_coverage_adds_up(spark):
    d = data_dir("odd")
    rows = jobs.market_coverage(spark, d).collect()
    facilities = jobs.registry_upsert(spark, d)
    assert sum(r.facilities for r in rows) == facilities.count()
    assert sum(r.facilities - r.client_facilities for r in rows) == jobs.prospect_facilities(spark, d).count()
    spent = jobs.rfm_metrics(spark, d).join(facilities, "ykiho", "left_semi").groupBy().sum("Monetary").first()[0]
    assert sum(r.amount for r in rows) == (spent or 0)


def test_recommended_products_go_with_what_a_client_holds(spark):
    held = {"a": "PQ", "b": "PQR", "c": "P", "d": "S"}
    rows = [(c, f" {s.lower()}", 1) for c, skus in held.items() for s in skus] * 2
    rows += [("c", "Q", -1), ("c", None, 1), ("c", " ", 1), (None, "R", 1)]
    got = commerce.product_recommendations(spark.createDataFrame(rows, "client_code string, sku string, quantity long"))
    near = lambda both, n, m: both / (n * m) ** 0.5
    want = {
        ("a", 1, "R"): near(1, 3, 1) + near(1, 2, 1),
        ("c", 1, "Q"): near(2, 3, 2), ("c", 2, "R"): near(1, 3, 1),
    }
    assert {(r.client_code, r.rank, r.sku): r.score for r in got.collect()} == {k: round(v, 6) for k, v in want.items()}


def test_recommendations_scored_in_blocks_equal_those_by_hand(spark, monkeypatch):
    rng = random.Random(4)
    held = {f"c{i}": {f"S{rng.randrange(9)}{rng.randrange(6)}" for _ in range(rng.randrange(1, 25))} for i in range(40)}
    clients = {s: {c for c in held if s in held[c]} for s in set().union(*held.values())}
    near = lambda a, b: len(clients[a] & clients[b]) / (len(clients[a]) * len(clients[b])) ** 0.5
    want = {}
    for c, own in held.items():
        scores = {s: round(sum(near(s, o) for o in own), 6) for s in set(clients) - own}
        best = sorted((-x, s) for s, x in scores.items() if x > 0)[:10]
        want |= {(c, i): (s, -x) for i, (x, s) in enumerate(best, 1)}
    monkeypatch.setattr(commerce, "PAIRS_AT_ONCE", 150)  # some 20 blocks of few SKUs
    rows = spark.createDataFrame([(c, s, 1) for c in held for s in held[c]], "client_code string, sku string, quantity long")
    got = commerce.product_recommendations(rows)
    # Scores are summed within tasks: no rows of clients and SKUs are aggregated on their way to the ranking.
    assert "Aggregate" not in got._jdf.queryExecution().optimizedPlan().toString()
    assert {(r.client_code, r["rank"]): (r.sku, r.score) for r in got.collect()} == want


def test_sales_for_owned_equipment_beside_the_usual(spark):
    equipment = [("f1", "X", "2"), ("f1", "X", "-"), ("f2", "X", "1"), ("f3", "X", "4"), ("f3", "Y", "-"), ("f1", "other", "9")]
    catalog = [("X", "e1", "s1 "), ("X", "e1", None), ("Y", "e2", None)]
    paired = [("S2", "e1"), ("s2", "e1"), ("S2", "e2")]
    clients = [("c1", "f1"), ("c1", "f1"), ("c2", "f2"), ("c9", None)]
    at = datetime(2025, 6, 29, 23)
    sales = [
        (1, "c1", None, "S1", 100, at), (1, "c1", None, "S1", 100, at), (2, "c9", "f1", "s2", 20, datetime(2024, 6, 30)),
        (3, "c2", "f2", "S2", 60, at), (4, "c2", "f2", "S3", 500, at), (5, "c1", "f1", "S1", 7, datetime(2025, 6, 30)),
        (6, "c1", "f1", "S1", 7, datetime(2024, 6, 29)), (7, "c9", None, "S1", 7, at), (8, "c1", "f1", "S1", None, at),
    ]
    frame = spark.createDataFrame
    got = commerce.equipment_sales_gaps(
        frame(equipment, "ykiho string, oftCdNm string, oftCnt string"), frame(catalog, "equip_class string, equip_sku string, sku string"),
        frame(paired, "sku string, equip_sku string"), frame(clients, "client_code string, ykiho string"),
        frame(sales, "line_id long, client_code string, ykiho string, sku string, amount long, sales_date timestamp_ntz"),
    )
    # f1 and f2 spend 180 on three units of X.
    assert {tuple(r)[:2]: (r.units, r.amount, r.usual_amount) for r in got.collect()} == {
        ("f1", "X"): (2, 120, 120.0), ("f2", "X"): (1, 60, 60.0), ("f3", "X"): (4, 0, 240.0), ("f3", "Y"): (None, 0, None),
    }
