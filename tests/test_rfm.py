from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from hosplink.functions.labels import segment_label
from hosplink.operators.quantiles import quintile_bin, quintile_cut_points, quintile_edges
from hosplink.plans import rfm

SALES_SCHEMA = (
    "line_id bigint, order_id bigint, line_no int, client_code string, ykiho string, "
    "sales_date timestamp_ntz, sku string, product_name string, quantity bigint, "
    "unit_price decimal(18,2), amount decimal(18,2), loaded_at timestamp_ntz"
)


def bins(spark, values):
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    cuts = quintile_cut_points(df, ["x"])["x"]
    return [r[0] for r in df.select(quintile_bin(F.col("x"), cuts)).collect()]


def rank_rule_bin(values, x):
    n = len(values)
    if n == 1:
        return 1
    r = sum(1 for v in values if v < x)
    return max(1, -(-5 * r // (n - 1)))


def test_quintile_bins_of_one_to_six(spark):
    assert bins(spark, [1, 2, 3, 4, 5, 6]) == [1, 1, 2, 3, 4, 5]


def test_quintile_bins_with_repeated_values(spark):
    values = [1, 2, 2, 2, 3, 4, 5, 6, 7, 8, 9]
    assert bins(spark, values) == [1, 1, 1, 1, 2, 3, 3, 4, 4, 5, 5]


def test_quintile_edges_interpolate(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 2, 2, 3, 4, 5, 6, 7, 8, 9]], "x double")
    row = quintile_edges(df, ["x"]).collect()[0]
    assert [row.q0, row.q20, row.q40, row.q60, row.q80, row.q100] == [1, 2, 3, 5, 7, 9]


@pytest.mark.parametrize("seed", range(6))
def test_quintile_bins_match_rank_rule(spark, seed):
    import random

    rnd = random.Random(seed)
    values = [rnd.choice([rnd.randint(0, 5), rnd.randint(0, 1000)]) for _ in range(rnd.randint(1, 60))]
    assert bins(spark, values) == [rank_rule_bin(values, v) for v in values]


def test_single_value_falls_in_bin_one(spark):
    assert bins(spark, [7]) == [1]


def test_segment_bands(spark):
    df = spark.createDataFrame([(s,) for s in [4, 5, 8, 9, 12, 13, None]], "s int")
    got = [r[0] for r in df.select(segment_label(F.col("s"))).collect()]
    assert got == ["Risk (이탈위험)", "Potential (잠재)", "Potential (잠재)", "Loyal (우수)", "Loyal (우수)", "VIP (최우수)", None]


def test_recency_floors_elapsed_time(spark):
    rows = [
        (1, 10, 1, "c1", "A", datetime(2025, 6, 29, 12), None, None, 1, None, Decimal("5.00"), datetime(2025, 7, 1)),
        (2, 11, 1, "c2", "B", datetime(2025, 6, 30, 12), None, None, 1, None, None, datetime(2025, 7, 1)),
        # A repeated export of line 1, identical in every column.
        (1, 10, 1, "c1", "A", datetime(2025, 6, 29, 12), None, None, 1, None, Decimal("5.00"), datetime(2025, 7, 1)),
        (3, None, 2, "c1", "A", datetime(2025, 1, 1), None, None, -1, None, Decimal("-2.00"), datetime(2025, 7, 1)),
        (4, 12, 1, "c3", None, datetime(2025, 1, 1), None, None, 1, None, Decimal("9.00"), datetime(2025, 7, 1)),
    ]
    sales = spark.createDataFrame(rows, SALES_SCHEMA)
    got = {r.ykiho: (r.Recency, r.Frequency, r.Monetary) for r in rfm.rfm_metrics(sales).collect()}
    assert got == {"A": (0, 1, Decimal("3.00")), "B": (-1, 1, Decimal("0.00"))}
    by_client = {r.client_code: r.Frequency for r in rfm.rfm_metrics(sales, "client_code", drop_null_key=False).collect()}
    assert by_client == {"c1": 1, "c2": 1, "c3": 1}


def test_segment_counts_list_every_label(spark):
    seg = spark.createDataFrame([("a", "VIP (최우수)"), ("b", "VIP (최우수)")], "ykiho string, Segment string")
    got = [tuple(r) for r in rfm.segment_counts(seg).collect()]
    assert got == [("VIP (최우수)", 1, 2), ("Loyal (우수)", 2, 0), ("Potential (잠재)", 3, 0), ("Risk (이탈위험)", 4, 0)]


def test_approx_edges_stay_within_rank_error(spark):
    from hosplink import jobs

    d = data_dir("sf0.01")
    metrics = jobs.rfm_metrics(spark, d).collect()
    approx = {r.metric: r for r in jobs.approx_quintile_edges(spark, d).collect()}
    n = len(metrics)
    for metric in rfm.METRICS:
        values = sorted(float(getattr(m, metric)) for m in metrics)
        qs = [approx[metric][c] for c in ["q0", "q20", "q40", "q60", "q80", "q100"]]
        assert qs == sorted(qs)
        for p, q in zip([0, 0.2, 0.4, 0.6, 0.8, 1.0], qs):
            positions = [i for i, v in enumerate(values) if v == q]
            assert positions and min(abs(i - p * (n - 1)) for i in positions) <= 0.01 * n + 1e-9


def test_segment_transitions_cover_every_later_facility(spark):
    from hosplink import jobs

    d = data_dir("sf0.01")
    sales = jobs._sales(spark, d)
    later = rfm.rfm_segments(sales.where(F.col("sales_date") < F.lit(rfm.AS_OF).cast("timestamp_ntz")))
    moves = jobs.segment_transitions(spark, d).collect()
    assert sum(m.facilities for m in moves) == later.count()
    assert {m.to_segment for m in moves} <= set(r.Segment for r in later.collect())


def test_quintile_bins_match_pandas_qcut(spark):
    import random

    import pandas as pd

    rnd = random.Random(11)
    cases = 0
    while cases < 25:
        values = [rnd.randint(-50, 50) for _ in range(rnd.randint(5, 80))]
        try:
            expected = (pd.qcut(pd.Series(values), 5, labels=False) + 1).tolist()
        except ValueError:  # qcut refuses repeated edges; the rank rule covers those cases
            continue
        assert bins(spark, values) == expected
        cases += 1


def test_churn_watch_against_plain_python(spark):
    import statistics
    from datetime import date, datetime

    from hosplink import jobs

    d = data_dir("sf0.01")
    days = {}
    for r in jobs._sales(spark, d).collect():
        if r.ykiho is not None and r.order_id is not None and r.quantity > 0 and r.sales_date < datetime(2025, 6, 30):
            days.setdefault(r.ykiho, set()).add(r.sales_date.date())
    got = {r.ykiho: r for r in jobs.churn_watch(spark, d).collect()}
    assert got
    for y, ds in days.items():
        ds = sorted(ds)
        gaps = [(b - a).days for a, b in zip(ds, ds[1:])]
        typical = statistics.median(gaps) if gaps else None
        since = (date(2025, 6, 30) - ds[-1]).days
        assert (y in got) == (typical is not None and since > 2 * typical)
        if y not in got:
            continue
        r = got[y]
        assert (r.last_order_day, r.order_days, r.days_since) == (ds[-1], len(ds), since)
        assert r.typical_gap == typical
