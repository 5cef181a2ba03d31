"""Plan shape: pruned scans, pushed filters, no Python on fact rows, stable under repartitioning."""

import pytest

from conftest import data_dir
from hosplink import jobs
from hosplink.plans import rfm
from hosplink.sources.tables import read_table
from hosplink.streaming.details import compact_detail_log, current_detail_records


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["rfm_metrics", "sales_mart", "sales_line_dedup", "detail_records", "registry_extract", "facility_features"])
def test_no_python_evaluation(spark, name):
    text = plan_text(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert "EvalPython" not in text and "FlatMapGroupsInPandas" not in text


def test_sales_scan_is_pruned_and_filtered(spark):
    df = jobs.rfm_metrics(spark, data_dir("sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "IsNotNull(ykiho)" in text
    for unused in ("product_name", "unit_price", "loaded_at", "quantity"):
        assert unused not in text.split("ReadSchema:")[1].split("\n")[0]


def test_results_do_not_depend_on_partitioning(spark):
    sales = read_table(spark, data_dir("sf0.01"), "sales_transactions")
    a = {tuple(r) for r in rfm.rfm_segments(sales).collect()}
    b = {tuple(r) for r in rfm.rfm_segments(sales.repartition(37, "sku")).collect()}
    c = {tuple(r) for r in rfm.rfm_segments(sales.coalesce(1)).collect()}
    assert a == b == c


def test_compacted_detail_log_reads_the_same(spark, scratch):
    import os

    from hosplink.streaming.details import stamped_rows

    replies = read_table(spark, data_dir("sf0.01"), "detail_responses")
    log = os.path.join(scratch, "log")
    stamped_rows(replies).write.parquet(log)
    compacted = os.path.join(scratch, "compacted")
    compact_detail_log(spark, log, compacted)
    full = {tuple(r) for r in current_detail_records(spark, log).collect()}
    assert full == {tuple(r) for r in current_detail_records(spark, compacted).collect()}
    assert full == {tuple(r) for r in jobs.detail_records(spark, data_dir("sf0.01")).collect()}


def test_no_job_plans_a_cartesian_or_nested_loop_join(spark):
    import re

    names = re.findall(r"^def ([a-z][a-z_]+)\(spark, data_dir\)", open(jobs.__file__).read(), re.M)
    found = []
    for name in names:
        if name == "client_duplicate_groups":  # iterative: its plan is built while it runs
            continue
        plan = plan_text(getattr(jobs, name)(spark, data_dir("sf0.001")))
        found += [(name, w) for w in ("CartesianProduct", "NestedLoopJoin") if w in plan]
    assert found == []
