import glob
import os

from conftest import data_dir
from hosplink import jobs
from hosplink.plans import details
from hosplink.sources import tables


def test_detail_tables_published_as_data_set(spark, scratch):
    records = jobs.detail_records(spark, data_dir("sf0.01"))
    out = os.path.join(scratch, "tables")
    summary = {r.table_name: r for r in details.publish_detail_tables(records, out).collect()}
    for name, row in summary.items():
        t = spark.read.parquet(os.path.join(out, name))
        assert t.count() == row.rows
        assert ", ".join(sorted(t.columns)) == row.columns
        assert "암호화된 요양기호" in t.columns


def test_dataset_summary_reports_unreadable_table(spark, scratch):
    src = data_dir("sf0.001")
    folder = os.path.join(scratch, "ds")
    os.makedirs(folder)
    for name in tables.DATASET_TABLES[:-1]:
        os.symlink(tables.table_path(src, name), tables.table_path(folder, name))
    got = {r.table_name: (r.rows, r.columns) for r in tables.dataset_summary(spark, folder).collect()}
    assert got[tables.DATASET_TABLES[-1]] == (None, None)
    assert got["client_list"][1] == 6 and got["client_list"][0] > 0


def test_publish_writes_job_files(spark, scratch, capsys):
    from hosplink.publish import publish

    d = data_dir("sf0.001")
    out = os.path.join(scratch, "out")
    publish(spark, "rfm_segments", d, out)
    parts = glob.glob(os.path.join(out, "client_rfm_result", "part-*.csv"))
    assert parts and all(open(p, "rb").read(3) == b"\xef\xbb\xbf" for p in parts)
    publish(spark, "registry_upsert", d, out)
    publish(spark, "registry_upsert", d, out)
    first = sorted(map(tuple, spark.read.parquet(os.path.join(out, "facilities", "v=1")).collect()))
    second = sorted(map(tuple, spark.read.parquet(os.path.join(out, "facilities", "v=2")).collect()))
    assert first == second and first
    publish(spark, "sales_line_dedup", d, out)
    assert "repeated rows" in capsys.readouterr().out


def test_registry_merge_is_order_and_split_independent(spark):
    replies = tables.read_table(spark, data_dir("sf0.1"), "registry_responses")
    from hosplink.plans import registry

    whole = sorted(map(tuple, registry.facility_table(replies).collect()))
    a, b = replies.randomSplit([0.5, 0.5], seed=3)
    state = registry.merge_page_replies(None, b)
    state = registry.merge_page_replies(state, a)
    state = registry.merge_page_replies(state, b)
    assert sorted(map(tuple, registry.facility_table(state).collect())) == whole


def test_read_dataset_loads_named_tables(spark):
    ds = tables.read_dataset(spark, data_dir("sf0.001"), ("client_list", "sku_equipment_map"))
    assert sorted(ds) == ["client_list", "sku_equipment_map"]
    assert ds["client_list"].schema == tables.schema_of("client_list")
    assert ds["sku_equipment_map"].count() > 0
