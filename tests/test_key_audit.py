from collections import Counter

import pytest

from conftest import data_dir
from hosplink import jobs
from hosplink.plans.key_audit import JOINS, join_key_audit
from hosplink.sources import tables


def _by_hand(child, parent, keys, known):
    known = {k for k in known if k is not None}
    tidy = (lambda k: k.strip()) if parent.endswith("ykiho") else (lambda k: k.strip().upper())
    near = {tidy(k) for k in known}
    lost = Counter(k for k in keys if k is not None and k not in known)
    mendable = sum(n for k, n in lost.items() if tidy(k) in near)
    return child, parent, len(keys), sum(k is None for k in keys), sum(lost.values()), len(lost), mendable


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_orphans_of_every_join(spark, name):
    folder = data_dir(name)
    found = {}
    for column in {*JOINS, *JOINS.values()}:
        table, field = column.split(".")
        if table in ("registry_upsert", "device_catalog"):
            rows = getattr(jobs, table)(spark, folder)
        else:
            rows = tables.read_table(spark, folder, table)
        if table == "sales_transactions":
            rows = rows.dropDuplicates(["line_id"])
        found[column] = [r[0] for r in rows.select(field).collect()]
    want = {_by_hand(c, p, found[c], found[p]) for c, p in JOINS.items()}
    assert {tuple(r) for r in jobs.join_key_audit(spark, folder).collect()} == want


def test_keys_that_can_be_mended_and_empty_tables(spark):
    def table(fields, *rows):
        return spark.createDataFrame(list(rows), ", ".join(f"{f} string" for f in fields.split()))

    got = join_key_audit({
        "sales_transactions": table("line_id client_code ykiho sku", ("1", "c1 ", "Ab", "s1"), ("1", "c1 ", "Ab", "s1"), ("2", "", "AB", None)),
        "client_list": table("client_code ykiho", ("C1", " AB"), ("C1", None)),
        "client_grade_history": table("client_code"),
        "detail_responses": table("ykiho", ("AB",), ("AB",)),
        "registry_upsert": table("ykiho", ("AB",)),
        "sku_equipment_map": table("sku", ("S1",)),
        "equipment_catalog": table("sku udi_barcode", ("S1", "x")),
        "device_catalog": table("barcode"),
    })
    assert {r.child + " " + r.parent.split(".")[0]: tuple(r)[2:] for r in got.collect()} == {
        "sales_transactions.client_code client_list": (2, 0, 2, 2, 1),
        "client_grade_history.client_code client_list": (0, 0, 0, 0, 0),
        "sales_transactions.ykiho registry_upsert": (2, 0, 1, 1, 0),
        "client_list.ykiho registry_upsert": (2, 1, 1, 1, 1),
        "detail_responses.ykiho registry_upsert": (2, 0, 0, 0, 0),
        "sales_transactions.sku sku_equipment_map": (2, 1, 1, 1, 1),
        "equipment_catalog.sku sku_equipment_map": (1, 0, 0, 0, 0),
        "equipment_catalog.udi_barcode device_catalog": (1, 0, 1, 1, 0),
    }
