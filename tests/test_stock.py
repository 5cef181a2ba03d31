"""Stock that expires unsold, and one column for every attribute name."""

import csv
import glob
import json
from datetime import datetime, timedelta

import pytest
from conftest import data_dir
from hosplink import jobs
from hosplink.plans import inventory
from hosplink.sources.tables import read_table, schema_of

NOW = datetime(2025, 6, 30)


def test_stock_at_risk(spark):
    stock = [
        # 100 expire in 10 days and 50 more in 100 days, at 2 a day: 80 are left, then none of the 150 - 200.
        ("Tube  A", 100, "2025-07-10"), ("Tube A ", 50, "2025-10-08"), ("Tube A", 900, None),
        ("Tube A", 0, "2025-07-01"), ("Tube A", -5, "2025-07-01"),
        # Expired already, without sales; a date that does not exist never comes.
        ("Gel", 7, "2020-01-01"), ("Gel", 3, "2025-02-30"), ("Gel", 4, "2025-7-1"),
        ("gel", 5, "soon"), ("Mask", 6, "2025-07-02"), (None, 5, None), ("　", 5, None),
    ]
    sales = [
        (1, "Tube A", NOW - timedelta(365), 700), (2, "Tube　A", NOW - timedelta(seconds=1), 40), (3, "Tube A", NOW - timedelta(5), -10),
        (3, "Tube A", NOW - timedelta(5), -10), (4, "Tube A", NOW, 999), (5, "Tube A", NOW - timedelta(365, 1), 999),
        (6, "Mask", NOW - timedelta(9), -20), (7, None, NOW - timedelta(9), 20),
    ]
    found = inventory.stock_expiry_risk(
        spark.createDataFrame(stock, "name string, quantity long, Expiry string"),
        spark.createDataFrame(sales, "line_id long, product_name string, sales_date timestamp_ntz, quantity long"),
    )
    assert {r.product: tuple(r)[1:] for r in found.collect()} == {
        "Tube A": (1050, 2.0, 525.0, 80.0), "Gel": (14, 0.0, None, 7.0), "gel": (5, 0.0, None, 0.0), "Mask": (6, 0.0, None, 6.0)
    }


def entries(**values):
    return json.dumps([{"name": k, "value": v} for k, v in values.items()])


def test_thousands_of_attribute_names(spark, scratch):
    rows = [(1, "a", 1, entries(Lot="L1", lot="l2", name="n")), (2, None, None, "oops"), (3, 'b "x"', 2, entries(Lot=None))]
    rows += [(10 + i, "c", i, entries(**{f"K{i:04}": f"v{i}"})) for i in range(3000)]
    stock = spark.createDataFrame([(*r, NOW) for r in rows], schema_of("inventory_export"))
    wide, names = inventory.inventory_all_attributes(stock)
    assert names == [*[f"K{i:04}" for i in range(3000)], "Lot", "lot", "name"]
    found = {r.item_id: r for r in wide.collect()}
    assert len(found) == len(rows) and all(len(r.attribute_values) == 3003 for r in found.values())
    assert found[1].attribute_values[3000:] == ["L1", "l2", "n"]
    assert set(found[2].attribute_values) == set(found[3].attribute_values) == {None}
    assert [v for v in found[17].attribute_values if v] == ["v7"] and found[17].attribute_values[7] == "v7"


def test_wide_table_as_csv(spark, scratch):
    rows = [(1, "a", 1, entries(Lot="L1", lot="l2", name="n"), NOW), (2, "b", 2, None, NOW)]
    wide, names = inventory.inventory_all_attributes(spark.createDataFrame(rows, schema_of("inventory_export")))
    inventory.write_wide(wide, names, scratch + "/out")
    lines = []
    for part in glob.glob(scratch + "/out/part-*.csv"):
        with open(part, encoding="utf-8-sig") as f:
            lines += csv.DictReader(f)
    assert list(lines[0]) == ["item_id", "name", "quantity", "exported_at", "Lot", "lot", "attr_name"]
    assert sorted((r["item_id"], r["Lot"], r["lot"], r["attr_name"]) for r in lines) == [("1", "L1", "l2", "n"), ("2", "", "", "")]


def test_no_attributes_at_all(spark):
    rows = [(1, "a", 1, None, NOW)]
    wide, names = inventory.inventory_all_attributes(spark.createDataFrame(rows, schema_of("inventory_export")))
    assert names == [] and wide.first().attribute_values == []


@pytest.mark.parametrize("name", ["odd"])
def test_places_hold_every_attribute_of_the_export(spark, name):
    folder = data_dir(name)
    wide, names = inventory.inventory_all_attributes(read_table(spark, folder, "inventory_export"))
    placed = {(r.item_id, n): v for r in wide.collect() for n, v in zip(names, r.attribute_values, strict=True) if v is not None}
    listed = {(r.item_id, r.attr_name): r.attr_value for r in jobs.inventory_attributes(spark, folder).collect() if r.attr_value is not None}
    assert placed == listed
