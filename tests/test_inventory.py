from datetime import datetime

from hosplink.plans import inventory

# Attribute cells made up for the test, many deliberately malformed.
CELLS = {
    1: '[{"name":"a","value":"1"},{"name":"a","value":"2"}]',
    2: '[{"name":"a","value":null},{"name":"b"}]',
    3: '[{"name":"a","value":"1"},3]',
    4: '[{"name":"a","value":"1"},null]',
    5: '{"name":"a","value":"1"}',
    6: "[{'name':'a','value':'1'}]",
    7: "oops",
    8: "",
    9: None,
    10: '[{"name":" *Lot ","value":"7"},{"name":"Expiry","value":5}]',
    11: '[{"name":"x","value":"1"},"text"]',
    12: "[]",
}


def _inventory(spark):
    rows = [(k, f"item {k}", k, v, datetime(2025, 1, 1)) for k, v in CELLS.items()]
    return spark.createDataFrame(rows, "item_id bigint, name string, quantity bigint, attributes string, exported_at timestamp_ntz")


def test_attribute_rows(spark):
    got = sorted(tuple(r) for r in inventory.inventory_attributes(_inventory(spark)).collect())
    assert got == [(1, "a", "2"), (2, "a", None), (10, "Expiry", "5"), (10, "Lot", "7")]


def test_clean_inventory_keeps_every_row(spark):
    out = inventory.clean_inventory(_inventory(spark), ["Lot", "Expiry", "a"])
    assert out.columns == ["item_id", "name", "quantity", "exported_at", "Lot", "Expiry", "a"]
    rows = {r.item_id: (r.Lot, r.Expiry, r.a) for r in out.collect()}
    assert len(rows) == len(CELLS)
    assert rows[10] == ("7", "5", None) and rows[1] == (None, None, "2") and rows[7] == (None, None, None)


def test_attribute_keys(spark):
    attrs = inventory.inventory_attributes(_inventory(spark))
    got = sorted(tuple(r) for r in inventory.attribute_keys(attrs).collect())
    assert got == [("Expiry", 1, 0), ("Lot", 1, 0), ("a", 2, 1)]


def test_clean_headers(spark):
    df = spark.createDataFrame([(1, 2)], "` *Lot ` int, `a*` int")
    assert inventory.clean_headers(df).columns == ["Lot", "a"]


def test_cells_around_the_array(spark):
    entry = '[{"name": "Lot", "value": "1"}]'
    cells = ["\n" + entry, entry + "\t", entry + " trailing", entry + "]", entry + ", " + entry, '{"name": "Lot", "value": "1"}']
    rows = spark.createDataFrame(list(enumerate(cells)), "item_id long, attributes string")
    got = [len(r.entries) for r in inventory.with_attribute_entries(rows).orderBy("item_id").collect()]
    assert got == [1, 1, 0, 0, 0, 0]
