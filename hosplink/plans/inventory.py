"""Stock export cleaning: the JSON attribute cell to rows or to named columns.

Parsing happens inside each row with ``from_json`` and higher-order functions, so no step here
shuffles: a cell's entries are validated, cleaned and de-duplicated in place.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import fresh_folder, written
from ..sources.files import write_csv
from .rfm import AS_OF, unique_lines

# Attributes the cleaned export widens into columns unless the caller names others.
DEFAULT_ATTRIBUTES = ("Manufacturer", "Expiry", "Storage", "Lot")

_EDGE_SPACE = r"(?U)^\s+|\s+$"


def with_attribute_entries(df: DataFrame, cell: str = "attributes", out: str = "entries") -> DataFrame:
    """Add the cell's valid entries as ``array<struct<attr_name, attr_value>>``.

    Empty for NULL, empty or invalid JSON (single quotes included), a non-array, or an array
    with any element that is not an object. An object counts only with both ``name`` and
    ``value``; names lose every ``*`` and surrounding white space; a later entry replaces an
    earlier one of the same cleaned name. Each step sits behind a one-row generator so the
    optimizer evaluates the parse and the cleaning once per row.
    """
    c = F.col(cell)
    options = {"allowSingleQuotes": "false", "mode": "PERMISSIVE"}
    parsed = df.select(
        "*",
        F.explode(
            F.array(
                F.struct(
                    # Text after the array shows in one of two wrappings: as a field and as an element.
                    F.from_json(F.concat(F.lit('{"a":'), c, F.lit("}")), "a array<map<string,string>>", options)["a"].alias("p"),
                    (F.size(F.from_json(F.concat(F.lit("["), c, F.lit("]")), "array<array<map<string,string>>>", options)) == 1).alias("is_array"),
                )
            )
        ).alias("_pj"),
    )
    p = F.col("_pj.p")
    valid = F.coalesce(F.col("_pj.is_array") & p.isNotNull() & ~F.exists(p, lambda m: m.isNull()), F.lit(False))
    arr = F.when(valid, p).otherwise(F.array().cast("array<map<string,string>>"))
    complete = F.filter(arr, lambda m: F.map_contains_key(m, "name") & F.map_contains_key(m, "value"))
    cleaned = F.transform(
        complete,
        lambda m: F.struct(
            F.regexp_replace(F.regexp_replace(m["name"], r"\*", ""), _EDGE_SPACE, "").alias("attr_name"),
            m["value"].alias("attr_value"),
        ),
    )
    named = parsed.select(
        *[F.col(x) for x in df.columns],
        F.explode(F.array(F.filter(cleaned, lambda e: e["attr_name"].isNotNull()))).alias("_named"),
    )
    n = F.col("_named")
    # Keep an entry only when no later entry has the same cleaned name.
    last_wins = F.filter(
        n,
        lambda e, i: ~F.exists(
            F.slice(n, i + 2, F.greatest(F.size(n) - i - 1, F.lit(0))),
            lambda later: later["attr_name"] == e["attr_name"],
        ),
    )
    return named.select(*[F.col(x) for x in df.columns], last_wins.alias(out))


def inventory_attributes(inventory: DataFrame, cell: str = "attributes") -> DataFrame:
    """One row per item and cleaned attribute name with its value (NULL for a JSON null)."""
    return with_attribute_entries(inventory.select("item_id", cell), cell).select(
        "item_id", F.explode("entries").alias("e")
    ).select("item_id", "e.attr_name", "e.attr_value")


def attribute_keys(attributes: DataFrame) -> DataFrame:
    """Attribute names in use: items having each, and how many of those values are NULL."""
    return attributes.groupBy("attr_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("items"),
        F.count_if(F.col("attr_value").isNull()).cast("bigint").alias("null_values"),
    )


def clean_headers(df: DataFrame) -> DataFrame:
    """Remove every ``*`` from column names and trim them."""
    import re

    return df.toDF(*[re.sub(r"^\s+|\s+$", "", c.replace("*", "")) for c in df.columns])


def clean_inventory(
    inventory: DataFrame, keys: Sequence[str] = DEFAULT_ATTRIBUTES, cell: str = "attributes"
) -> DataFrame:
    """Every export row with the named attributes widened into text columns, cell dropped.

    A name that clashes with an existing column gets an ``attr_`` prefix. Rows with malformed
    or empty cells stay, with NULL attribute columns.
    """
    base = [c for c in inventory.columns if c != cell]
    with_entries = with_attribute_entries(inventory, cell, "_entries").withColumn(
        "_attrs", F.map_from_entries(F.col("_entries"))
    )
    as_map = F.col("_attrs")
    out = with_entries.select(
        *base,
        *[F.try_element_at(as_map, F.lit(k)).alias(f"attr_{k}" if k in base else k) for k in keys],
    )
    return clean_headers(out)


DEMAND_DAYS = 365


def product_key(name: Column) -> Column:
    """A product name as stock and sales share it: runs of white space made one space, ends trimmed."""
    return F.trim(F.regexp_replace(name, r"(?U)\s+", " "))


def stock_expiry_risk(stock: DataFrame, sales: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Per product in stock: how long it lasts and how much of it will expire unsold.

    ``stock`` is the cleaned export. Demand is the past year's sales per day, returns taken off. What
    expires up to a date can be sold until then; ``at_risk`` is the largest amount left over on any of
    the product's expiry dates, as stock that expires later cannot make up for it. Items whose expiry
    is no real date written yyyy-mm-dd never expire.
    """
    now = F.lit(as_of).cast("timestamp_ntz")
    expiry = F.when(F.col("Expiry").rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.col("Expiry").try_cast("date"))
    held = stock.where("quantity > 0").select(product_key(F.col("name")).alias("product"), expiry.alias("expiry"), "quantity").where("product != ''")
    batches = held.groupBy("product", "expiry").agg(F.sum("quantity").alias("quantity"))

    lines = unique_lines(sales, ["line_id", "product_name", "sales_date", "quantity"])
    sold_in = (F.col("sales_date") >= now - F.expr(f"INTERVAL {DEMAND_DAYS} DAYS")) & (F.col("sales_date") < now)
    sold = lines.where(sold_in).groupBy(product_key(F.col("product_name")).alias("product")).agg(F.sum("quantity").alias("_sold"))
    demand = F.greatest(F.coalesce("_sold", F.lit(0)), F.lit(0)) / F.lit(float(DEMAND_DAYS))

    due = F.sum("quantity").over(Window.partitionBy("product").orderBy("expiry").rowsBetween(Window.unboundedPreceding, 0))
    # Items that never expire come first in this order, so they are counted apart.
    dated = batches.where("expiry IS NOT NULL").withColumn("_due", due)
    timeless = batches.where("expiry IS NULL").withColumn("_due", F.lit(None).cast("bigint"))
    days = F.greatest(F.date_diff("expiry", now.cast("date")), F.lit(0))
    joined = dated.unionByName(timeless).join(sold, "product", "left").withColumn("daily_demand", demand)
    out = joined.groupBy("product").agg(
        F.sum("quantity").cast("bigint").alias("on_hand"),
        F.max("daily_demand").alias("daily_demand"),
        F.max(F.col("_due") - F.col("daily_demand") * days).alias("_left"),
    )
    cover = F.when(F.col("daily_demand") > 0, F.col("on_hand") / F.col("daily_demand"))
    risk = F.greatest(F.coalesce("_left", F.lit(0.0)), F.lit(0.0))
    return out.select("product", "on_hand", "daily_demand", cover.alias("days_cover"), risk.alias("at_risk"))


def inventory_all_attributes(inventory: DataFrame, cell: str = "attributes") -> tuple[DataFrame, list[str]]:
    """Every export row with ``attribute_values``, one place for each attribute name in the data.

    Also returns the names, in code-point order, which number the places. Names that differ in case are
    different. A place is NULL where the item has no such entry. A row has as many places as there are
    names, so the list of names is no longer than one row and is held by the driver.
    """
    base = [c for c in inventory.columns if c != cell]
    rows = written(with_attribute_entries(inventory, cell, "_entries"), "entries")
    found = rows.select(F.explode("_entries.attr_name").alias("name")).distinct().collect()
    names = sorted(r["name"] for r in found)
    # One constant, however many names there are.
    places = F.from_json(F.lit(json.dumps(names)), "array<string>")
    values = F.transform(places, lambda name: F.try_element_at(F.map_from_entries("_entries"), name))
    return rows.select(*base, values.alias("attribute_values")), names


def write_wide(rows: DataFrame, names: list[str], path: str) -> None:
    """Write the rows of ``inventory_all_attributes`` as CSV with one column for each name.

    A name that a column of the export has already gets an ``attr_`` prefix.
    """
    base = [c for c in rows.columns if c != "attribute_values"]
    # Column names that differ only in case need a session of their own, whose settings are its own.
    session = rows.sparkSession.newSession()
    session.conf.set("spark.sql.caseSensitive", "true")
    stored = fresh_folder(rows.sparkSession, "wide")
    rows.write.parquet(stored)
    cells = [F.get("attribute_values", F.lit(i)).alias(f"attr_{n}" if n in base else n) for i, n in enumerate(names)]
    write_csv(clean_headers(session.read.parquet(stored).select(*base, *cells)), path)
