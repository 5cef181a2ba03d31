"""Device barcode lookups: catalogue of found devices, outcome counts and misses.

Each barcode's latest lookup counts and the HTTP status is ignored: a body that parses with
items is a hit whatever the status said.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.replies import item_field, latest_reply, with_reply_checks

# Outcomes of a lookup, in report order.
OUTCOMES = ("found", "empty", "unparsable", "failed")

# Catalogue column -> device item tag.
DEVICE_FIELDS = {
    "company_name": "mnfcoNm",
    "product_name": "prductNm",
    "model_name": "mdlNm",
    "storage_method": "strgMthd",
}


def equipment_barcodes(equipment: DataFrame) -> DataFrame:
    return equipment.select(F.col("udi_barcode").alias("barcode")).where(F.col("barcode").isNotNull()).distinct()


def lookup_results(equipment: DataFrame, responses: DataFrame) -> DataFrame:
    """One row per equipment barcode: outcome, reply count and the first item (if any)."""
    used = with_reply_checks(
        latest_reply(responses, ["barcode"], ["response_id", "body", "fetched_at"]), status=None
    )
    joined = equipment_barcodes(equipment).join(used, on="barcode", how="left")
    is_response = F.col("well_formed") & (F.col("root") == "response")
    outcome = (
        F.when(F.col("body").isNull(), "failed")
        .when(is_response & (F.col("n_items") > 0), "found")
        .when(is_response, "empty")
        .otherwise("unparsable")
    )
    return joined.select(
        "barcode",
        outcome.alias("outcome"),
        F.coalesce("replies", F.lit(0)).cast("bigint").alias("replies"),
        F.when(outcome == "found", F.col("items")[0]).alias("item"),
    )


def device_catalog(results: DataFrame) -> DataFrame:
    """Maker, product, model and storage for each found barcode, from its first item."""
    found = results.where(F.col("outcome") == "found")
    return found.select("barcode", *[item_field(tag).alias(col) for col, tag in DEVICE_FIELDS.items()])


def lookup_outcomes(results: DataFrame) -> DataFrame:
    """Barcodes per outcome; all four outcomes listed, in fixed order, with zeros."""
    spark = results.sparkSession
    names = spark.createDataFrame(
        [(o, i) for i, o in enumerate(OUTCOMES, start=1)], "outcome string, outcome_rank int"
    )
    counts = results.groupBy("outcome").agg(F.count(F.lit(1)).alias("barcodes"))
    return names.join(counts, on="outcome", how="left").select(
        "outcome", "outcome_rank", F.coalesce("barcodes", F.lit(0)).cast("bigint").alias("barcodes")
    )


def device_misses(results: DataFrame) -> DataFrame:
    """Barcodes to look up again: every outcome but found, with the replies seen so far."""
    return results.where(F.col("outcome") != "found").select("barcode", "outcome", "replies")


def link_with_fallback(equipment: DataFrame, devices: DataFrame) -> DataFrame:
    """Link equipment rows to devices by barcode, else by class name.

    A row links by ``code`` when its barcode is a catalogued device; otherwise by ``class`` when
    its class name equals some device's product name, taking that class's smallest barcode.
    Both device-side inputs are one row per key (barcode, product name), so the joins never
    multiply equipment rows.
    """
    by_code = devices.select(F.col("barcode").alias("_code"))
    by_class = devices.where(F.col("product_name").isNotNull()).groupBy("product_name").agg(
        F.min("barcode").alias("_class_barcode")
    )
    e = equipment.select("equip_sku", "model_name", "udi_barcode", "equip_class")
    out = e.join(by_code, e["udi_barcode"] == by_code["_code"], "left").join(
        by_class, e["equip_class"] == by_class["product_name"], "left"
    )
    link_type = F.when(F.col("_code").isNotNull(), "code").when(F.col("_class_barcode").isNotNull(), "class")
    linked = F.when(F.col("_code").isNotNull(), F.col("_code")).otherwise(F.col("_class_barcode"))
    return out.select(
        "equip_sku", "model_name", "udi_barcode", "equip_class", linked.alias("linked_barcode"), link_type.alias("link_type")
    )
