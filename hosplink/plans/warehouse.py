"""The whole warehouse in one run: every mart and analysis table, published together or not at all."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.versions import publish_together, read_current
from . import analysis, devices, inventory, marts, registry, rfm

TABLES = (
    "registry_upsert",
    "client_registry_enrichment",
    "facility_features",
    "sales_mart",
    "equipment_master",
    "device_catalog",
    "clean_inventory",
    "rfm_segments",
    "facility_profile",
    "client_regrade",
)


def refresh(spark: SparkSession, landed: dict[str, DataFrame], root: str) -> int:
    """Build the ten ``TABLES`` from the landed ones and publish them as a new version in ``root``.

    All read the files that ``landed`` listed when it was opened, so data that arrives during the
    run waits for the next one. The facility registry and the grading are built once; the tables that
    need them read them as written. A run builds on no earlier one, so the same data give the same tables.
    """
    clients, sales, details = landed["client_list"], landed["sales_transactions"], landed["detail_responses"]
    catalog, mapping = landed["equipment_catalog"], landed["sku_equipment_map"]

    def build(put):
        facilities = put("registry_upsert", registry.facility_table(landed["registry_responses"]))
        put("client_registry_enrichment", analysis.client_registry_enrichment(clients, facilities))
        put("facility_features", marts.facility_features(details, clients))
        put("sales_mart", marts.sales_mart(sales, mapping))
        put("equipment_master", marts.equipment_master(catalog, mapping))
        put("device_catalog", devices.device_catalog(devices.lookup_results(catalog, landed["device_responses"])))
        put("clean_inventory", inventory.clean_inventory(landed["inventory_export"]))
        segments = put("rfm_segments", rfm.rfm_segments(sales))
        flags, departments = marts.dialysis_flags(marts.equipment_items(details)), marts.department_items(details)
        put("facility_profile", analysis.facility_profile(segments, facilities, flags, departments, clients))
        put("client_regrade", analysis.client_regrade(clients, segments))

    return publish_together(spark, root, build)


def size_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows of each table in the current version and the facilities in it, NULL where it has no ykiho."""

    def sizes(name: str) -> DataFrame:
        table = read_current(spark, root, name)
        facilities = F.count_distinct("ykiho") if "ykiho" in table.columns else F.lit(None).cast("bigint")
        return table.agg(F.lit(name).alias("table_name"), F.count("*").alias("rows"), facilities.alias("facilities"))

    return reduce(DataFrame.unionByName, map(sizes, TABLES))
