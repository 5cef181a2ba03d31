"""Explicit schemas and loaders for the landed tables of the data set.

Every table is one Parquet directory (or file) named after the table under a data directory.
Reading with an explicit schema keeps ids as text (leading zeros and case matter) and lets the
scan prune columns and push filters down to Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Schemas of the tables a data set holds, as landed by the collectors and exports.
SCHEMAS: dict[str, str] = {
    "registry_responses": (
        "response_id bigint, region_code string, page_no int, status int, body string, "
        "fetched_at timestamp_ntz"
    ),
    "detail_responses": (
        "response_id bigint, topic string, ykiho string, status int, body string, "
        "fetched_at timestamp_ntz"
    ),
    "device_responses": (
        "response_id bigint, barcode string, status int, body string, fetched_at timestamp_ntz"
    ),
    "client_list": (
        "client_code string, client_name string, address string, ykiho string, "
        "old_grade string, registered_at timestamp_ntz"
    ),
    "sales_transactions": (
        "line_id bigint, order_id bigint, line_no int, client_code string, ykiho string, "
        "sales_date timestamp_ntz, sku string, product_name string, quantity bigint, "
        "unit_price decimal(18,2), amount decimal(18,2), loaded_at timestamp_ntz"
    ),
    "inventory_export": (
        "item_id bigint, name string, quantity bigint, attributes string, "
        "exported_at timestamp_ntz"
    ),
    "sku_equipment_map": "sku string, equip_sku string, equip_name string, equip_category string",
    "equipment_catalog": (
        "equip_sku string, model_name string, product_name string, sku string, "
        "udi_barcode string, equip_class string"
    ),
}

DATASET_TABLES: tuple[str, ...] = tuple(SCHEMAS)

# Histories that some jobs read beside the data set.
SCHEMAS |= {
    "purchase_prices": (
        "price_id bigint, sku string, valid_from timestamp_ntz, unit_cost decimal(18,2), recorded_at timestamp_ntz"
    ),
    "client_grade_history": "change_id bigint, client_code string, grade string, graded_at timestamp_ntz",
    "registry_recrawls": (
        "response_id bigint, crawl_no int, region_code string, page_no int, status int, body string, "
        "fetched_at timestamp_ntz"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Location of one table under a data directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(schema_of(name)).parquet(table_path(data_dir, name))


def read_dataset(
    spark: SparkSession, data_dir: str, names: tuple[str, ...] | None = None
) -> dict[str, DataFrame]:
    """Load one or all tables of a data set, keyed by table name."""
    return {n: read_table(spark, data_dir, n) for n in (names or DATASET_TABLES)}


def dataset_summary(spark: SparkSession, data_dir: str, names: tuple[str, ...] | None = None) -> DataFrame:
    """Row and column counts of every table of a data set.

    Each table is counted by its own distributed job, so a table that cannot be read (missing,
    not Parquet, corrupt pages) is reported with NULL counts while the others are still counted.
    Only the counts (one row per table) reach the driver.
    """
    rows = []
    for name in names or DATASET_TABLES:
        try:
            df = spark.read.parquet(table_path(data_dir, name))
            rows.append((name, df.count(), len(df.columns)))
        except Exception:  # an unreadable table is reported, not raised
            rows.append((name, None, None))
    return spark.createDataFrame(rows, "table_name string, rows bigint, columns bigint")
