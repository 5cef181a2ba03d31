"""Run a job over a data directory and publish its files, as a scheduled job would.

    python -m hosplink <job> <data_dir> <out_dir>

Each job writes what its users read: CSV with a byte-order mark for hand review in spreadsheet
tools, Parquet for downstream jobs, and short printed reports of counts.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from . import jobs
from .plans import details, inventory, registry, rfm
from .session import exists
from .sources import files, tables


def _parquet(df, path):
    df.write.parquet(path)


def publish(spark: SparkSession, job: str, data_dir: str, out_dir: str) -> None:
    out = out_dir.rstrip("/")
    if job == "rfm_segments":
        seg = jobs.rfm_segments(spark, data_dir)
        files.write_csv(seg, f"{out}/client_rfm_result")
        rfm.segment_counts(seg).show(truncate=False)
    elif job == "registry_extract":
        reg = jobs.registry_extract(spark, data_dir)
        _parquet(reg, f"{out}/registry")
        files.write_csv(spark.read.parquet(f"{out}/registry"), f"{out}/registry_csv")
    elif job == "link_clients":
        _parquet(jobs.registry_extract(spark, data_dir), f"{out}/registry")
        files.write_csv(jobs.link_clients(spark, data_dir), f"{out}/matching_result")
    elif job in ("fuzzy_candidates", "device_catalog", "clean_inventory"):
        files.write_csv(getattr(jobs, job)(spark, data_dir), f"{out}/{job}")
        if job == "device_catalog":
            jobs.lookup_outcomes(spark, data_dir).show(truncate=False)
    elif job == "inventory_all_attributes":
        rows, names = inventory.inventory_all_attributes(tables.read_table(spark, data_dir, "inventory_export"))
        inventory.write_wide(rows, names, f"{out}/{job}")
    elif job == "detail_records":
        details.write_records_by_topic(jobs.detail_records(spark, data_dir), f"{out}/detail_records")
    elif job == "detail_file_publish":
        # Here data_dir is the folder of the landed CSV files.
        details.publish_detail_files(spark, data_dir, f"{out}/hospital_detail").show(truncate=False)
    elif job == "detail_tables":
        details.publish_detail_tables(jobs.detail_records(spark, data_dir), f"{out}/hospital_detail").show(truncate=False)
    elif job == "sales_line_dedup":
        sales = tables.read_table(spark, data_dir, "sales_transactions")
        _parquet(rfm.unique_lines(sales), f"{out}/sales_lines")
        kept = spark.read.parquet(f"{out}/sales_lines").count()
        print(f"removed {sales.count() - kept} repeated rows; kept {kept} lines")
    elif job == "registry_upsert":
        # Page-reply state in numbered versions; each run folds the landed replies into the
        # newest version, so rerunning on the same replies leaves the same facility table.
        state_root = f"{out}/registry_pages"
        batch = tables.read_table(spark, data_dir, "registry_responses")
        current, version = None, 0
        if exists(spark, state_root):
            states = spark.read.schema(tables.SCHEMAS["registry_responses"] + ", v int").parquet(state_root)
            version = states.agg(F.max("v")).first()[0] or 0
            current = states.where(F.col("v") == version).drop("v") if version else None
        merged = registry.merge_page_replies(current, batch)
        _parquet(merged, f"{state_root}/v={version + 1}")
        state = spark.read.schema(tables.schema_of("registry_responses")).parquet(f"{state_root}/v={version + 1}")
        _parquet(registry.facility_table(state), f"{out}/facilities/v={version + 1}")
    elif job == "warehouse_refresh":
        jobs.warehouse_refresh(spark, data_dir, f"{out}/warehouse").show(truncate=False)
    elif job == "facility_profile":
        files.write_dataset({"facility_profile": jobs.facility_profile(spark, data_dir)}, f"{out}/analysis")
    else:
        _parquet(getattr(jobs, job)(spark, data_dir), f"{out}/{job}")


def main(argv: list[str] | None = None) -> None:
    import sys

    args = argv if argv is not None else sys.argv[1:]
    if len(args) != 3:
        raise SystemExit(__doc__)
    spark = SparkSession.builder.appName(f"hosplink-{args[0]}").getOrCreate()
    publish(spark, *args)
