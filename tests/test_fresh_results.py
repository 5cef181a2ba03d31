import glob
import os
import shutil

from pyspark.sql import functions as F

from hosplink import jobs


def test_jobs_see_files_that_land_later(spark, scratch):
    table = "sales_transactions.parquet"
    sales = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", table))
    half = F.pmod("line_id", F.lit(2))
    sales.where(half == 0).write.parquet(f"{scratch}/{table}")
    sales.where(half == 1).coalesce(1).write.parquet(f"{scratch}/later")
    total = lambda: jobs.rfm_segments(spark, scratch).agg(F.sum("Frequency")).first()[0]
    before = total()
    shutil.copy(glob.glob(f"{scratch}/later/part-*.parquet")[0], f"{scratch}/{table}/part-99999.parquet")
    assert total() > 1.5 * before
