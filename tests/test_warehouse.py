"""The published warehouse: whole versions only, the same tables as the single jobs."""

import pytest
from hosplink import jobs
from hosplink.plans import warehouse
from hosplink.sources import tables


def rows(df):
    return sorted(map(repr, df.collect()))


def test_refresh_of_empty_tables(spark, scratch):
    landed = {n: spark.createDataFrame([], tables.schema_of(n)) for n in tables.DATASET_TABLES}
    warehouse.refresh(spark, landed, scratch)
    report = warehouse.size_report(spark, scratch).collect()
    assert [(r.table_name, r.rows) for r in report] == [(n, 0) for n in warehouse.TABLES]
