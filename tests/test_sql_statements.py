"""Jobs against SQL statements of their results, run by DuckDB over the same tables."""

import decimal
import os

import duckdb
import pytest

from conftest import data_dir
from hosplink import jobs
from hosplink.plans import analysis, commerce, marts, rfm

STATEMENTS = {
    "sales_line_dedup": rfm.SALES_LINE_DEDUP_SQL,
    "rfm_metrics": rfm.RFM_METRICS_SQL,
    "rfm_segments": rfm.RFM_SEGMENTS_SQL,
    "rfm_segments_by_client": rfm.RFM_SEGMENTS_BY_CLIENT_SQL,
    "segment_counts": rfm.SEGMENT_COUNTS_SQL,
    "quantile_edges": rfm.QUANTILE_EDGES_SQL,
    "client_regrade": analysis.client_regrade_sql(rfm.RFM_SEGMENTS_SQL),
    "sku_mapping_dedup": marts.SKU_MAPPING_DEDUP_SQL,
    "sku_equipment_lists": marts.SKU_EQUIPMENT_LISTS_SQL,
    "sales_mart": marts.SALES_MART_SQL,
    "equipment_master": marts.EQUIPMENT_MASTER_SQL,
    "equipment_master_intended": marts.EQUIPMENT_MASTER_INTENDED_SQL,
    "monthly_category_sales": marts.MONTHLY_CATEGORY_SALES_SQL,
    "client_product_margin": commerce.CLIENT_PRODUCT_MARGIN_SQL,
    "grade_change_sales": commerce.GRADE_CHANGE_SALES_SQL,
    "bought_together": commerce.BOUGHT_TOGETHER_SQL,
    "product_recommendations": commerce.PRODUCT_RECOMMENDATIONS_SQL,
}


def _norm(v):
    if isinstance(v, (float, decimal.Decimal)):
        return round(float(v), 4)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def db(request):
    d = data_dir(request.param)
    con = duckdb.connect()
    for f in os.listdir(d):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{d}/{f}'")
    return d, con


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_sql_statement(spark, db, name):
    d, con = db
    expected = con.execute(STATEMENTS[name]).fetchall()
    columns = [c[0] for c in con.description]
    df = getattr(jobs, name)(spark, d)
    assert df.columns == columns
    assert _rows(df.collect()) == _rows(expected)
