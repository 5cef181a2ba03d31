"""Warehouse marts: facility features, sales per product, and the equipment master.

Each mart aggregates before it joins, so the joins meet one row per key on the aggregated side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import int_from_text, labelled_entry
from ..operators.rollup import any_flag, distinct_list, labelled_list
from ..session import written
from .details import good_items, items_of_topic, topic_items
from .rfm import unique_lines

DIALYSIS_MACHINE = "인공신장기"
# Departments whose specialists the mart counts: output column -> department name.
KEY_DEPARTMENTS = {
    "cnt_family_med": "가정의학과",
    "cnt_internal_med": "내과",
    "cnt_urology": "비뇨의학과",
}
LEGACY_MODEL = "Legacy_Model_A"
LEGACY_CATEGORY = "Urinalysis"


# Tags each mart part reads from its topic's items.
DEPARTMENT_TAGS = ("yadmNm", "dgsbjtCd", "dgsbjtCdNm", "ddt")
EQUIPMENT_TAGS = ("oftCd", "oftCdNm", "oftCnt")
NURSING_TAGS = ("typeCd", "gradeNm", "grade")
SPECIALIST_TAGS = ("dgsbjtCdNm", "mdeptSdrCnt")
FACILITY_TAGS = ("premBedCnt", "opRoomCnt")


def department_items(responses: DataFrame) -> DataFrame:
    return topic_items(responses, "dgsbjt_info", DEPARTMENT_TAGS)


def equipment_items(responses: DataFrame) -> DataFrame:
    return topic_items(responses, "equip_info", EQUIPMENT_TAGS)


def nursing_items(responses: DataFrame) -> DataFrame:
    return topic_items(responses, "nursing_info", NURSING_TAGS)


def specialist_items(responses: DataFrame) -> DataFrame:
    return topic_items(responses, "sdr_info", SPECIALIST_TAGS)


def facility_items(responses: DataFrame) -> DataFrame:
    return topic_items(responses, "facility_info", FACILITY_TAGS)


def department_doctor_lists(departments: DataFrame) -> DataFrame:
    """Per (ykiho, display name): ``dept(doctors)`` entries ordered by department code."""
    return departments.groupBy("ykiho", F.col("yadmNm").alias("hospital_name")).agg(
        labelled_list(labelled_entry("dgsbjtCdNm", "ddt"), F.col("dgsbjtCd")).alias("doctors_by_subject")
    )


def equipment_rollup(equipment: DataFrame) -> DataFrame:
    """Per facility, in one aggregate: the ordered ``name(units)`` list, unit total and the
    dialysis flag (both read from the same items)."""
    return equipment.groupBy("ykiho").agg(
        labelled_list(labelled_entry("oftCdNm", "oftCnt"), F.col("oftCd")).alias("equipment_list"),
        F.sum(int_from_text("oftCnt")).cast("bigint").alias("total_equip_count"),
        any_flag(F.col("oftCdNm").contains(DIALYSIS_MACHINE)).alias("has_dialysis_machine"),
    )


def equipment_unit_lists(equipment: DataFrame) -> DataFrame:
    return equipment_rollup(equipment).select("ykiho", "equipment_list")


def dialysis_flags(equipment: DataFrame) -> DataFrame:
    return equipment_rollup(equipment).select("ykiho", "total_equip_count", "has_dialysis_machine")


def nursing_grade_lists(nursing: DataFrame) -> DataFrame:
    """Per facility: ``class(grade)`` entries ordered by class code."""
    return nursing.groupBy("ykiho").agg(
        labelled_list(labelled_entry("gradeNm", "grade"), F.col("typeCd")).alias("nursing_grade_info")
    )


def specialist_counts(specialists: DataFrame) -> DataFrame:
    """Per facility: specialists in family medicine, internal medicine and urology.

    A term is the count for the named department and 0 for others; unreadable counts are
    skipped, and a sum of nothing readable is NULL.
    """
    n = int_from_text("mdeptSdrCnt")
    return specialists.groupBy("ykiho").agg(
        *[
            F.sum(F.when(F.col("dgsbjtCdNm") == dept, n).otherwise(F.lit(0))).cast("bigint").alias(col)
            for col, dept in KEY_DEPARTMENTS.items()
        ]
    )


def facility_features(responses: DataFrame, clients: DataFrame) -> DataFrame:
    """The facility feature mart, joined as the warehouse query does.

    Base rows are the distinct (ykiho, display name) pairs of the department items; every other
    part is left-joined on ykiho, so a facility with k display names, m client rows and g
    facility items yields k * k * max(m, 1) * max(g, 1) rows.
    """
    # Every part reads the same replies: parse them once for all topics and keep the items.
    items = written(good_items(responses), "items")
    departments = items_of_topic(items, "dgsbjt_info", DEPARTMENT_TAGS)
    base = departments.select("ykiho", F.col("yadmNm").alias("hospital_name")).distinct()
    doctors = department_doctor_lists(departments).select("ykiho", "doctors_by_subject")
    equipment = equipment_rollup(items_of_topic(items, "equip_info", EQUIPMENT_TAGS))
    nursing = nursing_grade_lists(items_of_topic(items, "nursing_info", NURSING_TAGS))
    specialists = specialist_counts(items_of_topic(items, "sdr_info", SPECIALIST_TAGS))
    beds = items_of_topic(items, "facility_info", FACILITY_TAGS).select(
        "ykiho",
        int_from_text("premBedCnt").alias("vip_beds"),
        int_from_text("opRoomCnt").alias("operating_rooms"),
    )
    client_rows = clients.where(F.col("ykiho").isNotNull()).select("ykiho", F.lit(1).alias("_client"))
    out = (
        base.join(client_rows, on="ykiho", how="left")
        .join(doctors, on="ykiho", how="left")
        .join(equipment, on="ykiho", how="left")
        .join(nursing, on="ykiho", how="left")
        .join(specialists, on="ykiho", how="left")
        .join(beds, on="ykiho", how="left")
    )
    return out.select(
        "ykiho",
        "hospital_name",
        "doctors_by_subject",
        "equipment_list",
        "nursing_grade_info",
        "total_equip_count",
        "has_dialysis_machine",
        "cnt_family_med",
        "cnt_internal_med",
        "cnt_urology",
        "vip_beds",
        "operating_rooms",
    )


def facility_feature_summary(responses: DataFrame, clients: DataFrame) -> DataFrame:
    """The facility features with one row per facility, so that joins to them multiply nothing.

    Where a facility has several display names or facility items, that of the lowest item number
    stands; where several clients share it, the smallest client code.
    """
    items = written(good_items(responses), "items")
    named = F.when(F.col("yadmNm") != "", F.col("item_no"))
    base = items_of_topic(items, "dgsbjt_info", DEPARTMENT_TAGS).groupBy("ykiho").agg(
        F.min_by("yadmNm", named).alias("hospital_name"),
        labelled_list(labelled_entry("dgsbjtCdNm", "ddt"), F.col("dgsbjtCd")).alias("doctors_by_subject"),
    )
    beds = items_of_topic(items, "facility_info", FACILITY_TAGS).groupBy("ykiho").agg(
        F.min_by(
            F.struct(int_from_text("premBedCnt").alias("vip_beds"), int_from_text("opRoomCnt").alias("operating_rooms")), "item_no"
        ).alias("_beds")
    ).select("ykiho", "_beds.*")
    parts = [
        clients.groupBy("ykiho").agg(F.min("client_code").alias("client_code")),
        equipment_rollup(items_of_topic(items, "equip_info", EQUIPMENT_TAGS)),
        nursing_grade_lists(items_of_topic(items, "nursing_info", NURSING_TAGS)),
        specialist_counts(items_of_topic(items, "sdr_info", SPECIALIST_TAGS)),
        beds,
    ]
    for part in parts:
        base = base.join(part, "ykiho", "left")
    return base.select(
        "ykiho", "hospital_name", "client_code", "doctors_by_subject", "equipment_list", "nursing_grade_info", "total_equip_count",
        "has_dialysis_machine", *KEY_DEPARTMENTS, F.col("vip_beds").cast("bigint"), F.col("operating_rooms").cast("bigint"),
    )


def sku_equipment_lists(mapping: DataFrame) -> DataFrame:
    """Per SKU: sorted distinct model names and categories, and the number of models."""
    return mapping.groupBy("sku").agg(
        distinct_list(F.col("equip_name")).alias("compatible_equipments"),
        distinct_list(F.col("equip_category")).alias("equipment_category"),
        F.count_distinct("equip_sku").cast("bigint").alias("models"),
    )


def sales_mart(sales: DataFrame, mapping: DataFrame) -> DataFrame:
    """Per (SKU, product name) as stored: mean unit price and the equipment it serves.

    The mean is the exact decimal sum over the count, as a double.
    """
    lines = unique_lines(sales, ["line_id", "sku", "product_name", "unit_price"])
    prices = lines.groupBy("sku", "product_name").agg(
        (F.sum("unit_price").cast("double") / F.count("unit_price")).alias("avg_purchase_price")
    )
    lists = sku_equipment_lists(mapping).select("sku", "compatible_equipments", "equipment_category")
    return prices.join(lists, on="sku", how="left").select(
        F.col("sku").alias("SKU"), "product_name", "avg_purchase_price", "compatible_equipments", "equipment_category"
    )


def sku_mapping_dedup(mapping: DataFrame) -> DataFrame:
    return mapping.select("sku", "equip_sku", "equip_name", "equip_category").distinct()


def equipment_master(equipment: DataFrame, mapping: DataFrame, exclude_legacy: bool = False) -> DataFrame:
    """Equipment models with their mapped SKU and category, plus per-SKU model and category lists.

    By default the filter is the warehouse's as written: a row stays when it has a model name,
    or when its category is known and not the legacy category; with ``exclude_legacy=True`` it
    drops exactly the legacy model in the legacy category. The SKU comes from the mapping, so
    unmapped equipment has none and is dropped.
    """
    m = sku_mapping_dedup(mapping)
    e = equipment.select("equip_sku", "model_name", "product_name", F.col("sku").alias("_e_sku"))
    joined = e.join(m.select(F.col("sku").alias("SKU"), F.col("equip_category").alias("category")).distinct(),
                    F.col("_e_sku") == F.col("SKU"), "left")
    rows = joined.select("category", "equip_sku", "model_name", "SKU", "product_name").distinct()
    if exclude_legacy:
        keep = ~((F.col("model_name") == LEGACY_MODEL) & (F.col("category") == LEGACY_CATEGORY))
        keep = F.coalesce(keep, F.lit(True))
    else:
        keep = ~((F.col("model_name") == LEGACY_MODEL) & (F.col("category") == LEGACY_CATEGORY)) | F.col(
            "model_name"
        ).isNotNull()
        keep = F.coalesce(keep, F.lit(False))
    kept = rows.where(keep & F.col("SKU").isNotNull())
    lists = kept.groupBy("SKU").agg(
        distinct_list(F.col("model_name")).alias("model_list"),
        distinct_list(F.col("category")).alias("category_list"),
    )
    return kept.join(lists, on="SKU", how="inner").select(
        "category", "equip_sku", "model_name", "SKU", "product_name", "model_list", "category_list"
    )


# The marts stated as SQL (DuckDB dialect, tables as views under their names); tests
# compare the jobs with these statements.
SKU_MAPPING_DEDUP_SQL = "SELECT DISTINCT sku, equip_sku, equip_name, equip_category FROM sku_equipment_map"

SKU_EQUIPMENT_LISTS_SQL = """
SELECT sku,
       nullif(array_to_string(list_sort(list_distinct(list(equip_name) FILTER (WHERE equip_name IS NOT NULL))), ', '), '') AS compatible_equipments,
       nullif(array_to_string(list_sort(list_distinct(list(equip_category) FILTER (WHERE equip_category IS NOT NULL))), ', '), '') AS equipment_category,
       CAST(count(DISTINCT equip_sku) AS BIGINT) AS models
FROM sku_equipment_map GROUP BY sku
"""

SALES_MART_SQL = """
WITH lines AS (SELECT DISTINCT * FROM sales_transactions),
prices AS (
  SELECT sku, product_name, CAST(sum(unit_price) AS DOUBLE) / count(unit_price) AS avg_purchase_price
  FROM lines GROUP BY sku, product_name),
lists AS (""" + SKU_EQUIPMENT_LISTS_SQL + """)
SELECT p.sku AS SKU, p.product_name, p.avg_purchase_price, l.compatible_equipments, l.equipment_category
FROM prices p LEFT JOIN lists l ON p.sku = l.sku
"""

_EQUIPMENT_MASTER_SQL = """
WITH m AS (SELECT DISTINCT * FROM sku_equipment_map),
rows AS (
  SELECT DISTINCT m.equip_category AS category, e.equip_sku, e.model_name, m.sku AS SKU, e.product_name
  FROM equipment_catalog e LEFT JOIN m ON e.sku = m.sku),
kept AS (SELECT * FROM rows WHERE ({keep}) AND SKU IS NOT NULL),
lists AS (
  SELECT SKU,
         nullif(array_to_string(list_sort(list_distinct(list(model_name) FILTER (WHERE model_name IS NOT NULL))), ', '), '') AS model_list,
         nullif(array_to_string(list_sort(list_distinct(list(category) FILTER (WHERE category IS NOT NULL))), ', '), '') AS category_list
  FROM kept GROUP BY SKU)
SELECT k.category, k.equip_sku, k.model_name, k.SKU, k.product_name, l.model_list, l.category_list
FROM kept k JOIN lists l ON k.SKU = l.SKU
"""

EQUIPMENT_MASTER_SQL = _EQUIPMENT_MASTER_SQL.format(
    keep="NOT (model_name = 'Legacy_Model_A' AND category = 'Urinalysis') OR model_name IS NOT NULL"
)
EQUIPMENT_MASTER_INTENDED_SQL = _EQUIPMENT_MASTER_SQL.format(
    keep="coalesce(NOT (model_name = 'Legacy_Model_A' AND category = 'Urinalysis'), TRUE)"
)


def monthly_category_sales(sales: DataFrame, mapping: DataFrame) -> DataFrame:
    """Per month and equipment category: sales amount, lines and facilities of the consumables
    that serve that category.

    A SKU serving several categories counts in each of them; lines without a mapped SKU fall
    under a NULL category, so the months add up to all sales. Lines are counted once.
    """
    lines = unique_lines(sales, ["line_id", "sku", "sales_date", "amount", "ykiho"])
    categories = mapping.where(F.col("equip_category").isNotNull()).select("sku", "equip_category").distinct()
    joined = lines.join(categories, on="sku", how="left")
    return joined.groupBy(F.date_trunc("month", F.col("sales_date")).cast("date").alias("month"), "equip_category").agg(
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)").alias("amount"),
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.count_distinct("ykiho").cast("bigint").alias("facilities"),
    )

MONTHLY_CATEGORY_SALES_SQL = """
WITH lines AS (SELECT DISTINCT line_id, sku, sales_date, amount, ykiho FROM sales_transactions),
cats AS (SELECT DISTINCT sku, equip_category FROM sku_equipment_map WHERE equip_category IS NOT NULL)
SELECT CAST(date_trunc('month', l.sales_date) AS DATE) AS month, c.equip_category,
       CAST(coalesce(sum(l.amount), 0) AS DECIMAL(28,2)) AS amount,
       CAST(count(*) AS BIGINT) AS lines,
       CAST(count(DISTINCT l.ykiho) AS BIGINT) AS facilities
FROM lines l LEFT JOIN cats c ON l.sku = c.sku
GROUP BY 1, 2
"""
