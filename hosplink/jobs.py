"""Jobs over a data directory: each reads the landed tables it needs and returns its result.

Every function takes ``(spark, data_dir)`` — ``data_dir`` holds one Parquet table per name in
``sources.tables.SCHEMAS`` — and returns a DataFrame. Some steps run before it returns: they write
intermediate tables or collect small bounded values (quantile cut points, tag names, convergence
flags). The ``publish`` module writes results where a job publishes files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .operators import stats
from .plans import analysis, commerce, details, devices, inventory, key_audit, linkage, marts, registry, rfm, warehouse
from .session import fresh_folder, written
from .sources import tables
from .sources.replies import with_reply_checks


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return tables.read_table(spark, data_dir, name)


# --- registry ---------------------------------------------------------------------------------

def registry_extract(spark, data_dir):
    return registry.registry_extract(_t(spark, data_dir, "registry_responses"))


def registry_page_prefix(spark, data_dir):
    return registry.registry_page_prefix(_t(spark, data_dir, "registry_responses"))


def registry_upsert(spark, data_dir):
    return registry.facility_table(_t(spark, data_dir, "registry_responses"))


def prospect_facilities(spark, data_dir):
    return analysis.prospect_facilities(
        registry_upsert(spark, data_dir), _t(spark, data_dir, "client_list"), _t(spark, data_dir, "sales_transactions")
    )


def response_quarantine(spark, data_dir):
    parts = []
    for name in ("registry_responses", "detail_responses", "device_responses"):
        checked = with_reply_checks(_t(spark, data_dir, name).select("response_id", "status", "body"))
        parts.append(
            checked.where(F.col("reason").isNotNull()).select(
                F.lit(name).alias("source"), "response_id", "reason"
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def client_closures(spark, data_dir):
    listings = registry.registry_extract(_t(spark, data_dir, "registry_responses"), with_fetched_at=True)
    return registry.client_closures(
        _t(spark, data_dir, "client_list"),
        listings,
        registry.facility_dimension(listings),
        registry.current_listings(_t(spark, data_dir, "registry_recrawls")),
    )


# --- details ----------------------------------------------------------------------------------

def detail_records(spark, data_dir):
    return details.detail_records(_t(spark, data_dir, "detail_responses"))


def detail_tables(spark, data_dir):
    return details.detail_table_summary(detail_records(spark, data_dir))


def detail_request_plan(spark, data_dir):
    ids = details.registry_facility_ids(registry_extract(spark, data_dir))
    return details.detail_request_plan(ids, _t(spark, data_dir, "detail_responses"))


def detail_topic_summary(spark, data_dir):
    return details.detail_topic_summary(detail_request_plan(spark, data_dir), detail_records(spark, data_dir))


# --- devices ----------------------------------------------------------------------------------

def _lookups(spark, data_dir):
    return devices.lookup_results(_t(spark, data_dir, "equipment_catalog"), _t(spark, data_dir, "device_responses"))


def device_catalog(spark, data_dir):
    return devices.device_catalog(_lookups(spark, data_dir))


def lookup_outcomes(spark, data_dir):
    return devices.lookup_outcomes(_lookups(spark, data_dir))


def device_misses(spark, data_dir):
    return devices.device_misses(_lookups(spark, data_dir))


def link_with_fallback(spark, data_dir):
    return devices.link_with_fallback(_t(spark, data_dir, "equipment_catalog"), device_catalog(spark, data_dir))


# --- inventory --------------------------------------------------------------------------------

def inventory_attributes(spark, data_dir):
    return inventory.inventory_attributes(_t(spark, data_dir, "inventory_export"))


def clean_inventory(spark, data_dir):
    return inventory.clean_inventory(_t(spark, data_dir, "inventory_export"))


def inventory_attribute_keys(spark, data_dir):
    return inventory.attribute_keys(inventory_attributes(spark, data_dir))


def inventory_all_attributes(spark, data_dir):
    return inventory.inventory_all_attributes(_t(spark, data_dir, "inventory_export"))[0]


def stock_expiry_risk(spark, data_dir):
    return inventory.stock_expiry_risk(clean_inventory(spark, data_dir), _t(spark, data_dir, "sales_transactions"))


# --- linkage ----------------------------------------------------------------------------------

def link_clients(spark, data_dir):
    return linkage.link_clients(_t(spark, data_dir, "client_list"), registry_extract(spark, data_dir))


def fuzzy_candidates(spark, data_dir):
    return linkage.fuzzy_candidates(_t(spark, data_dir, "client_list"), registry_extract(spark, data_dir))


def exact_token_matches(spark, data_dir):
    return linkage.exact_token_matches(_t(spark, data_dir, "client_list"), registry_extract(spark, data_dir))


def match_accuracy(spark, data_dir):
    return linkage.match_accuracy(
        link_clients(spark, data_dir), _t(spark, data_dir, "client_list"), registry_extract(spark, data_dir)
    )


def confirmed_link_scores(spark, data_dir):
    return linkage.confirmed_link_scores(_t(spark, data_dir, "client_list"), registry_upsert(spark, data_dir))


def shared_match_groups(spark, data_dir):
    return linkage.shared_match_groups(link_clients(spark, data_dir))


def client_duplicate_groups(spark, data_dir):
    return linkage.client_duplicate_groups(_t(spark, data_dir, "client_list"), link_clients(spark, data_dir))


def client_registry_enrichment(spark, data_dir):
    return analysis.client_registry_enrichment(_t(spark, data_dir, "client_list"), registry_upsert(spark, data_dir))


# --- marts ------------------------------------------------------------------------------------

def _detail(spark, data_dir):
    return _t(spark, data_dir, "detail_responses")


def facility_features(spark, data_dir):
    return marts.facility_features(_detail(spark, data_dir), _t(spark, data_dir, "client_list"))


def department_doctor_lists(spark, data_dir):
    return marts.department_doctor_lists(marts.department_items(_detail(spark, data_dir)))


def equipment_unit_lists(spark, data_dir):
    return marts.equipment_unit_lists(marts.equipment_items(_detail(spark, data_dir)))


def nursing_grade_lists(spark, data_dir):
    return marts.nursing_grade_lists(marts.nursing_items(_detail(spark, data_dir)))


def dialysis_flags(spark, data_dir):
    return marts.dialysis_flags(marts.equipment_items(_detail(spark, data_dir)))


def specialist_counts(spark, data_dir):
    return marts.specialist_counts(marts.specialist_items(_detail(spark, data_dir)))


def sales_mart(spark, data_dir):
    return marts.sales_mart(_t(spark, data_dir, "sales_transactions"), _t(spark, data_dir, "sku_equipment_map"))


def sku_equipment_lists(spark, data_dir):
    return marts.sku_equipment_lists(_t(spark, data_dir, "sku_equipment_map"))


def equipment_master(spark, data_dir):
    return marts.equipment_master(_t(spark, data_dir, "equipment_catalog"), _t(spark, data_dir, "sku_equipment_map"))


def equipment_master_intended(spark, data_dir):
    return marts.equipment_master(
        _t(spark, data_dir, "equipment_catalog"), _t(spark, data_dir, "sku_equipment_map"), exclude_legacy=True
    )


def sku_mapping_dedup(spark, data_dir):
    return marts.sku_mapping_dedup(_t(spark, data_dir, "sku_equipment_map"))


def dataset_summary(spark, data_dir):
    return tables.dataset_summary(spark, data_dir)


def sales_line_dedup(spark, data_dir):
    return rfm.unique_lines(_t(spark, data_dir, "sales_transactions"))


# --- RFM --------------------------------------------------------------------------------------

def _sales(spark, data_dir):
    return _t(spark, data_dir, "sales_transactions")


def rfm_metrics(spark, data_dir):
    return rfm.rfm_metrics(_sales(spark, data_dir))


def rfm_segments(spark, data_dir):
    return rfm.rfm_segments(_sales(spark, data_dir))


def rfm_segments_by_client(spark, data_dir):
    return rfm.rfm_segments_by_client(_sales(spark, data_dir))


def quantile_edges(spark, data_dir):
    return rfm.metric_quintile_edges(rfm_metrics(spark, data_dir))


def approx_quintile_edges(spark, data_dir):
    return rfm.metric_approx_quintile_edges(rfm_metrics(spark, data_dir))


def segment_counts(spark, data_dir):
    return rfm.segment_counts(rfm_segments(spark, data_dir))


def client_regrade(spark, data_dir):
    return analysis.client_regrade(_t(spark, data_dir, "client_list"), rfm_segments(spark, data_dir))


def blended_grade(spark, data_dir):
    return analysis.blended_grade(client_regrade(spark, data_dir))


# --- analysis ---------------------------------------------------------------------------------

def _detail_parts(spark, data_dir):
    """Dialysis flags and department items from one parse of the detail replies."""
    detail = _detail(spark, data_dir)
    flags = marts.dialysis_flags(marts.equipment_items(detail))
    departments = marts.department_items(detail)
    return flags, departments


def facility_profile(spark, data_dir):
    flags, departments = _detail_parts(spark, data_dir)
    return analysis.facility_profile(
        rfm_segments(spark, data_dir),
        registry_upsert(spark, data_dir),
        flags,
        departments,
        _t(spark, data_dir, "client_list"),
    )


def column_roles(spark, data_dir):
    return analysis.column_roles(facility_profile(spark, data_dir))


def segment_class_mix(spark, data_dir):
    return analysis.segment_class_mix(rfm_segments(spark, data_dir), registry_upsert(spark, data_dir))


def dialysis_targets(spark, data_dir):
    return analysis.dialysis_targets(rfm_segments(spark, data_dir), dialysis_flags(spark, data_dir))


def contingency_table(spark, data_dir):
    return analysis.grade_contingency(facility_profile(spark, data_dir))


def chi_square(spark, data_dir):
    return analysis.grade_chi_square(facility_profile(spark, data_dir))


def chi_square_yates(spark, data_dir):
    return analysis.vip_top_grade_chi_square(facility_profile(spark, data_dir))


def chi_square_expected(spark, data_dir):
    return analysis.grade_chi_square_cells(facility_profile(spark, data_dir))


def anova(spark, data_dir):
    return stats.anova(facility_profile(spark, data_dir), "old_grade", "Monetary")


def box_summary(spark, data_dir):
    return stats.box_summary(facility_profile(spark, data_dir), "old_grade", "Monetary")


def pearson(spark, data_dir):
    return stats.pearson(facility_profile(spark, data_dir), "Frequency", "Monetary")


def linear_fit(spark, data_dir):
    return stats.linear_fit(facility_profile(spark, data_dir), "Frequency", "Monetary")


def grade_drivers(spark, data_dir):
    return analysis.grade_drivers(facility_profile(spark, data_dir))


def trait_test_matrix(spark, data_dir):
    return analysis.trait_test_matrix(facility_profile(spark, data_dir))


def top_grade_factors(spark, data_dir):
    return analysis.top_grade_factors(facility_profile(spark, data_dir))


def new_client_sales_forecast(spark, data_dir):
    flags, departments = _detail_parts(spark, data_dir)
    traits = analysis.facility_traits(registry_upsert(spark, data_dir), flags, departments)
    return analysis.new_client_sales_forecast(traits, facility_profile(spark, data_dir))


def monthly_category_sales(spark, data_dir):
    return marts.monthly_category_sales(_t(spark, data_dir, "sales_transactions"), _t(spark, data_dir, "sku_equipment_map"))


def segment_transitions(spark, data_dir):
    return rfm.segment_transitions(_t(spark, data_dir, "sales_transactions"))


def churn_watch(spark, data_dir):
    return rfm.churn_watch(_t(spark, data_dir, "sales_transactions"))


def registry_change_log(spark, data_dir):
    return registry.registry_change_log(registry.every_listing(_t(spark, data_dir, "registry_responses")))


# --- what clients buy -------------------------------------------------------------------------

def client_product_margin(spark, data_dir):
    return commerce.client_product_margin(_sales(spark, data_dir), _t(spark, data_dir, "purchase_prices"))


def grade_change_sales(spark, data_dir):
    return commerce.grade_change_sales(_t(spark, data_dir, "client_grade_history"), _sales(spark, data_dir))


def bought_together(spark, data_dir):
    return commerce.bought_together(_sales(spark, data_dir))


def product_recommendations(spark, data_dir):
    return commerce.product_recommendations(_sales(spark, data_dir))


def equipment_sales_gaps(spark, data_dir):
    return commerce.equipment_sales_gaps(
        marts.equipment_items(_t(spark, data_dir, "detail_responses")),
        *[_t(spark, data_dir, name) for name in ("equipment_catalog", "sku_equipment_map", "client_list")],
        _sales(spark, data_dir),
    )


def market_coverage(spark, data_dir):
    return commerce.market_coverage(
        registry_upsert(spark, data_dir), prospect_facilities(spark, data_dir), rfm_metrics(spark, data_dir)
    )


def facility_feature_summary(spark, data_dir):
    summary = marts.facility_feature_summary(_t(spark, data_dir, "detail_responses"), _t(spark, data_dir, "client_list"))
    return written(summary, "facility_feature_summary")


def join_key_audit(spark, data_dir):
    landed = {column.split(".")[0] for column in key_audit.JOINS} | {"sku_equipment_map"}
    found = {name: _t(spark, data_dir, name) for name in landed}
    found |= {"registry_upsert": registry_upsert(spark, data_dir), "device_catalog": device_catalog(spark, data_dir)}
    return key_audit.join_key_audit(found)


# --- the whole warehouse ----------------------------------------------------------------------

def warehouse_refresh(spark, data_dir, out_dir=None):
    """Publish all warehouse tables in ``out_dir``, or a new folder beside the intermediate tables."""
    root = out_dir or fresh_folder(spark, "warehouse")
    warehouse.refresh(spark, tables.read_dataset(spark, data_dir), root)
    return warehouse.size_report(spark, root)
