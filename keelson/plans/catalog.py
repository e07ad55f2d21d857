"""Every named job of the library and the SQL that states what some of them return.

``JOBS`` maps a job name to its function ``(spark, base_dir) -> DataFrame``.
``reference_sql(name)`` returns the plain SQL (DuckDB dialect, tables as
views under their own names) that independently states a job's result, for
the jobs whose result SQL can state; the test suite compares the two.
"""

from __future__ import annotations

from importlib import resources

from keelson.plans import api, checks, clinical, retail, upkeep

JOBS = {
    "medication_label_positions": clinical.medication_label_positions,
    "hb_change_by_ethnicity": clinical.hb_change_by_ethnicity,
    "weekend_due_dates": clinical.weekend_due_dates,
    "insulin_only_share": clinical.insulin_only_share,
    "due_date_gap": clinical.due_date_gap,
    "gdm_history_share": clinical.gdm_history_share,
    "medication_mix_percent": clinical.medication_mix_percent,
    "white_2015_cohort": clinical.white_2015_cohort,
    "preeclampsia_by_hypertension": clinical.preeclampsia_by_hypertension,
    "vitamin_d_drop": clinical.vitamin_d_drop,
    "hba1c_high_ogtt_stats": clinical.hba1c_high_ogtt_stats,
    "gdm_status_report": clinical.gdm_status_report,
    "gdm_status_lookup": clinical.gdm_status_lookup,
    "gdm_counts": clinical.gdm_counts,
    "infant_outcome_json": clinical.infant_outcome_json,
    "infant_row_json": clinical.infant_row_json,
    "infant_name_filter": clinical.infant_name_filter,
    "infant_json_ingest": clinical.infant_json_ingest,
    "participant_batched_copy": clinical.participant_batched_copy,
    "lab_session_snapshot": clinical.lab_session_snapshot,
    "clinical_reference_check": clinical.clinical_reference_check,
    "clinical_key_check": clinical.clinical_key_check,
    "order_line_details": retail.order_line_details,
    "monthly_category_sales": retail.monthly_category_sales,
    "birth_date_retype": api.birth_date_retype,
    "order_left_chain": retail.order_left_chain,
    "products_with_lines": retail.products_with_lines,
    "product_category_full": retail.product_category_full,
    "product_category_cross": retail.product_category_cross,
    "employee_manager_pairs": retail.employee_manager_pairs,
    "customers_unshipped_orders": retail.customers_unshipped_orders,
    "employee_territory_view": retail.employee_territory_view,
    "employee_hierarchy_levels": retail.employee_hierarchy_levels,
    "employee_order_rank": retail.employee_order_rank,
    "order_freight_neighbours": retail.order_freight_neighbours,
    "customer_freight_neighbours": retail.customer_freight_neighbours,
    "price_band_summary": retail.price_band_summary,
    "orders_by_year_quarter": retail.orders_by_year_quarter,
    "ship_region_volume": retail.ship_region_volume,
    "titles_union": retail.titles_union,
    "titles_union_all": retail.titles_union_all,
    "category_both_kinds": retail.category_both_kinds,
    "orders_without_undiscounted_lines": retail.orders_without_undiscounted_lines,
    "stock_status": retail.stock_status,
    "beverages_products": retail.beverages_products,
    "top_employee_orders": retail.top_employee_orders,
    "freight_above_any_usa": retail.freight_above_any_usa,
    "freight_above_all_usa": retail.freight_above_all_usa,
    "stock_value_by_category": retail.stock_value_by_category,
    "product_stock_value": retail.product_stock_value,
    "ordered_product_stock_value": retail.ordered_product_stock_value,
    "contact_name_split": retail.contact_name_split,
    "customers_name_prefix": retail.customers_name_prefix,
    "customers_by_title": retail.customers_by_title,
    "products_outside_categories": retail.products_outside_categories,
    "orders_year_freight_or_shipped": retail.orders_year_freight_or_shipped,
    "orders_in_date_range": retail.orders_in_date_range,
    "order_page": retail.order_page,
    "distinct_unit_prices": retail.distinct_unit_prices,
    "keyset_page": retail.keyset_page,
    "product_upsert": upkeep.product_upsert,
    "product_merge": upkeep.product_merge,
    "category_rename": upkeep.category_rename,
    "category_key_cascade": upkeep.category_key_cascade,
    "category_delete_cascade": upkeep.category_delete_cascade,
    "customer_delete_set_null": upkeep.customer_delete_set_null,
    "view_checked_update": upkeep.view_checked_update,
    "guarded_category_reprice": upkeep.guarded_category_reprice,
    "audited_price_update": upkeep.audited_price_update,
    "conditional_reprice": upkeep.conditional_reprice,
    "order_ingest_dedupe": upkeep.order_ingest_dedupe,
    "order_change_log": upkeep.order_change_log,
    "employee_schema_change": upkeep.employee_schema_change,
    "order_number_sequence": upkeep.order_number_sequence,
    "order_lines_load": upkeep.order_lines_load,
    "order_line_key_check": checks.order_line_key_check,
    "customer_email_unique_check": checks.customer_email_unique_check,
    "mandatory_field_check": checks.mandatory_field_check,
    "reference_check": checks.reference_check,
    "type_bounds_check": checks.type_bounds_check,
    "staged_price_fit_check": checks.staged_price_fit_check,
    "required_fields_report": api.required_fields_report,
    "email_status_classify": api.email_status_classify,
    "response_json_keys": api.response_json_keys,
    "error_message_check": api.error_message_check,
    "api_outcome_reconcile": api.api_outcome_reconcile,
    "record_payloads": api.record_payloads,
    "api_records_from_files": api.api_records_from_files,
    "study_table_rebuild": clinical.study_table_rebuild,
    "team_order_totals": retail.team_order_totals,
    "open_order_allocation": retail.open_order_allocation,
    "product_companions": retail.product_companions,
    "gdm_group_comparison": clinical.gdm_group_comparison,
    "gdm_risk_factors": clinical.gdm_risk_factors,
    "retail_schema_load": upkeep.retail_schema_load,
    "product_renumber": upkeep.product_renumber,
    "customer_merge": upkeep.customer_merge,
    "task_assignment_counts": upkeep.task_assignment_counts,
}

# Output columns that hold JSON text and compare by parsed value.
JSON_COLUMNS = {
    "infant_outcome_json": ("io_json",),
    "infant_row_json": ("io_json",),
    "record_payloads": ("payload",),
}


def reference_sql(name: str) -> str | None:
    """The SQL stating job ``name``'s result, or None when its result is not fixed by SQL."""
    f = resources.files("keelson.plans").joinpath(f"{name}.sql")
    return f.read_text() if f.is_file() else None


def jobs_with_sql() -> list[str]:
    return [n for n in JOBS if reference_sql(n) is not None]
