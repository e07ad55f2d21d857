"""Declared schemas of the retail, clinical-study and API-campaign tables.

Reading with a declared schema (instead of trusting whatever the files carry)
keeps column types stable across loads, lets Spark skip footer-based schema
inference on thousands of files, and turns a producer that changes a type into
a read error instead of a silently different result.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


STRING = T.StringType()
INT = T.IntegerType()
LONG = T.LongType()
DATE = T.DateType()
TS = T.TimestampNTZType()
PRICE = T.DecimalType(10, 2)

CATEGORIES = _schema(
    ("category_id", INT),
    ("category_name", STRING),
    ("description", STRING),
    ("created_at", TS),
)

TERRITORIES = _schema(
    ("territory_id", STRING),
    ("territory_description", STRING),
    ("region_id", INT),
    ("region_description", STRING),
)

PRODUCTS = _schema(
    ("product_id", LONG),
    ("product_name", STRING),
    ("quantity_per_unit", STRING),
    ("unit_price", PRICE),
    ("units_in_stock", INT),
    ("units_on_order", INT),
    ("reorder_level", INT),
    ("discontinued", INT),
    ("category_id", INT),
)

PRODUCT_UPDATES = _schema(
    ("product_id", LONG),
    ("product_name", STRING),
    ("quantity_per_unit", STRING),
    ("unit_price", T.FloatType()),
    ("discontinued", INT),
    ("category_id", INT),
    ("staged_at", TS),
)

EMPLOYEES = _schema(
    ("employee_id", LONG),
    ("first_name", STRING),
    ("last_name", STRING),
    ("title", STRING),
    ("reports_to", LONG),
    ("city", STRING),
    ("country", STRING),
    ("hire_date", DATE),
    ("territory_ids", T.ArrayType(STRING, True)),
)

SHOP_CUSTOMERS = _schema(
    ("customer_id", STRING),
    ("company_name", STRING),
    ("contact_name", STRING),
    ("contact_title", STRING),
    ("address", STRING),
    ("city", STRING),
    ("region", STRING),
    ("postal_code", STRING),
    ("country", STRING),
    ("phone", STRING),
    ("email", STRING),
    ("created_at", TS),
)

SHOP_ORDERS = _schema(
    ("order_id", LONG),
    ("customer_id", STRING),
    ("employee_id", LONG),
    ("order_date", DATE),
    ("required_date", DATE),
    ("shipped_date", DATE),
    ("ship_via", INT),
    ("freight", PRICE),
    ("ship_name", STRING),
    ("ship_city", STRING),
    ("ship_region", STRING),
    ("ship_postal_code", STRING),
    ("ship_country", STRING),
    ("loaded_at", TS),
)

ORDER_LINES = _schema(
    ("order_id", LONG),
    ("product_id", LONG),
    ("unit_price", PRICE),
    ("quantity", INT),
    ("discount", T.DecimalType(4, 2)),
)

PARTICIPANTS = _schema(
    ("participant_id", LONG),
    ("ethnicity", STRING),
    ("family_history", INT),
    ("previous_gdm", INT),
    ("ghp", INT),
    ("pre_eclampsia", INT),
    ("edd_v1", DATE),
    ("us_edd", DATE),
    ("edd_consistent_with_lmp", INT),
    ("still_birth", STRING),
    ("enrolled_at", TS),
)

LAB_RESULTS = _schema(
    ("participant_id", LONG),
    ("diagnosed_gdm", INT),
    ("insulin_metformnin", STRING),
    ("ogtt_high_10", INT),
    ("hba1c_v3", T.DecimalType(5, 2)),
    ("hb_change_percent", T.DecimalType(6, 2)),
    ("ohd_v1", T.DecimalType(6, 2)),
    ("ohd_v3", T.DecimalType(6, 2)),
)

BIRTH_OUTCOMES = _schema(
    ("participant_id", LONG),
    ("birth_weight", T.DecimalType(4, 2)),
    ("apgar_1_min", INT),
    ("apgar_5_min", INT),
    ("birth_injury_fracture", INT),
    ("sample_data", STRING),
)

API_EXCHANGES = _schema(
    ("record_id", LONG),
    ("entity", STRING),
    ("test_type", STRING),
    ("first_name", STRING),
    ("last_name", STRING),
    ("contact_number", STRING),
    ("date_of_birth", STRING),
    ("email", STRING),
    ("hospital_name", STRING),
    ("hospital_street", STRING),
    ("hospital_city", STRING),
    ("hospital_pincode", STRING),
    ("education", STRING),
    ("allergy", STRING),
    ("cuisine_category", STRING),
    ("food_preference", STRING),
    ("expected_status", INT),
    ("expected_message", STRING),
    ("response_status", INT),
    ("response_status_text", STRING),
    ("response_content_type", STRING),
    ("response_body", STRING),
    ("sent_at", TS),
)

# A test record as record files hold it: what is sent and what is expected.
RECORDS = T.StructType(API_EXCHANGES[:18])

RECORD_LINES = _schema(("line_id", LONG), ("file_name", STRING), ("line_number", INT), ("line", STRING))

EMPLOYEE_TASKS = _schema(("task_id", LONG), ("employee_id", LONG), ("task_name", STRING), ("assigned_date", DATE))

TASK_REQUESTS = _schema(("request_id", LONG), ("employee_id", LONG), ("task_name", STRING), ("requested_at", TS))

# Tables whose row count does not grow with the data volume: safe to broadcast.
BOUNDED_TABLES = frozenset({"categories", "territories"})

SCHEMAS: dict[str, T.StructType] = {
    "categories": CATEGORIES,
    "territories": TERRITORIES,
    "products": PRODUCTS,
    "product_updates": PRODUCT_UPDATES,
    "employees": EMPLOYEES,
    "shop_customers": SHOP_CUSTOMERS,
    "shop_orders": SHOP_ORDERS,
    "order_lines": ORDER_LINES,
    "participants": PARTICIPANTS,
    "lab_results": LAB_RESULTS,
    "birth_outcomes": BIRTH_OUTCOMES,
    "api_exchanges": API_EXCHANGES,
    "record_lines": RECORD_LINES,
    "employee_tasks": EMPLOYEE_TASKS,
    "task_requests": TASK_REQUESTS,
}
