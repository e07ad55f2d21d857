"""Constraint checks over the retail and clinical tables.

The retail schema declares keys, mandatory columns, references and text
length limits; Parquet enforces none of them, so these jobs scan whole tables
and report the offending values instead of rejecting writes row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keelson.operators import decimal_fit_violations, duplicate_values, key_violations, length_violations, null_counts, reference_violations
from keelson.plans.upkeep import RETAIL_REFERENCES
from keelson.sources import read_table

# Columns the retail schema declares NOT NULL.
MANDATORY_COLUMNS = {
    "categories": ["category_name"],
    "products": ["product_name", "quantity_per_unit", "unit_price"],
    "shop_customers": ["company_name", "contact_name"],
    "shop_orders": ["order_date", "required_date", "shipped_date"],
}

# Declared text length limits, in characters, and the key that names a row.
LENGTH_LIMITS = {
    "shop_customers": ("customer_id", {"company_name": 50, "contact_name": 50, "city": 50, "country": 50}),
    "employees": ("employee_id", {"first_name": 50, "last_name": 50, "title": 50, "city": 30, "country": 20}),
    "categories": ("category_id", {"category_name": 50}),
}


def order_line_key_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """(order_id, product_id) values stored more than once or with a null part."""
    lines = read_table(spark, base_dir, "order_lines")
    return key_violations(lines, ["order_id", "product_id"])


def customer_email_unique_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Email values held by two or more customers, with the sorted customer ids."""
    customers = read_table(spark, base_dir, "shop_customers")
    return duplicate_values(customers, "email", "customer_id", "customer_count", "customer_ids")


def mandatory_field_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nulls per mandatory retail column, one scan per table."""
    out = None
    for table, cols in MANDATORY_COLUMNS.items():
        part = null_counts(table, read_table(spark, base_dir, table).select(*cols), cols)
        out = part if out is None else out.unionByName(part)
    return out


def reference_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orphaned child values for every declared retail reference, counted per value."""
    names = {r.child for r in RETAIL_REFERENCES} | {r.parent for r in RETAIL_REFERENCES}
    tables = {n: read_table(spark, base_dir, n) for n in names}
    return reference_violations(tables, RETAIL_REFERENCES)


def type_bounds_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text values longer than their declared limits, one row per row and column."""
    out = None
    for table, (key, limits) in LENGTH_LIMITS.items():
        part = length_violations(table, read_table(spark, base_dir, table), key, limits)
        out = part if out is None else out.unionByName(part)
    return out



def staged_price_fit_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged product prices (single precision) that cannot be stored in the catalogue's decimal(10,2).

    Runs before a merge of the supplier feed: a price of 10^8 or more, NaN or
    infinity would otherwise make the merge fail half-way through a load.
    """
    updates = read_table(spark, base_dir, "product_updates")
    return decimal_fit_violations("product_updates", updates, "product_id", "unit_price", "unit_price", 10, 2)
