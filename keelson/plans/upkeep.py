"""Table maintenance jobs on the retail tables: loads, upserts, merges, cascades and audited changes.

Each job computes the changed table(s) as DataFrames, writes them under an
output folder (by default a fresh folder under the session's checkpoint
root), and returns the job's result read back from what was written, so the
returned DataFrame never re-runs the change. The source tables are never
overwritten in place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions import round_half_up, scale_price
from keelson.operators import (
    Clause,
    MaintenanceError,
    Reference,
    TableRules,
    add_column,
    assert_no_conflicts,
    audited_update,
    cascade_delete,
    cascade_update,
    change_keys,
    checked_view_update,
    current_orders,
    guarded,
    is_unique_and_filled,
    latest_staged,
    load_checked,
    merge_into,
    staged_more_than_once,
    update_where,
    upsert,
    with_neighbours,
    with_ordinal,
)
from keelson.operators.joins import broadcast_if_small, join_lookup, tasks_for
from keelson.sources import job_folder, materialize, read_table
from keelson.sources.definitions import conform, create_table_as, insert_rows, values
from keelson.sources.published import publish, published_parts, read_published, write_part
from keelson.sources.schemas import SCHEMAS
from keelson.sources.sinks import read_routed, write_routed, write_table

PRODUCT_COLUMNS = SCHEMAS["products"].fieldNames()


def _folder(spark: SparkSession, job: str, out_dir: str | None) -> str:
    return out_dir or job_folder(spark, job)


def _write_and_read(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    write_table(df, path)
    return spark.read.schema(df.schema).parquet(path)


def staged_price(c: str | Column) -> Column:
    """A single-precision staged price as a 2-place decimal.

    The value stored is the one rounded, half away from zero: 2.675 in single
    precision is 2.67499995... and becomes 2.67. A double holds every
    single-precision value exactly.
    """
    col = F.col(c) if isinstance(c, str) else c
    return round_half_up(col.cast("double").cast("decimal(38,10)"), 2, 10)


def _staged_products(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    updates = read_table(spark, base_dir, "product_updates")
    source, conflicts = latest_staged(updates, ["product_id"], "staged_at")
    source = materialize(source.withColumn("unit_price", staged_price("unit_price")))
    assert_no_conflicts(conflicts, "product_updates")
    return source, staged_more_than_once(updates, ["product_id"])


def product_upsert(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Insert staged products with new keys; overwrite the five staged columns of existing ones.

    The staged feed is reduced to its latest row per key first and the job
    fails on conflicting rows of equal latest time. Running it twice gives the
    same table as running it once.
    """
    out = _folder(spark, "product_upsert", out_dir)
    products = read_table(spark, base_dir, "products")
    source, _ = _staged_products(spark, base_dir)
    cols = ["product_name", "quantity_per_unit", "unit_price", "discontinued", "category_id"]
    result = upsert(products, source.select("product_id", *cols), ["product_id"], cols)
    return _write_and_read(spark, result, f"{out}/products")


def product_merge(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge staged products: delete discontinued matches, reprice active ones, insert new active ones.

    Also writes the keys staged more than once to ``repeated_keys``.
    """
    out = _folder(spark, "product_merge", out_dir)
    products = read_table(spark, base_dir, "products")
    source, repeated = _staged_products(spark, base_dir)
    write_table(repeated, f"{out}/repeated_keys")
    s = F.col
    result = merge_into(
        products,
        source,
        ["product_id"],
        when_matched=[
            Clause("delete", s("s.discontinued") == 1),
            Clause("update", s("s.discontinued") == 0, {"unit_price": s("s.unit_price"), "discontinued": s("s.discontinued")}),
        ],
        when_not_matched=[
            Clause(
                "insert",
                s("s.discontinued") == 0,
                {c: s(f"s.{c}") for c in ["product_id", "product_name", "quantity_per_unit", "unit_price", "discontinued", "category_id"]},
            )
        ],
    )
    return _write_and_read(spark, result, f"{out}/products")


def category_rename(
    spark: SparkSession, base_dir: str, old: str = "Beverages", new: str = "Drinks", out_dir: str | None = None
) -> DataFrame:
    """Rename the category named exactly ``old`` to ``new``; all else unchanged."""
    out = _folder(spark, "category_rename", out_dir)
    cats = read_table(spark, base_dir, "categories")
    result = update_where(cats, {"category_name": F.lit(new)}, F.col("category_name") == old)
    return _write_and_read(spark, result, f"{out}/categories")


RETAIL_REFERENCES = [
    Reference("order_lines", "order_id", "shop_orders", "order_id"),
    Reference("order_lines", "product_id", "products", "product_id"),
    Reference("shop_orders", "customer_id", "shop_customers", "customer_id"),
    Reference("shop_orders", "employee_id", "employees", "employee_id"),
    Reference("products", "category_id", "categories", "category_id"),
    Reference("employees", "reports_to", "employees", "employee_id"),
]


def category_key_cascade(
    spark: SparkSession, base_dir: str, old_id: int = 1, new_id: int = 1001, out_dir: str | None = None
) -> DataFrame:
    """Change a category id and carry the change to every product that refers to it."""
    out = _folder(spark, "category_key_cascade", out_dir)
    tables = {n: read_table(spark, base_dir, n) for n in ("categories", "products")}
    refs = [r for r in RETAIL_REFERENCES if r.child in tables and r.parent in tables]
    changed = cascade_update(tables, refs, "categories", "category_id", {old_id: new_id})
    write_table(changed["categories"], f"{out}/categories")
    return _write_and_read(spark, changed["products"], f"{out}/products")


def category_delete_cascade(
    spark: SparkSession, base_dir: str, category_id: int = 3, out_dir: str | None = None
) -> DataFrame:
    """Delete a category, its products and their order lines; report row counts before and after.

    Rows are counted in the source tables and in the surviving ones as written,
    which Parquet answers from its footers. A category that does not exist deletes nothing.
    """
    out = _folder(spark, "category_delete_cascade", out_dir)
    tables = {n: read_table(spark, base_dir, n) for n in ("categories", "products", "order_lines")}
    refs = [r for r in RETAIL_REFERENCES if r.child in tables and r.parent in tables]
    after = cascade_delete(tables, refs, "categories", F.col("category_id") == category_id)
    counts = []
    for n, before in tables.items():
        rows, left = before.count(), _write_and_read(spark, after[n], f"{out}/{n}").count()
        counts.append((n, rows, left, rows - left))
    return values(spark, counts, "table_name string, rows_before bigint, rows_after bigint, rows_deleted bigint")


def customer_delete_set_null(
    spark: SparkSession, base_dir: str, customer_id: str = "GRAND-1", out_dir: str | None = None
) -> DataFrame:
    """Delete a customer and keep its orders with a null customer reference (``ON DELETE SET NULL``)."""
    out = _folder(spark, "customer_delete_set_null", out_dir)
    tables = {n: read_table(spark, base_dir, n) for n in ("shop_customers", "shop_orders")}
    refs = [Reference("shop_orders", "customer_id", "shop_customers", "customer_id", on_delete="set_null")]
    after = cascade_delete(tables, refs, "shop_customers", F.col("customer_id") == customer_id)
    write_table(after["shop_customers"], f"{out}/shop_customers")
    return _write_and_read(spark, after["shop_orders"], f"{out}/shop_orders")


def view_checked_update(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raise by 10% the price of low-stock products seen through the active-products view.

    The view is ``discontinued = 0``; the job refuses (raises) when an updated
    row would leave the view, and then writes nothing.
    """
    out = _folder(spark, "view_checked_update", out_dir)
    products = read_table(spark, base_dir, "products")
    changed, violations = checked_view_update(
        products,
        F.col("discontinued") == 0,
        {"unit_price": scale_price("unit_price", "1.1")},
        F.col("units_in_stock") < 10,
    )
    if not violations.isEmpty():
        raise MaintenanceError("update would move rows out of the active-products view")
    return _write_and_read(spark, changed, f"{out}/products")


def guarded_category_reprice(
    spark: SparkSession, base_dir: str, category_id: int = 1, limit: str = "50", out_dir: str | None = None
) -> DataFrame:
    """Raise a category's prices by 10% all at once, or not at all if any new price exceeds ``limit``.

    The number of rows that broke the guard is written to ``guard``.
    """
    out = _folder(spark, "guarded_category_reprice", out_dir)
    products = read_table(spark, base_dir, "products")
    in_cat = F.col("category_id") == category_id
    candidate = update_where(products, {"unit_price": scale_price("unit_price", "1.1")}, in_cat)
    broken = candidate.where(in_cat & (F.col("unit_price") > F.lit(limit).cast("decimal(10,2)")))
    chosen, n = guarded(products, candidate, broken)
    write_table(spark.createDataFrame([(n, n == 0)], "rows_breaking_guard bigint, applied boolean"), f"{out}/guard")
    return _write_and_read(spark, chosen, f"{out}/products")


AUDIT = "audit_id long, product_id long, product_name string, old_price decimal(10,2), new_price decimal(10,2), change_date timestamp_ntz, user_name string"
# Audit rows of so many changes are written together again, which keeps the list of parts short.
AUDIT_PARTS = 50


def audited_price_update(
    spark: SparkSession,
    base_dir: str,
    product_id: int = 3,
    at: dt.datetime = dt.datetime(2024, 1, 1, 12, 0, 0),
    user: str = "catalog_admin",
    out_dir: str | None = None,
) -> DataFrame:
    """Raise one product's price by 10% and append an audit row per assigned row.

    Returns the audit rows of this change. All changes with one ``out_dir`` go on from
    the ``products`` published there last and append to its ``product_price_audit``, where
    ids continue. Products and audit rows are published together: a change that
    stopped between writing the two has not happened, and calling it again completes
    it. A change that matches no product publishes nothing.
    """
    out = _folder(spark, "audited_price_update", out_dir)
    parts = published_parts(spark, out)
    earlier = read_published(spark, out, "product_price_audit", AUDIT)
    start = (earlier.agg(F.max("audit_id")).first()[0] or 0) + 1
    products = read_table(spark, base_dir, "products")
    if "products" in parts:
        products = read_published(spark, out, "products", products.schema)
    changed, log = audited_update(
        products,
        key="product_id",
        watch="unit_price",
        new_value=scale_price("unit_price", "1.1"),
        where=F.col("product_id") == product_id,
        at=at,
        user=user,
        name_col="product_name",
        audit_start=start,
    )
    log = materialize(log)
    if log.isEmpty():
        return log
    table = write_part(changed, out, "products")
    logged = parts.get("product_price_audit", [])
    if len(logged) >= AUDIT_PARTS:
        log, logged = earlier.unionByName(log), []
    logged = [*logged, write_part(log, out, "product_price_audit")]
    publish(spark, out, {"products": [table], "product_price_audit": logged})
    return read_published(spark, out, "product_price_audit", AUDIT).where(F.col("audit_id") >= start)


def conditional_reprice(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Active products: +10% when stock is under 10, else -5% (null stock too); report old and new.

    One projection replaces a row-by-row cursor; the repriced table is
    written to ``products`` and the report returned.
    """
    out = _folder(spark, "conditional_reprice", out_dir)
    products = read_table(spark, base_dir, "products")
    active = F.col("discontinued") == 0
    factor = F.when(F.col("units_in_stock") < 10, F.lit("1.10")).otherwise(F.lit("0.95")).cast("decimal(4,2)")
    marked = products.withColumn("_new", round_half_up(F.col("unit_price") * factor, 2, 10))
    repriced = update_where(marked, {"unit_price": F.col("_new")}, active).drop("_new")
    write_table(repriced, f"{out}/products")
    report = marked.where(active).select(
        "product_id", "product_name", F.col("unit_price").alias("old_price"), F.col("_new").alias("new_price")
    )
    return report


def order_ingest_dedupe(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the raw order log into the current orders table: one row per order, latest arrival wins.

    Idempotent: loading the same input again, or split into parts loaded one
    after another against the previous result, yields the same table.
    """
    out = _folder(spark, "order_ingest_dedupe", out_dir)
    raw = read_table(spark, base_dir, "shop_orders")
    return _write_and_read(spark, current_orders(raw), f"{out}/orders")


def employee_schema_change(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Add ``linkedin_profile`` (id followed by 'linkedin_profile') and check it is unique and filled.

    ``drop_column(df, 'linkedin_profile')`` reverts the change.
    """
    out = _folder(spark, "employee_schema_change", out_dir)
    employees = read_table(spark, base_dir, "employees")
    fill = F.concat(F.col("employee_id").cast("string"), F.lit("linkedin_profile"))
    changed = add_column(employees, "linkedin_profile", "string", fill)
    result = _write_and_read(spark, changed, f"{out}/employees")
    if not is_unique_and_filled(result, "linkedin_profile"):
        raise MaintenanceError("linkedin_profile must be unique and not null")
    return result


def order_number_sequence(spark: SparkSession, base_dir: str, start: int = 10248) -> DataFrame:
    """Consecutive order numbers from ``start`` in order-date order (nulls last, then order id)."""
    orders = current_orders(read_table(spark, base_dir, "shop_orders")).select("order_id", "order_date")
    return with_ordinal(
        orders, [F.col("order_date").asc_nulls_last(), F.col("order_id").asc()], name="new_number", start=start
    ).select("order_id", "order_date", "new_number")


def order_lines_load(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load order lines into a clean table; lines of unknown orders or products go to quarantine.

    Exact repeated rows are kept once. Both references are checked against
    the distinct parent keys; rejected lines carry the failed references.
    One write routes each line to ``lines/outcome=accepted`` or
    ``lines/outcome=rejected``.
    """
    out = _folder(spark, "order_lines_load", out_dir)
    lines = read_table(spark, base_dir, "order_lines")
    tasks = tasks_for(lines)
    orders = read_table(spark, base_dir, "shop_orders").select("order_id").repartition(tasks, "order_id").distinct().withColumn("_o", F.lit(True))
    products = read_table(spark, base_dir, "products").select("product_id").distinct().withColumn("_p", F.lit(True))
    # Lines leave the order join partitioned by order_id, which already groups
    # exact repeats together, so dropping them there costs no extra shuffle.
    j = lines.repartition(tasks, "order_id").join(orders, "order_id", "left").dropDuplicates().join(products, "product_id", "left")
    failed = F.array_compact(
        F.array(
            F.when(F.col("_o").isNull(), F.lit("order_lines.order_id")),
            F.when(F.col("_p").isNull(), F.lit("order_lines.product_id")),
        )
    )
    cols = SCHEMAS["order_lines"].fieldNames()
    routed = j.select(
        *cols,
        failed.alias("failed_references"),
        F.when(F.size(failed) == 0, F.lit("accepted")).otherwise(F.lit("rejected")).alias("outcome"),
    )
    write_routed(routed, f"{out}/lines")
    return read_routed(spark, f"{out}/lines", "accepted", SCHEMAS["order_lines"])


def assign_tasks(existing: DataFrame, requests: DataFrame) -> DataFrame:
    """The requests as rows of the task table: ids go on after the highest one, in order of time and then request."""
    start = (existing.agg(F.max("task_id")).first()[0] or 0) + 1
    rows = with_ordinal(requests, [F.col("requested_at"), F.col("request_id")], name="task_id", start=start)
    return rows.select("task_id", "employee_id", "task_name", F.col("requested_at").cast("date").alias("assigned_date"))


def task_assignment_counts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Record the waiting task requests and return each employee's number of tasks, beside the total of all.

    The task table with the new rows is written to ``employee_tasks`` under ``out_dir``.
    """
    out = _folder(spark, "task_assignment_counts", out_dir)
    existing, requests = read_table(spark, base_dir, "employee_tasks"), read_table(spark, base_dir, "task_requests")
    path = create_table_as(existing, f"{out}/employee_tasks")
    tasks = spark.read.schema(existing.schema).parquet(insert_rows(assign_tasks(existing, requests), path, existing.schema))
    per_employee = tasks.groupBy("employee_id").agg(F.count(F.lit(1)).alias("task_count"))
    return per_employee.withColumn("total_tasks", F.lit(tasks.count()).cast("long"))


def order_change_log(spark: SparkSession, base_dir: str, rows_per_chunk: int = 1_000_000) -> DataFrame:
    """The order feed's own audit trail: each later version of an order beside the one it replaced.

    Exact re-sends count once. Versions of an order are ordered by arrival
    time; one row per version after the first, with the previous arrival
    time, shipped date and freight next to the new ones. The previous
    version is found with the chunked neighbour window, so an order re-sent
    very many times is still spread over many tasks.
    """
    raw = read_table(spark, base_dir, "shop_orders")
    arrival = F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', loaded_at)")
    versions = raw.select("order_id", "loaded_at", "shipped_date", "freight").dropDuplicates().withColumn(
        "_arrival", arrival
    )
    paired = with_neighbours(
        versions,
        "_arrival",
        {
            "loaded_at": ("previous_loaded_at", "_next_loaded_at"),
            "shipped_date": ("old_shipped_date", "_next_shipped_date"),
            "freight": ("old_freight", "_next_freight"),
        },
        partition_by=["order_id"],
        rows_per_chunk=rows_per_chunk,
        domain=raw.select(arrival.alias("_arrival")),
    )
    return paired.where(F.col("previous_loaded_at").isNotNull()).select(
        "order_id",
        "previous_loaded_at",
        "loaded_at",
        "old_shipped_date",
        F.col("shipped_date").alias("new_shipped_date"),
        "old_freight",
        F.col("freight").alias("new_freight"),
    )


SCHEMA_RULES = {
    "categories": TableRules(("category_id",), filled=("category_name",), longest={"category_name": 50}),
    "products": TableRules(("product_id",), filled=("product_name", "quantity_per_unit", "unit_price")),
    "shop_customers": TableRules(
        ("customer_id",), filled=("company_name", "contact_name"),
        longest={"company_name": 50, "contact_name": 50, "city": 50, "country": 50},
    ),
    "employees": TableRules(("employee_id",), longest={"first_name": 50, "last_name": 50, "title": 50, "city": 30, "country": 20}),
    "shop_orders": TableRules(("order_id",), newest="loaded_at", filled=("order_date", "required_date", "shipped_date")),
    "order_lines": TableRules(("order_id", "product_id")),
}


def retail_schema_load(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the retail tables under the schema's keys, references, mandatory columns and lengths; count what was accepted.

    Each table's rows are written once, accepted ones to ``<table>/outcome=accepted`` under
    ``out_dir`` and the others with all rules they break to ``<table>/outcome=rejected``. Tables
    are loaded parents first, so a rejected category rejects its products and their order lines.
    """
    out = _folder(spark, "retail_schema_load", out_dir)

    def write(name: str, rows: DataFrame) -> DataFrame:
        outcome = F.when(F.size("broken_rules") == 0, "accepted").otherwise("rejected")
        write_routed(rows.withColumn("outcome", outcome), f"{out}/{name}")
        return spark.read.schema(f"{rows.schema.toDDL()}, outcome string").parquet(f"{out}/{name}")

    tables = {name: conform(read_table(spark, base_dir, name), SCHEMAS[name]) for name in SCHEMA_RULES}
    loaded = load_checked(tables, SCHEMA_RULES, RETAIL_REFERENCES, write)
    counts = []
    for name, rows in loaded.items():
        accepted, every = rows.agg(F.count_if(F.col("outcome") == "accepted"), F.count(F.lit(1))).first()
        counts.append((name, every, accepted, every - accepted))
    return values(spark, counts, "table_name string, rows_read bigint, rows_accepted bigint, rows_rejected bigint")


def product_renumber(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Give products consecutive numbers by category and name, and carry them to every order line at once.

    Returns the changed lines. Lines whose number is no product's are written to
    ``unknown_product_lines`` instead, so that no new number makes them another product's.
    """
    out = _folder(spark, "product_renumber", out_dir)
    products, lines = (read_table(spark, base_dir, t) for t in ("products", "order_lines"))
    order = [F.col("category_id").asc_nulls_last(), F.col("product_name"), F.col("product_id")]
    numbers = with_ordinal(products.select("product_id", "product_name", "category_id"), order, name="new")
    changes = materialize(numbers.select(F.col("product_id").alias("old"), "new"))
    known = broadcast_if_small(changes.select(F.col("old").alias("product_id")))
    write_table(lines.join(known, "product_id", "left_anti").select(*lines.columns), f"{out}/unknown_product_lines")
    of_products = lines.join(known, "product_id", "left_semi").select(*lines.columns)
    refs = [Reference("order_lines", "product_id", "products", "product_id")]
    changed = change_keys({"products": products, "order_lines": of_products}, refs, "products", "product_id", changes)
    write_table(changed["products"], f"{out}/products")
    return _write_and_read(spark, changed["order_lines"], f"{out}/order_lines")


def customer_merge(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge customers that share an email address into the oldest of them, and carry its key to all their orders.

    Emails are compared lower-cased and without surrounding blanks; those without
    ``@`` or a dot do not count. Returns every order row; the customers left and each
    merged key with its survivor are written beside them. A second run over the results changes nothing.
    """
    out = _folder(spark, "customer_merge", out_dir)
    customers, orders = (read_table(spark, base_dir, t) for t in ("shop_customers", "shop_orders"))
    email = F.trim(F.lower("email"))
    named = customers.where(email.contains("@") & email.contains(".")).select("customer_id", email.alias("email"), "created_at")
    oldest = named.groupBy("email").agg(F.min(F.struct("created_at", "customer_id"))["customer_id"].alias("survivor"), F.count(F.lit(1)).alias("n"))
    merged = join_lookup(named, oldest.where("n > 1").select("email", "survivor"), "email").where("customer_id <> survivor")
    merged = _write_and_read(spark, merged.select("customer_id", "survivor"), f"{out}/merged_customers")
    left = customers.join(broadcast_if_small(merged.select("customer_id")), "customer_id", "left_anti").select(*customers.columns)
    refs = [Reference("shop_orders", "customer_id", "shop_customers", "customer_id")]
    changes = merged.select(F.col("customer_id").alias("old"), F.col("survivor").alias("new"))
    changed = change_keys({"shop_customers": left, "shop_orders": orders}, refs, "shop_customers", "customer_id", changes)
    write_table(changed["shop_customers"], f"{out}/shop_customers")
    return _write_and_read(spark, changed["shop_orders"], f"{out}/shop_orders")
