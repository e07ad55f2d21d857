"""Wholesaler analytics: joins, filters, groupings, rankings, neighbours and set operations.

Orders are read as *current orders*: ``shop_orders`` is an arrival log in
which an order can be re-sent or corrected, and the row with the latest
``loaded_at`` is the order's current state.

Sizing notes. ``categories`` and ``territories`` never grow, so they are
broadcast outright. Every other table grows with the business and is joined
with shuffle joins; adaptive execution may still broadcast a side whose
measured size turns out small, and splits skewed partitions (the house coffee
on a tenth of all order lines, the wholesale account with a twentieth of all
orders).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.functions import full_name, full_name_lenient, in_year, mean_as_double, mean_half_up, word
from keelson.operators import (
    current_orders,
    greater_than_all,
    greater_than_any,
    hierarchy_levels,
    subtree_totals,
    scalar_lookup,
    top_key_by_count,
    with_neighbours,
)
from keelson.operators.joins import tasks_for
from keelson.operators.sequence import with_rank, with_running_total
from keelson.sources import job_folder, materialize, read_table
from keelson.sources.sinks import write_table


def _orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return current_orders(read_table(spark, base_dir, "shop_orders"))


# ---------------------------------------------------------------------------
# Joins


def order_line_details(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order lines whose order, product and customer exist, with date, product and company.

    Join order matters because Spark keeps the written order: customers are
    joined to the (smaller) orders first, so the order lines, the largest
    table, are shuffled only twice (by order, then by product) instead of
    once per join.
    """
    lines = read_table(spark, base_dir, "order_lines").select("order_id", "product_id", "quantity")
    orders = _orders(spark, base_dir).select("order_id", "order_date", "customer_id")
    products = read_table(spark, base_dir, "products").select("product_id", "product_name")
    customers = read_table(spark, base_dir, "shop_customers").select(
        "customer_id", F.col("company_name").alias("customer")
    )
    head = orders.join(customers, "customer_id").select("order_id", "order_date", "customer")
    j = lines.join(head, "order_id").join(products, "product_id")
    return j.select("order_id", "quantity", "order_date", "product_name", "customer")


def order_left_chain(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every current order with customer contact, employee name, shipper code and each line's product.

    The order side (one row per order) is left-joined to customers and
    employees, where the wholesale account's orders sit on the splittable
    side. An order without lines gets one empty line, found by order ids alone, so
    that lines can be inner-joined to the order side, which is built once.
    """
    orders = _orders(spark, base_dir).select("order_id", "customer_id", "employee_id", "ship_via")
    customers = read_table(spark, base_dir, "shop_customers").select("customer_id", "contact_name")
    employees = read_table(spark, base_dir, "employees").select(
        "employee_id", F.lit(True).alias("_emp"), "first_name", "last_name"
    )
    lines = read_table(spark, base_dir, "order_lines").select("order_id", "product_id", "quantity")
    products = read_table(spark, base_dir, "products").select("product_id", "product_name")
    name = F.when(F.col("_emp"), full_name_lenient("first_name", "last_name")).alias("employee_name")
    head = (
        orders.join(customers, "customer_id", "left")
        .join(employees, "employee_id", "left")
        .select("order_id", "contact_name", name, "ship_via")
    )
    ids = read_table(spark, base_dir, "shop_orders").select("order_id").distinct()
    unlined = ids.join(lines.select("order_id").distinct(), "order_id", "left_anti")
    chained = lines.unionByName(unlined, allowMissingColumns=True).join(head, "order_id").join(products, "product_id", "left")
    return chained.select("order_id", "product_name", "contact_name", "employee_name", "ship_via", "quantity")


def products_with_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every product with each of its order lines; products never ordered get one row with nulls.

    ``products LEFT JOIN lines`` would put all lines of a hot product in one
    join task (a left outer join can only split its left side). Instead lines
    are inner-joined to products, with lines on the splittable side, and the
    products without lines are found against the distinct ordered product ids
    (a partial aggregate that collapses the hot product first).
    """
    products = read_table(spark, base_dir, "products").select("product_id", "product_name")
    lines = read_table(spark, base_dir, "order_lines").select("order_id", "product_id", "quantity")
    ordered = lines.join(products, "product_id").select("order_id", "product_id", "quantity", "product_name")
    used = lines.where(F.col("product_id").isNotNull()).select("product_id").distinct()
    never = products.join(used, "product_id", "left_anti").select(
        F.lit(None).cast("long").alias("order_id"), "product_id", F.lit(None).cast("int").alias("quantity"), "product_name"
    )
    return ordered.unionByName(never)


def product_category_full(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full outer join of products and categories on category_id.

    ``categories`` is bounded, so instead of shuffling products for a full
    outer join, products are left-joined to the broadcast categories and the
    categories without products (found against the distinct product category
    ids, a tiny partial aggregate) are appended.
    """
    products = read_table(spark, base_dir, "products").select("category_id", "product_name")
    categories = read_table(spark, base_dir, "categories").select("category_id", "category_name")
    matched = products.join(F.broadcast(categories), "category_id", "left").select(
        "category_id", "product_name", "category_name"
    )
    used = products.where(F.col("category_id").isNotNull()).select("category_id").distinct()
    lonely = categories.join(used, "category_id", "left_anti").select(
        F.lit(None).cast("int").alias("category_id"), F.lit(None).cast("string").alias("product_name"), "category_name"
    )
    return matched.unionByName(lonely)


def product_category_cross(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every product paired with every category (categories are bounded and broadcast)."""
    products = read_table(spark, base_dir, "products").select("product_id", "product_name")
    categories = read_table(spark, base_dir, "categories").select("category_id", "category_name")
    return products.crossJoin(F.broadcast(categories)).select(
        "product_id", "product_name", "category_id", "category_name"
    )


def employee_manager_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each employee whose manager exists (and is someone else), with both names."""
    e = read_table(spark, base_dir, "employees").alias("e")
    m = read_table(spark, base_dir, "employees").alias("m")
    j = e.join(m, (F.col("e.reports_to") == F.col("m.employee_id")) & (F.col("e.employee_id") != F.col("m.employee_id")))
    return j.select(
        F.col("e.employee_id").alias("employee_id"),
        full_name("e.first_name", "e.last_name").alias("employee_name"),
        F.col("m.employee_id").alias("manager_id"),
        full_name("m.first_name", "m.last_name").alias("manager_name"),
    )


def customers_unshipped_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers without orders, plus orders with no shipper assigned.

    Written as the union of its two halves rather than ``customers LEFT JOIN
    orders WHERE ship_via IS NULL``: the unshipped orders are filtered before
    their join, and customers without orders are found against the distinct
    ordering customer ids, so the wholesale account's orders are never piled
    into one join task.
    """
    customers = read_table(spark, base_dir, "shop_customers").select("customer_id", "contact_name")
    orders = _orders(spark, base_dir).select("order_id", "customer_id", "order_date", "ship_via")
    unshipped = orders.where(F.col("ship_via").isNull()).join(customers, "customer_id").select(
        "order_id", "contact_name", "customer_id", "order_date"
    )
    ordering = orders.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    idle = customers.join(ordering, "customer_id", "left_anti").select(
        F.lit(None).cast("long").alias("order_id"), "contact_name", "customer_id", F.lit(None).cast("date").alias("order_date")
    )
    return unshipped.unionByName(idle)


def employee_territory_view(spark: SparkSession, base_dir: str, view_name: str = "employee_territory_view") -> DataFrame:
    """Employees with each territory they cover and its region, registered as a named view."""
    employees = read_table(spark, base_dir, "employees")
    territories = read_table(spark, base_dir, "territories")
    pairs = employees.select(
        "employee_id",
        full_name("first_name", "last_name").alias("employee_full_name"),
        "title",
        F.explode("territory_ids").alias("territory_id"),
    )
    v = pairs.join(F.broadcast(territories), "territory_id").select(
        "employee_id", "employee_full_name", "title", "territory_id", "territory_description", "region_description"
    )
    v.createOrReplaceTempView(view_name)
    return spark.table(view_name)


def employee_hierarchy_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Depth of each employee below the top of the reporting tree."""
    employees = read_table(spark, base_dir, "employees").select("employee_id", "first_name", "last_name", "reports_to")
    return hierarchy_levels(employees, "employee_id", "reports_to").select(
        "employee_id", "first_name", "last_name", "reports_to", "level"
    )


# ---------------------------------------------------------------------------
# Rankings, neighbours and groupings


def employee_order_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Employees ranked by orders handled, fewest first; unknown or missing employees form one row.

    Orders are counted per employee id first (partial aggregate), then matched
    to employees, so the join sees one row per employee.
    """
    orders = _orders(spark, base_dir)
    per_id = orders.groupBy("employee_id").agg(F.count(F.lit(1)).alias("n"))
    employees = read_table(spark, base_dir, "employees").select(
        F.col("employee_id").alias("_eid"), "first_name", "last_name"
    )
    j = per_id.join(employees, per_id["employee_id"] == employees["_eid"], "left")
    grouped = j.groupBy(
        F.col("_eid").alias("employee_id"),
        F.when(F.col("_eid").isNotNull(), full_name_lenient("first_name", "last_name")).alias("employee_name"),
    ).agg(F.sum("n").alias("total_orders"))
    return with_rank(grouped, "total_orders", name="order_rank").select(
        "employee_id", "employee_name", "total_orders", "order_rank"
    )


def _freight_neighbours(spark: SparkSession, base_dir: str, by_customer: bool, rows_per_chunk: int) -> DataFrame:
    raw = read_table(spark, base_dir, "shop_orders")
    orders = current_orders(raw).select("order_id", "customer_id", "order_date", "freight")
    n = with_neighbours(
        orders,
        "order_id",
        {"freight": ("previous_order_freight", "next_order_freight")},
        partition_by=["customer_id"] if by_customer else None,
        rows_per_chunk=rows_per_chunk,
        domain=raw.select("order_id"),
    )
    return n.select(
        "order_id",
        "customer_id",
        "order_date",
        "freight",
        "previous_order_freight",
        (F.col("freight") - F.col("previous_order_freight")).cast("decimal(11,2)").alias("freight_difference"),
        "next_order_freight",
    )


def order_freight_neighbours(spark: SparkSession, base_dir: str, rows_per_chunk: int = 1_000_000) -> DataFrame:
    """Each order's freight beside the previous and next order's (by order id), and the change."""
    return _freight_neighbours(spark, base_dir, False, rows_per_chunk)


def customer_freight_neighbours(spark: SparkSession, base_dir: str, rows_per_chunk: int = 1_000_000) -> DataFrame:
    """As order_freight_neighbours, within each customer's own orders (null customers together)."""
    return _freight_neighbours(spark, base_dir, True, rows_per_chunk)


def price_band_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products per price band (< 20, < 50, rest incl. null) with count and rounded mean price."""
    p = read_table(spark, base_dir, "products")
    band = (
        F.when(F.col("unit_price") < 20, "Low Price")
        .when(F.col("unit_price") < 50, "Medium Price")
        .otherwise("HIGH price")
    )
    return p.groupBy(band.alias("price_category")).agg(
        F.count("category_id").alias("product_count"), mean_half_up("unit_price").alias("avg_price")
    )


def orders_by_year_quarter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count and mean freight of orders with freight above 100, per year and quarter."""
    o = _orders(spark, base_dir).where(F.col("freight") > 100)
    return o.groupBy(
        F.year("order_date").alias("order_year"), F.quarter("order_date").alias("order_quarter")
    ).agg(F.count(F.lit(1)).alias("order_count"), mean_as_double("freight").alias("avg_freight"))


def ship_region_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ship regions with at least five orders, with their lowest and highest freight."""
    o = _orders(spark, base_dir).where(F.col("ship_region").isNotNull())
    g = o.groupBy("ship_region").agg(
        F.count(F.lit(1)).alias("no_of_orders"), F.min("freight").alias("min_freight"), F.max("freight").alias("max_freight")
    )
    return g.where(F.col("no_of_orders") >= 5)


# ---------------------------------------------------------------------------
# Set operations


def _titles(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    e = read_table(spark, base_dir, "employees").select("title")
    c = read_table(spark, base_dir, "shop_customers").select(F.col("contact_title").alias("title"))
    return e, c


def titles_union(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct job titles across employees and customer contacts (``UNION``)."""
    e, c = _titles(spark, base_dir)
    return e.union(c).distinct()


def titles_union_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every employee title and customer contact title, repeats kept (``UNION ALL``)."""
    e, c = _titles(spark, base_dir)
    return e.union(c)


def category_both_kinds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Categories having an in-stock product that is also discontinued (``INTERSECT``).

    The product side is reduced to its distinct category ids (a partial
    aggregate) before it meets the categories.
    """
    cats = read_table(spark, base_dir, "categories").select("category_id")
    p = read_table(spark, base_dir, "products")
    both = p.where((F.col("units_in_stock") > 0) & (F.col("discontinued") == 1)).select("category_id").distinct()
    return cats.intersect(both).where(F.col("category_id").isNotNull())


def orders_without_undiscounted_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders with no order line at zero discount (``EXCEPT``).

    Both sides are reduced to distinct order ids first (partial aggregates),
    so only distinct ids, not every zero-discount line, reach the anti join.
    """
    orders = read_table(spark, base_dir, "shop_orders").select("order_id").distinct()
    zero = read_table(spark, base_dir, "order_lines").where(F.col("discount") == 0).select("order_id").distinct()
    return orders.subtract(zero)


# ---------------------------------------------------------------------------
# CASE, subqueries and filters


def stock_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each product's stock labelled 'Out of Stock' (0), 'Low Stock' (< 20) or null."""
    p = read_table(spark, base_dir, "products")
    s = F.col("units_in_stock")
    label = F.when(s == 0, "Out of Stock").when(s < 20, "Low Stock")
    return p.select("product_id", "product_name", "units_in_stock", label.alias("stock_status"))


def beverages_products(spark: SparkSession, base_dir: str, category_name: str = "Beverages") -> DataFrame:
    """Products of the one category named exactly ``category_name`` (a scalar lookup)."""
    cats = read_table(spark, base_dir, "categories").where(F.col("category_name") == category_name)
    p = read_table(spark, base_dir, "products")
    return p.where(F.col("category_id") == scalar_lookup(cats, "category_id")).select(
        "product_id", "product_name", "unit_price"
    )


def top_employee_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """All current orders of the employee who handled the most orders."""
    o = _orders(spark, base_dir)
    top = top_key_by_count(o, "employee_id")
    return o.join(F.broadcast(top), "employee_id", "left_semi").select("order_id", "order_date", "freight", "employee_id")


def _usa_split(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    o = _orders(spark, base_dir).select("order_id", "ship_country", "freight")
    usa = o.where(F.col("ship_country") == "USA")
    others = o.where(F.col("ship_country").isNotNull() & (F.col("ship_country") != "USA"))
    return usa, others


def freight_above_any_usa(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-USA orders whose freight exceeds that of at least one USA order (``> ANY``)."""
    usa, others = _usa_split(spark, base_dir)
    return greater_than_any(others, "freight", usa, "freight")


def freight_above_all_usa(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-USA orders whose freight exceeds that of every USA order (``> ALL``)."""
    usa, others = _usa_split(spark, base_dir)
    return greater_than_all(others, "freight", usa, "freight")


def stock_value_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact value of stock on hand per category (null category as one group)."""
    p = read_table(spark, base_dir, "products")
    return p.groupBy("category_id").agg(
        F.sum(F.col("unit_price") * F.col("units_in_stock")).cast("decimal(38,2)").alias("stock_value")
    )


def product_stock_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rounded stock value of each product; null when price or stock is null."""
    p = read_table(spark, base_dir, "products")
    return p.select(
        "product_id", F.round(F.col("unit_price") * F.col("units_in_stock"), 2).cast("decimal(12,2)").alias("total_cost")
    )


def contact_name_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer contact names split on single blanks into first and second word."""
    c = read_table(spark, base_dir, "shop_customers")
    return c.select(
        "customer_id",
        word("contact_name", 1).alias("first_name"),
        word("contact_name", 2).alias("last_name"),
        "contact_title",
    )


def customers_name_prefix(spark: SparkSession, base_dir: str, prefix: str = "A") -> DataFrame:
    """Customers whose company name starts with ``prefix`` (case-sensitive; pushed to the scan)."""
    c = read_table(spark, base_dir, "shop_customers")
    return c.where(F.col("company_name").startswith(prefix))


def customers_by_title(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers whose contact title is exactly 'Sales Representative' or 'Owner'."""
    c = read_table(spark, base_dir, "shop_customers")
    return c.where(F.col("contact_title").isin("Sales Representative", "Owner")).select(
        "customer_id", "company_name", "contact_name", "contact_title"
    )


def products_outside_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products with a category other than 1, 2 and 3 (null category excluded)."""
    p = read_table(spark, base_dir, "products")
    return p.where(~F.col("category_id").isin(1, 2, 3)).select("product_id", "product_name", "category_id")


def orders_year_freight_or_shipped(spark: SparkSession, base_dir: str, year: int = 2023) -> DataFrame:
    """Orders of ``year`` that cost over 50 in freight or have shipped."""
    o = _orders(spark, base_dir)
    keep = in_year("order_date", year) & ((F.col("freight") > 50) | F.col("shipped_date").isNotNull())
    return o.where(keep).select(
        "order_id", "order_date", "freight", "shipped_date", F.year("order_date").alias("order_year")
    )


def orders_in_date_range(
    spark: SparkSession, base_dir: str, start: dt.date = dt.date(2023, 1, 1), end: dt.date = dt.date(2023, 12, 31)
) -> DataFrame:
    """Current orders placed between ``start`` and ``end``, both included."""
    o = _orders(spark, base_dir)
    return o.where(F.col("order_date").between(F.lit(start), F.lit(end)))


def _page(spark: SparkSession, base_dir: str, after: int | None, offset: int, size: int) -> DataFrame:
    """Current orders at ``offset + 1`` to ``offset + size`` of the order ids above ``after``, with their ``position``.

    The page's ids come first, from distinct values of the id column alone. Then the
    rows of these few ids, and no others, are reduced to their current versions.
    """
    raw = read_table(spark, base_dir, "shop_orders")
    raw = raw if after is None else raw.where(F.col("order_id") > after)
    ids = raw.select("order_id").distinct().orderBy("order_id").offset(offset).limit(size)
    ids = ids.withColumn("position", (F.row_number().over(Window.orderBy("order_id")) + offset).cast("long"))
    rows = current_orders(raw.join(F.broadcast(ids), "order_id"))
    return rows.select("position", "order_id", "customer_id", "order_date", "freight")


def order_page(spark: SparkSession, base_dir: str, offset: int = 10, size: int = 10) -> DataFrame:
    """One page of current orders by ascending order id, with each row's position."""
    return _page(spark, base_dir, None, offset, size)


def distinct_unit_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """The distinct list prices of the catalogue (null once if present)."""
    return read_table(spark, base_dir, "products").select("unit_price").distinct()


def keyset_page(spark: SparkSession, base_dir: str, after_order_id: int = 10257, size: int = 10) -> DataFrame:
    """The next ``size`` current orders after a known order id, in order-id order.

    Keyset paging: the key filter reaches the scan and each task keeps only
    its first ``size`` ids, so a page deep into the table costs the same as
    the first one (unlike ``OFFSET``).
    """
    return _page(spark, base_dir, after_order_id, 0, size).orderBy("order_id").drop("position")


def ordered_product_stock_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rounded stock value of every product id that appears on order lines; null for ids with no product.

    This is the per-id stock value lookup run for a whole set of requested
    ids at once: the ids are reduced to their distinct values first (a
    partial aggregate, so a product on a tenth of all lines is one row), then
    left-joined to the products.
    """
    requested = read_table(spark, base_dir, "order_lines").where(F.col("product_id").isNotNull())
    ids = requested.select("product_id").distinct()
    products = read_table(spark, base_dir, "products").select("product_id", "unit_price", "units_in_stock")
    value = F.round(F.col("unit_price") * F.col("units_in_stock"), 2).cast("decimal(12,2)")
    return ids.join(products, "product_id", "left").select("product_id", value.alias("total_cost"))


def monthly_category_sales(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Net sales per order month and product category, after discounts, exact to four decimals.

    Repeated lines count once, and lines of unknown orders or products not at all.
    Lines are summed per order and category before months are, so counting
    different orders needs no second pass over lines. The table is written to
    ``monthly_category_sales`` under ``out_dir``.
    """
    out_dir = out_dir or job_folder(spark, "monthly_category_sales")
    orders = _orders(spark, base_dir).select("order_id", F.trunc("order_date", "month").alias("order_month"))
    products = read_table(spark, base_dir, "products").select("product_id", "category_id")
    amount = F.col("unit_price") * F.col("quantity") * (1 - F.col("discount"))
    lines = read_table(spark, base_dir, "order_lines").distinct()
    per_order = (
        lines.join(orders, "order_id")
        .join(products, "product_id")
        .withColumn("amount", amount.cast("decimal(28,4)"))
        .groupBy("order_id", "order_month", "category_id")
        .agg(F.sum("quantity").alias("units"), F.sum("amount").alias("net"), F.count_if(F.col("amount").isNull()).alias("unpriced"))
    )
    sales = per_order.groupBy("order_month", "category_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("units").alias("units"),
        F.sum("net").cast("decimal(38,4)").alias("net_sales"),
        F.sum("unpriced").alias("unpriced_lines"),
    )
    write_table(sales, f"{out_dir}/monthly_category_sales")
    return spark.read.schema(sales.schema).parquet(f"{out_dir}/monthly_category_sales")


def team_order_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders and freight handled by each employee's whole team, through all levels of the reporting tree.

    Orders are summed per employee before they meet the tree, which then holds one row per employee.
    """
    handled = _orders(spark, base_dir).groupBy("employee_id").agg(
        F.count(F.lit(1)).alias("own_orders"), F.sum("freight").cast("decimal(38,2)").alias("team_freight")
    )
    people = read_table(spark, base_dir, "employees").select("employee_id", "reports_to").join(handled, "employee_id", "left")
    people = materialize(people.withColumns({
        "own_orders": F.coalesce("own_orders", F.lit(0)), "team_orders": F.coalesce("own_orders", F.lit(0)), "team_size": F.lit(1).cast("long"),
    }))
    teams = subtree_totals(people, "employee_id", "reports_to", ["team_size", "team_orders", "team_freight"])
    return people.select("employee_id", "own_orders").join(teams, "employee_id").select(
        "employee_id", "own_orders", "team_size", "team_orders", "team_freight"
    )


def open_order_allocation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stock on hand dealt to orders not yet shipped, oldest first, with what each still lacks.

    Repeated lines count once. A row takes what the earlier rows of its product left, so it
    can be filled in part. Units asked for before a row come from a distributed running total,
    so the best-selling product is not worked through in one task.
    """
    open_orders = _orders(spark, base_dir).where("shipped_date is null").select("order_id", "order_date")
    products = read_table(spark, base_dir, "products")
    stock = products.select("product_id", F.greatest(F.coalesce("units_in_stock", F.lit(0)), F.lit(0)).cast("long").alias("stock"))
    lines = read_table(spark, base_dir, "order_lines").where("quantity > 0")
    wanted = (
        lines.join(open_orders, "order_id")
        .distinct()
        .groupBy("order_id", "product_id", "order_date")
        .agg(F.sum("quantity").alias("quantity"))
        .join(stock, "product_id")
    )
    queued = with_running_total(wanted, ["product_id"], ["order_date", "order_id"], "quantity", "earlier")
    left = F.greatest(F.col("stock") - F.col("earlier"), F.lit(0))
    return queued.withColumn("allocated", F.least("quantity", left)).select(
        "order_id", "product_id", "order_date", "quantity", "allocated", (F.col("quantity") - F.col("allocated")).alias("backordered")
    )


def product_companions(spark: SparkSession, base_dir: str, companions: int = 5) -> DataFrame:
    """For each product, the other products most often bought in the same order, with their lift.

    Lift compares the orders that hold both with those expected if the two were bought
    independently. Each pair of an order is met once, from its smaller id; an order holds few
    different products, so pairs stay in proportion to lines, and so does the number of tasks.
    """
    lines = read_table(spark, base_dir, "order_lines").select("order_id", "product_id")
    products = read_table(spark, base_dir, "products").select("product_id")
    orders = read_table(spark, base_dir, "shop_orders").select("order_id")
    # A file of a few columns holds very many rows, so lines are dealt out before any are grouped.
    tasks = tasks_for(lines)
    lines, orders = lines.repartition(tasks, "order_id"), orders.repartition(tasks, "order_id")
    baskets = lines.join(orders, "order_id", "left_semi").distinct().join(products, "product_id", "left_semi")
    baskets = materialize(baskets.select("order_id", "product_id"))
    total = baskets.select("order_id").distinct().count()
    held = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("held"))

    other = baskets.select("order_id", F.col("product_id").alias("companion_id"))
    pairs = baskets.repartition(tasks, "order_id").join(other.repartition(tasks, "order_id"), "order_id").where("product_id < companion_id")
    pairs = pairs.repartition(2 * tasks, "product_id", "companion_id")
    pairs = pairs.groupBy("product_id", "companion_id").agg(F.count(F.lit(1)).alias("orders_together"))
    turned = pairs.select(F.col("companion_id").alias("product_id"), F.col("product_id").alias("companion_id"), "orders_together")
    best = Window.partitionBy("product_id").orderBy(F.desc("orders_together"), "companion_id")
    both_ways = pairs.union(turned).repartition(2 * tasks, "product_id")
    ranked = both_ways.withColumn("companion_rank", F.row_number().over(best)).where(F.col("companion_rank") <= companions)
    both = ranked.join(held, "product_id").join(
        held.select(F.col("product_id").alias("companion_id"), F.col("held").alias("companion_held")), "companion_id"
    )
    lift = F.col("orders_together") * F.lit(total) / (F.col("held") * F.col("companion_held"))
    return both.select("product_id", "companion_id", "companion_rank", "orders_together", lift.alias("lift"))
