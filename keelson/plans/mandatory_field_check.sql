-- Nulls in mandatory retail columns.
SELECT 'categories' AS table_name, 'category_name' AS column_name, COUNT(*) FILTER (WHERE category_name IS NULL) AS null_count FROM categories
UNION ALL SELECT 'products', 'product_name', COUNT(*) FILTER (WHERE product_name IS NULL) FROM products
UNION ALL SELECT 'products', 'quantity_per_unit', COUNT(*) FILTER (WHERE quantity_per_unit IS NULL) FROM products
UNION ALL SELECT 'products', 'unit_price', COUNT(*) FILTER (WHERE unit_price IS NULL) FROM products
UNION ALL SELECT 'shop_customers', 'company_name', COUNT(*) FILTER (WHERE company_name IS NULL) FROM shop_customers
UNION ALL SELECT 'shop_customers', 'contact_name', COUNT(*) FILTER (WHERE contact_name IS NULL) FROM shop_customers
UNION ALL SELECT 'shop_orders', 'order_date', COUNT(*) FILTER (WHERE order_date IS NULL) FROM shop_orders
UNION ALL SELECT 'shop_orders', 'required_date', COUNT(*) FILTER (WHERE required_date IS NULL) FROM shop_orders
UNION ALL SELECT 'shop_orders', 'shipped_date', COUNT(*) FILTER (WHERE shipped_date IS NULL) FROM shop_orders
