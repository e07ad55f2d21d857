-- Row counts before and after deleting category 3 and its dependants.
WITH gone_products AS (SELECT product_id FROM products WHERE category_id = 3)
SELECT 'categories' AS table_name, (SELECT COUNT(*) FROM categories) AS rows_before,
       (SELECT COUNT(*) FROM categories WHERE category_id IS DISTINCT FROM 3) AS rows_after,
       (SELECT COUNT(*) FROM categories WHERE category_id = 3) AS rows_deleted
UNION ALL
SELECT 'products', (SELECT COUNT(*) FROM products), (SELECT COUNT(*) FROM products WHERE category_id IS DISTINCT FROM 3),
       (SELECT COUNT(*) FROM products WHERE category_id = 3)
UNION ALL
SELECT 'order_lines', (SELECT COUNT(*) FROM order_lines),
       (SELECT COUNT(*) FROM order_lines WHERE product_id IS NULL OR product_id NOT IN (SELECT product_id FROM gone_products)),
       (SELECT COUNT(*) FROM order_lines WHERE product_id IN (SELECT product_id FROM gone_products))
