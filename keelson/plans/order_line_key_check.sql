-- Order line keys stored more than once or with a null part.
SELECT order_id, product_id, COUNT(*) AS row_count FROM order_lines
GROUP BY order_id, product_id HAVING COUNT(*) > 1 OR order_id IS NULL OR product_id IS NULL
