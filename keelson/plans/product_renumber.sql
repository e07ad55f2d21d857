-- Lines of known products under the products' new numbers.
WITH n AS (SELECT product_id, row_number() OVER (ORDER BY category_id NULLS LAST, product_name, product_id) AS new_id FROM products)
SELECT l.order_id, n.new_id AS product_id, l.unit_price, l.quantity, l.discount FROM order_lines l JOIN n USING (product_id)
