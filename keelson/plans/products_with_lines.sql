-- Products with their lines, keeping products never ordered.
SELECT l.order_id, p.product_id, l.quantity, p.product_name
FROM order_lines l RIGHT JOIN products p ON l.product_id = p.product_id
