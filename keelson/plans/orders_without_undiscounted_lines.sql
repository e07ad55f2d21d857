-- Orders without a zero-discount line.
SELECT order_id FROM shop_orders EXCEPT SELECT order_id FROM order_lines WHERE discount = 0
