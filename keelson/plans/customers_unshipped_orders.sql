-- Customers without orders and orders without a shipper.
WITH cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1)
SELECT o.order_id, c.contact_name, c.customer_id, o.order_date
FROM shop_customers c LEFT JOIN cur o ON c.customer_id = o.customer_id
WHERE o.ship_via IS NULL
