-- Orders after deleting customer GRAND-1 with SET NULL.
SELECT order_id, CASE WHEN customer_id = 'GRAND-1' THEN NULL ELSE customer_id END AS customer_id, employee_id, order_date,
       required_date, shipped_date, ship_via, freight, ship_name, ship_city, ship_region, ship_postal_code, ship_country, loaded_at
FROM shop_orders
