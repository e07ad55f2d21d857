-- Stock value per product.
SELECT product_id, CAST(ROUND(unit_price * units_in_stock, 2) AS DECIMAL(12,2)) AS total_cost FROM products
