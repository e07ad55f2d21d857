-- Stock value per category.
SELECT category_id, CAST(SUM(unit_price * units_in_stock) AS DECIMAL(38,2)) AS stock_value FROM products GROUP BY category_id
