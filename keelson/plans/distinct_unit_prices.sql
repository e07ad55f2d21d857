-- Distinct list prices.
SELECT DISTINCT unit_price FROM products
