-- Staged prices that do not fit decimal(10,2).
SELECT 'product_updates' AS table_name, 'unit_price' AS column_name, CAST(product_id AS VARCHAR) AS row_key,
       CAST(unit_price AS VARCHAR) AS value
FROM product_updates
WHERE unit_price IS NOT NULL AND TRY_CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(10,2)) IS NULL
