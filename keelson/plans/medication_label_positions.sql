-- Distinct cleaned medication labels with the position of 'n'.
SELECT DISTINCT
    COALESCE(NULLIF(insulin_metformnin, ''), 'Unknown') AS medication_cleaned,
    CAST(strpos(lower(COALESCE(NULLIF(insulin_metformnin, ''), 'Unknown')), 'n') AS INTEGER) AS n_position
FROM lab_results
