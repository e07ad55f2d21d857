-- Rows with and without a diagnosis.
SELECT CASE diagnosed_gdm WHEN 1 THEN 'with_GDM' WHEN 0 THEN 'Non_GDM' END AS gdm_status, COUNT(*) AS patient_count
FROM lab_results WHERE diagnosed_gdm IS NOT NULL GROUP BY 1
