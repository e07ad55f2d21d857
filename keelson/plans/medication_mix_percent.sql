-- Medication mix of diagnosed rows.
SELECT insulin_metformnin,
       CASE insulin_metformnin WHEN 'Insulin' THEN 'insulin' WHEN 'MetforminInsulin' THEN 'insulin & metformin'
            WHEN 'No' THEN 'no-medication' ELSE 'other' END AS medication_group,
       COUNT(*) AS no_of_people,
       CAST(ROUND(100.0 * COUNT(*) / SUM(COUNT(*)) OVER (), 2) AS DECIMAL(5,2)) AS percentage
FROM lab_results WHERE diagnosed_gdm = 1
GROUP BY insulin_metformnin
