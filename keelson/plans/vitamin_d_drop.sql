-- Vitamin D fall of more than half.
SELECT participant_id, ohd_v1 AS vitamin_d_v1, ohd_v3 AS vitamin_d_v3
FROM lab_results
WHERE ohd_v1 IS NOT NULL AND ohd_v3 IS NOT NULL AND ohd_v1 <> 0
  AND CAST(ohd_v1 - ohd_v3 AS DECIMAL(38,10)) / CAST(ohd_v1 AS DECIMAL(38,10)) > 0.5
