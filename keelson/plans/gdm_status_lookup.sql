-- Status for every participant, nulls when not diagnosed.
WITH dx AS (SELECT DISTINCT participant_id FROM lab_results WHERE diagnosed_gdm = 1)
SELECT p.participant_id,
       CASE WHEN dx.participant_id IS NOT NULL THEN p.still_birth END AS still_birth,
       CASE WHEN dx.participant_id IS NOT NULL THEN 1 END AS diagnosed_gdm,
       CASE WHEN dx.participant_id IS NOT NULL THEN p.previous_gdm END AS previous_gdm
FROM participants p LEFT JOIN dx ON p.participant_id = dx.participant_id
