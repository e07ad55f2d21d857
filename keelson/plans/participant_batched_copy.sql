-- Participants above key 0, numbered into batches of 100.
SELECT *, CAST((row_number() OVER (ORDER BY participant_id) - 1) // 100 AS BIGINT) AS batch_id
FROM participants WHERE participant_id > 0
