-- A full copy of the lab results.
SELECT * FROM lab_results
