-- Pre-eclampsia by hypertension; empty cells are NULL.
SELECT CAST(ghp AS VARCHAR) AS gestational_hypertension,
       CAST(NULLIF(COUNT(*) FILTER (WHERE pre_eclampsia = 1), 0) AS INTEGER) AS preeclampsia_1,
       CAST(NULLIF(COUNT(*) FILTER (WHERE pre_eclampsia = 0), 0) AS INTEGER) AS preeclampsia_0,
       CAST(NULLIF(COUNT(*) FILTER (WHERE pre_eclampsia IS NULL), 0) AS INTEGER) AS preeclampsia_null
FROM participants GROUP BY ghp
