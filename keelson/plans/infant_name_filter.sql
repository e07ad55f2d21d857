-- Names in the JSON sample data of births weighing 3.52 kg.
SELECT sample_data ->> '$.name' AS name, birth_weight
FROM birth_outcomes
WHERE birth_weight = 3.52 AND json_valid(sample_data) AND json_type(sample_data) = 'OBJECT'
  AND json_type(sample_data, '$.name') IS NOT NULL AND json_type(sample_data, '$.name') <> 'NULL'
