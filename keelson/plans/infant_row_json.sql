-- Whole row as JSON.
SELECT participant_id,
       CAST(json_object('participant_id', participant_id, 'birth_weight', birth_weight, 'apgar_1_min', apgar_1_min,
                        'apgar_5_min', apgar_5_min, 'birth_injury_fracture', birth_injury_fracture,
                        'sample_data', sample_data) AS VARCHAR) AS io_json
FROM birth_outcomes
