-- Small JSON object per birth outcome.
SELECT participant_id,
       CAST(json_object('weight', birth_weight, 'apgar_1_min', apgar_1_min, 'apgar_3_min', apgar_1_min,
                        'fracture', birth_injury_fracture) AS VARCHAR) AS io_json
FROM birth_outcomes
