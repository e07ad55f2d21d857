WITH lab AS (SELECT DISTINCT ON (participant_id) * FROM lab_results),
births AS (SELECT DISTINCT ON (participant_id) * FROM birth_outcomes),
people AS (SELECT * REPLACE (CASE still_birth WHEN '1' THEN 1 WHEN '0' THEN 0 END AS still_birth)
           FROM participants JOIN lab USING (participant_id) LEFT JOIN births USING (participant_id)),
compared AS (SELECT diagnosed_gdm, unnest([
    {'measure': 'family_history', 'v': family_history::DOUBLE},
    {'measure': 'previous_gdm', 'v': previous_gdm::DOUBLE},
    {'measure': 'ghp', 'v': ghp::DOUBLE},
    {'measure': 'pre_eclampsia', 'v': pre_eclampsia::DOUBLE},
    {'measure': 'still_birth', 'v': still_birth::DOUBLE},
    {'measure': 'ogtt_high_10', 'v': ogtt_high_10::DOUBLE},
    {'measure': 'hba1c_v3', 'v': hba1c_v3::DOUBLE},
    {'measure': 'hb_change_percent', 'v': hb_change_percent::DOUBLE},
    {'measure': 'ohd_v1', 'v': ohd_v1::DOUBLE},
    {'measure': 'ohd_v3', 'v': ohd_v3::DOUBLE},
    {'measure': 'birth_weight', 'v': birth_weight::DOUBLE},
    {'measure': 'apgar_1_min', 'v': apgar_1_min::DOUBLE},
    {'measure': 'apgar_5_min', 'v': apgar_5_min::DOUBLE},
    {'measure': 'birth_injury_fracture', 'v': birth_injury_fracture::DOUBLE}
  ], recursive := true) FROM people),
statuses AS (SELECT * FROM (VALUES (1, 'with_GDM'), (0, 'Non_GDM')) g(diagnosed_gdm, gdm_status))
SELECT measure, gdm_status, count(*) AS participants, count(v) AS with_value, avg(v) AS mean_value, stddev_samp(v) AS std_dev
FROM compared JOIN statuses USING (diagnosed_gdm) GROUP BY measure, gdm_status
