-- Required keys missing from created-record responses.
WITH b AS (
    SELECT record_id, entity,
           COALESCE(json_keys(CASE WHEN json_valid(response_body) AND json_type(CASE WHEN json_valid(response_body) THEN response_body END) = 'OBJECT' THEN response_body END), []) AS keys
    FROM api_exchanges WHERE response_status = 201
), m AS (
    SELECT record_id, CASE WHEN entity = 'dietician' THEN list_filter(['id'], lambda k: NOT list_contains(keys, k))
        ELSE list_filter(['patientId', 'FirstName', 'LastName', 'ContactNumber', 'Email', 'Allergy', 'FoodPreference', 'CuisineCategory', 'DateOfBirth', 'DieticianId', 'FileMorbidity', 'FileMorbidityCondition'], lambda k: NOT list_contains(keys, k)) END AS missing_keys
    FROM b
)
SELECT record_id, missing_keys, len(missing_keys) = 0 AS keys_ok FROM m
