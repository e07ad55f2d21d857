-- Stored responses compared with expectations.
WITH c AS (
    SELECT record_id, test_type,
           response_status = expected_status AS status_ok,
           contains(lower(response_content_type), 'application/json') AS content_type_ok,
           CASE WHEN response_status <> 201 THEN true
                WHEN NOT (json_valid(response_body) AND json_type(response_body) = 'OBJECT') THEN false
                ELSE COALESCE(json_type(response_body, CASE WHEN entity = 'dietician' THEN '$.id' ELSE '$.patientId' END) NOT IN ('NULL'), false)
           END AS id_ok
    FROM api_exchanges
)
SELECT *, status_ok AND content_type_ok AND id_ok AS passed FROM c
