-- Error messages of rejected requests and whether they are meaningful.
WITH b AS (
    SELECT *, COALESCE(json_valid(response_body) AND json_type(CASE WHEN json_valid(response_body) THEN response_body END) = 'OBJECT', false) AS ok
    FROM api_exchanges WHERE response_status <> 201
), m AS (
    SELECT record_id, entity, expected_message,
           COALESCE(CASE WHEN json_type(CASE WHEN ok THEN response_body END, '$.message') = 'VARCHAR' THEN NULLIF((CASE WHEN ok THEN response_body END) ->> '$.message', '') END, CASE WHEN json_type(CASE WHEN ok THEN response_body END, '$.error') = 'VARCHAR' THEN NULLIF((CASE WHEN ok THEN response_body END) ->> '$.error', '') END, CASE WHEN json_type(CASE WHEN ok THEN response_body END, '$.errorMessage') = 'VARCHAR' THEN NULLIF((CASE WHEN ok THEN response_body END) ->> '$.errorMessage', '') END, '') AS error_message
    FROM b
)
SELECT record_id, error_message,
       CASE WHEN entity = 'dietician' THEN regexp_matches(error_message, '[^\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{000B}]')
            ELSE contains(lower(error_message), lower(expected_message)) END AS message_ok
FROM m
