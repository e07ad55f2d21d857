-- Email validity and the status the API should answer.
WITH m AS (
    SELECT record_id, CASE WHEN entity = 'dietician' THEN list_filter([CASE WHEN NOT (first_name IS NOT NULL AND regexp_matches(first_name, '[^\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{000B}]')) THEN 'first_name' END, CASE WHEN NOT (last_name IS NOT NULL AND regexp_matches(last_name, '[^\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{000B}]')) THEN 'last_name' END, CASE WHEN NOT (contact_number IS NOT NULL AND regexp_matches(contact_number, '[^\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{000B}]')) THEN 'contact_number' END, CASE WHEN NOT (date_of_birth IS NOT NULL AND regexp_matches(date_of_birth, '[^\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{000B}]')) THEN 'date_of_birth' END, CASE WHEN NOT (email IS NOT NULL AND regexp_matches(email, '[^\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{000B}]')) THEN 'email' END, CASE WHEN NOT (hospital_name IS NOT NULL AND regexp_matches(hospital_name, '[^\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{000B}]')) THEN 'hospital_name' END, CASE WHEN NOT (hospital_street IS NOT NULL AND regexp_matches(hospital_street, '[^\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{000B}]')) THEN 'hospital_street' END, CASE WHEN NOT (hospital_city IS NOT NULL AND regexp_matches(hospital_city, '[^\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{000B}]')) THEN 'hospital_city' END, CASE WHEN NOT (hospital_pincode IS NOT NULL AND regexp_matches(hospital_pincode, '[^\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{000B}]')) THEN 'hospital_pincode' END, CASE WHEN NOT (education IS NOT NULL AND regexp_matches(education, '[^\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{000B}]')) THEN 'education' END], lambda x: x IS NOT NULL) ELSE list_filter([CASE WHEN NOT (first_name IS NOT NULL AND regexp_matches(first_name, '[^\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{000B}]')) THEN 'first_name' END, CASE WHEN NOT (last_name IS NOT NULL AND regexp_matches(last_name, '[^\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{000B}]')) THEN 'last_name' END, CASE WHEN NOT (contact_number IS NOT NULL AND regexp_matches(contact_number, '[^\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{000B}]')) THEN 'contact_number' END, CASE WHEN NOT (email IS NOT NULL AND regexp_matches(email, '[^\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{000B}]')) THEN 'email' END, CASE WHEN NOT (allergy IS NOT NULL AND regexp_matches(allergy, '[^\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{000B}]')) THEN 'allergy' END, CASE WHEN NOT (cuisine_category IS NOT NULL AND regexp_matches(cuisine_category, '[^\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{000B}]')) THEN 'cuisine_category' END, CASE WHEN NOT (date_of_birth IS NOT NULL AND regexp_matches(date_of_birth, '[^\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{000B}]')) THEN 'date_of_birth' END], lambda x: x IS NOT NULL) END AS missing_fields,
           (NOT NOT (email IS NOT NULL AND regexp_matches(email, '[^\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{000B}]'))) AND contains(email, '@') AND contains(email, '.') AS email_valid
    FROM api_exchanges
)
SELECT record_id, email_valid, CASE WHEN len(missing_fields) = 0 AND email_valid THEN 201 ELSE 400 END AS derived_status FROM m
