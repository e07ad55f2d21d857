-- Flat test records as JSON request bodies.
SELECT record_id,
       CAST(CASE WHEN entity = 'dietician' THEN json_object(
                'Firstname', COALESCE(first_name, ''), 'Lastname', COALESCE(last_name, ''),
                'ContactNumber', COALESCE(contact_number, ''), 'DateOfBirth', COALESCE(date_of_birth, ''),
                'Email', COALESCE(email, ''), 'HospitalName', COALESCE(hospital_name, ''),
                'HospitalStreet', COALESCE(hospital_street, ''), 'HospitalCity', COALESCE(hospital_city, ''),
                'HospitalPincode', COALESCE(hospital_pincode, ''), 'Education', COALESCE(education, ''))
            ELSE json_object(
                'FirstName', COALESCE(first_name, ''), 'LastName', COALESCE(last_name, ''),
                'ContactNumber', COALESCE(contact_number, ''), 'Email', COALESCE(email, ''),
                'Allergy', COALESCE(allergy, ''), 'FoodPreference', COALESCE(food_preference, ''),
                'CuisineCategory', COALESCE(cuisine_category, ''), 'DateOfBirth', COALESCE(date_of_birth, ''))
       END AS VARCHAR) AS payload
FROM api_exchanges
