-- Birth outcomes whose sample data is null or valid JSON.
SELECT * FROM birth_outcomes WHERE sample_data IS NULL OR json_valid(sample_data)
