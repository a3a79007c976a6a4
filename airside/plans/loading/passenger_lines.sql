-- The distinct booking lines with any passenger data, and how many of the required values they lack.
SELECT DISTINCT *,
       6 - list_count([passenger_name, passport::VARCHAR, citizenship_country, time_issuance::VARCHAR,
                       department_code, issued_by]) AS gaps
FROM booking
WHERE gaps < 6 OR age IS NOT NULL
