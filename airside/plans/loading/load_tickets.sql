WITH lines AS (
    SELECT DISTINCT line_id, ticket_code, code_flight,
           CASE WHEN ticket_code IS NULL THEN 'missing_code'
                WHEN code_flight IS NOT NULL AND code_flight NOT IN (SELECT code_flight FROM flight)
                    THEN 'unknown_flight' END AS fault
    FROM booking
)
SELECT line_id, ticket_code, code_flight,
       ifnull(fault, if(line_id = min(line_id) OVER (PARTITION BY ticket_code, fault), 'loaded', 'exists'))
           AS outcome
FROM lines
