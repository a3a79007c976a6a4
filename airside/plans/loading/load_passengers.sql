WITH tickets AS (
    SELECT ticket_code FROM ${load_tickets} WHERE outcome = 'loaded'
), screened AS (
    SELECT *, CASE WHEN gaps > 0 THEN 'missing_value'
                   WHEN NOT ${null_or_among: ticket_code, tickets} THEN 'unknown_ticket' END AS fault
    FROM ${passenger_lines}
), assessed AS (
    SELECT *, ifnull(fault, if(line_id = min(line_id) OVER (PARTITION BY passport, fault),
                               'loaded', 'duplicate_passport')) AS outcome
    FROM screened
)
SELECT line_id,
       if(outcome = 'loaded', row_number() OVER (PARTITION BY outcome ORDER BY line_id), NULL) AS passenger_id,
       passport, passenger_name, outcome
FROM assessed
