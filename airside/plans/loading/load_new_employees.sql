WITH hires AS (
    SELECT DISTINCT request_id, requested_at, employee_name, position_name,
           list_position(['pilot', 'mechanic', 'dispatcher'], position_name) AS position_id,
           (SELECT list(airport_id ORDER BY airport_id) FROM airport a WHERE a.air_name = q.air_name) AS airports
    FROM ops_request q
    WHERE kind = 'hire'
), assessed AS (
    SELECT *, CASE WHEN employee_name IS NULL THEN 'missing_name'
                   WHEN position_name IS NOT NULL AND position_id IS NULL THEN 'invalid_position'
                   WHEN len(airports) > 1 THEN 'ambiguous_airport'
                   ELSE 'hired' END AS outcome
    FROM hires
)
SELECT request_id,
       (SELECT ifnull(max(employee_id), 0) FROM employee) + row_number() OVER (ORDER BY requested_at, request_id)
           AS employee_id,
       employee_name, airports[1] AS airport_id, position_id, ${utc_date: requested_at} AS getting_started, outcome
FROM assessed WHERE outcome = 'hired'
UNION ALL
SELECT request_id, NULL, employee_name, NULL, NULL, NULL, outcome FROM assessed WHERE outcome != 'hired'
