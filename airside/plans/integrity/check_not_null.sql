WITH gaps AS (
    SELECT 'plane_update' AS table_name, seq AS row_key,
           [if(plane_id IS NULL, 'plane_id', NULL), if(coordinates IS NULL, 'coordinates', NULL),
            if(direction IS NULL, 'direction', NULL), if(pitch IS NULL, 'pitch', NULL),
            if(speed IS NULL, 'speed', NULL)] AS missing
    FROM plane_update
    UNION ALL
    SELECT 'booking', line_id, ['ticket_code'] FROM booking WHERE ticket_code IS NULL
    UNION ALL
    SELECT 'booking', line_id,
           [if(passenger_name IS NULL, 'passenger_name', NULL), if(passport IS NULL, 'passport', NULL),
            if(citizenship_country IS NULL, 'citizenship_country', NULL),
            if(time_issuance IS NULL, 'time_issuance', NULL),
            if(department_code IS NULL, 'department_code', NULL), if(issued_by IS NULL, 'issued_by', NULL)]
    FROM ${passenger_lines}
    UNION ALL
    SELECT 'ops_request', request_id,
           CASE kind
               WHEN 'dispatcher' THEN
                   [if(plane_id IS NULL, 'plane_id', NULL), if(airport_id IS NULL, 'airport_id', NULL)]
               WHEN 'strip_update' THEN
                   [if(strip_id IS NULL, 'strip_id', NULL), if(airport_id IS NULL, 'airport_id', NULL),
                    if(coordinates IS NULL, 'coordinates', NULL), if(status IS NULL, 'status', NULL)]
               WHEN 'hire' THEN [if(employee_name IS NULL, 'employee_name', NULL)]
           END
    FROM ops_request
)
SELECT DISTINCT table_name, constraint_name, row_key
FROM (SELECT *, unnest(missing) AS constraint_name FROM gaps)
WHERE constraint_name IS NOT NULL
