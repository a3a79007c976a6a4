-- Dispatcher requests served by the given column, then by id. The n-th request of an airport takes
-- the n-th of the loads that its dispatchers can pass through.
WITH dispatchers AS (
    SELECT employee_id AS dispatcher_id, airport_id,
           (SELECT count(*) FROM dispatcher_responsibility r WHERE r.dispatcher_id = employee_id) AS stored
    FROM employee
    WHERE position_id = 3
), requests AS (
    SELECT DISTINCT request_id, requested_at, plane_id, airport_id,
           CASE WHEN NOT EXISTS (FROM dispatchers d WHERE d.airport_id = q.airport_id) THEN 'no_dispatcher'
                WHEN NOT EXISTS (FROM plane p WHERE p.plane_id = q.plane_id) THEN 'unknown_plane'
                ELSE 'assigned' END AS outcome
    FROM ops_request q
    WHERE kind = 'dispatcher'
), turns AS (
    SELECT request_id, airport_id,
           row_number() OVER (PARTITION BY airport_id ORDER BY {0}, request_id) AS turn,
           row_number() OVER (ORDER BY {0}, request_id)
           + (SELECT ifnull(max(responsibility_id), 0) FROM dispatcher_responsibility) AS responsibility_id
    FROM requests
    WHERE outcome = 'assigned'
), slots AS (
    SELECT airport_id, dispatcher_id, stored + turn - 1 AS load_before,
           row_number() OVER (PARTITION BY airport_id ORDER BY stored + turn, dispatcher_id) AS place
    FROM dispatchers JOIN turns USING (airport_id)
)
SELECT request_id, plane_id, requests.airport_id, dispatcher_id, responsibility_id, load_before, outcome
FROM requests
LEFT JOIN turns USING (request_id)
LEFT JOIN slots ON slots.airport_id = turns.airport_id AND place = turn
