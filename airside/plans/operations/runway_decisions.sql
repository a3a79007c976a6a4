-- Runway requests served by the given column, then by id. The n-th request of an airport and mode
-- takes the n-th of the queue lengths that its free runways can pass through.
WITH waiting AS (
    SELECT plane_id, 'takeoff' AS runway_mode, code_flight, take_off_airport_id AS airport_id,
           planed_take_off_time AS planned
    FROM flight WHERE coalesce(actual_take_off_time, actual_landing_time) IS NULL
    UNION ALL
    SELECT plane_id, 'landing', code_flight, landing_airport_id, planed_landing_time
    FROM flight WHERE actual_landing_time IS NULL AND actual_take_off_time IS NOT NULL
), pending AS (
    SELECT * FROM waiting WHERE airport_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY plane_id, runway_mode ORDER BY planned NULLS LAST, code_flight) = 1
), free AS (
    SELECT strip_id, airport_id, unnest(['takeoff', 'landing']) AS runway_mode,
           unnest([takeoff_queue, landing_queue]) AS stored
    FROM ${runway_queues} WHERE status = 'free'
), requests AS (
    SELECT *, row_number() OVER (PARTITION BY plane_id, runway_mode ORDER BY {0}, request_id) AS attempt
    FROM (SELECT DISTINCT request_id, requested_at, plane_id, runway_mode FROM ops_request WHERE kind = 'runway')
), assessed AS (
    SELECT q.*, code_flight, f.airport_id,
           CASE WHEN ifnull(q.runway_mode, '') NOT IN ('takeoff', 'landing') THEN 'invalid_mode'
                WHEN attempt > 1 AND q.plane_id IS NOT NULL THEN 'duplicate_request'
                WHEN plane_state != if(q.runway_mode = 'takeoff', 'ready for take off',
                                       'ready for mechanic inspection') THEN 'not_ready'
                WHEN code_flight IS NULL THEN 'no_flight'
                WHEN f.airport_id NOT IN (SELECT airport_id FROM free) THEN 'no_free_strip'
                ELSE 'assigned' END AS outcome
    FROM requests q
    LEFT JOIN plane USING (plane_id)
    LEFT JOIN pending f USING (plane_id, runway_mode)
), turns AS (
    SELECT *, row_number() OVER (PARTITION BY airport_id, runway_mode ORDER BY {0}, request_id) AS turn
    FROM assessed WHERE outcome = 'assigned'
), slots AS (
    SELECT airport_id, runway_mode, strip_id,
           row_number() OVER (PARTITION BY airport_id, runway_mode ORDER BY stored + turns.turn, strip_id) AS turn
    FROM free JOIN turns USING (airport_id, runway_mode)
)
SELECT request_id, plane_id, runway_mode,
       if(outcome IN ('no_free_strip', 'assigned'), code_flight, NULL) AS code_flight,
       if(outcome IN ('no_free_strip', 'assigned'), airport_id, NULL) AS airport_id, strip_id, outcome
FROM assessed
LEFT JOIN (SELECT request_id, strip_id FROM turns JOIN slots USING (airport_id, runway_mode, turn))
    USING (request_id)
