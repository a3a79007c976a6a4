WITH queues AS (
    SELECT strip_id, airport_id, status,
           (SELECT count(*) - count(actual_take_off_time) FROM flight WHERE strip_take_off_id = strip_id)
               AS takeoff_queue,
           (SELECT count(*) - count(actual_landing_time) FROM flight WHERE strip_landing_id = strip_id)
               AS landing_queue
    FROM runway
)
SELECT *,
       status = 'free' AND row_number() OVER (alike ORDER BY takeoff_queue, strip_id) = 1 AS next_for_takeoff,
       status = 'free' AND row_number() OVER (alike ORDER BY landing_queue, strip_id) = 1 AS next_for_landing
FROM queues
WINDOW alike AS (PARTITION BY airport_id, status)
