WITH RECURSIVE flights AS (
    SELECT *, row_number() OVER (PARTITION BY plane_id ORDER BY planed_take_off_time, code_flight) AS place,
           ${micros: planed_take_off_time, actual_take_off_time} / 60e6 AS delay_minutes,
           ${micros: planed_landing_time, actual_landing_time} / 60e6 AS landing_delay
    FROM flight
    WHERE plane_id IS NOT NULL AND delay_minutes IS NOT NULL AND landing_delay IS NOT NULL
), chains AS (
    SELECT code_flight, plane_id, code_flight AS root_flight, 0 AS chain_depth, delay_minutes, place,
           planed_take_off_time AS root_planned
    FROM flights WHERE delay_minutes > 15
    UNION ALL
    SELECT c.code_flight, c.plane_id, b.code_flight, chain_depth + 1, c.delay_minutes, b.place,
           b.planed_take_off_time
    FROM chains c JOIN flights b ON b.plane_id = c.plane_id AND b.place = c.place - 1
    WHERE b.delay_minutes > 15 AND b.landing_delay > 15
      AND ${micros: b.planed_landing_time, root_planned} BETWEEN 0 AND 3 * 3600e6
)
SELECT code_flight, plane_id, root_flight, chain_depth, delay_minutes
FROM chains
QUALIFY chain_depth = max(chain_depth) OVER (PARTITION BY code_flight)
