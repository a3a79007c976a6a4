WITH lasting AS (
    SELECT * FROM dispatcher_responsibility WHERE end_time IS NULL OR end_time > start_time
), loads AS (
    SELECT moment.dispatcher_id, moment.start_time, count(DISTINCT active.plane_id) AS planes
    FROM (SELECT DISTINCT dispatcher_id, start_time FROM lasting) moment
    JOIN lasting active USING (dispatcher_id)
    WHERE active.start_time <= moment.start_time AND coalesce(active.end_time > moment.start_time, true)
    GROUP BY ALL
)
SELECT dispatcher_id, planes AS peak_planes, start_time AS peak_time,
       (SELECT count(DISTINCT plane_id) FROM lasting
        WHERE lasting.dispatcher_id = loads.dispatcher_id AND end_time IS NULL) AS open_planes
FROM loads
QUALIFY row_number() OVER (PARTITION BY dispatcher_id ORDER BY planes DESC, start_time) = 1
