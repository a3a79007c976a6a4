WITH RECURSIVE timetable AS (
    SELECT * FROM ${routed_flights} WHERE planed_landing_time > planed_take_off_time
), origin AS (
    SELECT take_off_airport_id AS origin_id, TIMESTAMPTZ '2026-12-01 00:00:00Z' AS began
    FROM timetable GROUP BY origin_id ORDER BY count(*) DESC, origin_id LIMIT 1
), reached AS (
    SELECT landing_airport_id AS airport_id, planed_landing_time AS arrival
    FROM timetable JOIN origin ON take_off_airport_id = origin_id AND planed_take_off_time >= began
    UNION
    SELECT landing_airport_id, planed_landing_time
    FROM reached JOIN timetable ON take_off_airport_id = airport_id
    WHERE ${micros: arrival, planed_take_off_time} >= 30 * 60e6
)
SELECT airport_id, origin_id, min(arrival) AS earliest_arrival,
       ${micros: began, min(arrival)} / 3600e6 AS travel_hours
FROM reached JOIN origin ON airport_id != origin_id
GROUP BY airport_id, origin_id, began
