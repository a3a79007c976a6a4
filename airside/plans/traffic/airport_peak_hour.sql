WITH moves AS (
    SELECT * FROM ${movements} SEMI JOIN airport USING (airport_id)
), hours AS (
    SELECT airport_id, s.happened AS peak_start, count(*) AS peak_movements,
           count(*) FILTER (takeoff) AS peak_takeoffs, count(*) FILTER (NOT takeoff) AS peak_landings
    FROM (SELECT DISTINCT airport_id, happened FROM moves) s
    JOIN moves m USING (airport_id)
    WHERE m.happened >= s.happened AND ${micros: s.happened, m.happened} < 3600e6
    GROUP BY ALL
)
SELECT *, (SELECT count(*) FROM moves WHERE moves.airport_id = hours.airport_id) AS total_movements
FROM hours
QUALIFY row_number() OVER (PARTITION BY airport_id ORDER BY peak_movements DESC, peak_start) = 1
