WITH airborne AS (
    SELECT *, epoch_us(event_time) AS moment FROM ${fixes} WHERE altitude > 100
), pairs AS (
    SELECT a.plane_id AS plane_a, b.plane_id AS plane_b, least(a.event_time, b.event_time) AS began,
           ${great_circle_km: a.coordinates, b.coordinates} AS distance_km
    FROM airborne a JOIN airborne b ON b.moment BETWEEN a.moment - 60000000 AND a.moment + 60000000
    WHERE a.plane_id < b.plane_id AND abs(a.altitude - b.altitude) <= 300
)
SELECT plane_a, plane_b, count(*) AS close_pairs, min(distance_km) AS min_distance_km, min(began) AS first_time
FROM pairs
WHERE distance_km < 20
GROUP BY plane_a, plane_b
