WITH open_airports AS (
    SELECT airport_id, airport.coordinates, count(*) AS free_runways
    FROM airport JOIN runway USING (airport_id)
    WHERE status = 'free'
    GROUP BY ALL
), distances AS (
    SELECT plane_id, airport_id, ${great_circle_km: p.coordinates, a.coordinates} AS distance_km, free_runways
    FROM plane p, open_airports a
    WHERE plane_state = 'in flight'
)
SELECT plane_id, (row_number() OVER (PARTITION BY plane_id ORDER BY distance_km, airport_id))::INT AS choice_rank,
       airport_id, distance_km, free_runways
FROM distances
WHERE distance_km IS NOT NULL
QUALIFY choice_rank <= 3
