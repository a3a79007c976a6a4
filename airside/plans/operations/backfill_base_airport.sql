WITH nearest AS (
    SELECT plane_id, base_airport_id AS previous_base_id,
           (SELECT airport_id FROM airport
            ORDER BY pow(plane.coordinates.latitude - airport.coordinates.latitude, 2)
                     + pow(plane.coordinates.longitude - airport.coordinates.longitude, 2) NULLS LAST, airport_id
            LIMIT 1) AS nearest_id
    FROM plane
)
SELECT plane_id, nearest_id AS base_airport_id, previous_base_id,
       nearest_id IS DISTINCT FROM previous_base_id AS changed
FROM nearest
