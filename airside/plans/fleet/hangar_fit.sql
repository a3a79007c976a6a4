SELECT airport_id, air_name,
       (SELECT count(*) FROM hangar h WHERE h.airport_id = a.airport_id) AS hangars,
       (SELECT count(*) FROM hangar h
        WHERE h.airport_id = a.airport_id AND list_count([height, width, hangar_length]) < 3) AS unmeasured_hangars,
       (SELECT count(*) FROM plane WHERE base_airport_id = a.airport_id) AS based_planes,
       (SELECT count(*) FROM plane p WHERE base_airport_id = a.airport_id AND NOT EXISTS (
            FROM hangar h
            WHERE h.airport_id = base_airport_id
              AND p.width <= h.width AND plane_length <= hangar_length AND p.height <= h.height
       )) AS planes_without_hangar
FROM airport a
