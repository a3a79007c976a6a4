SELECT take_off_airport_id AS origin_id, landing_airport_id AS destination_id, distance_km,
       count(*) AS flights, count(minutes) AS completed, median(minutes) AS median_minutes,
       avg(${micros: planed_landing_time, actual_landing_time}) / 60e6 AS avg_arrival_deviation
FROM ${routed_flights}
GROUP BY ALL
