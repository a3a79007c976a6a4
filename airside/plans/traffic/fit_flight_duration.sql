SELECT take_off_airport_id AS airport_id, count(*) AS flights,
       regr_intercept(minutes, distance_km) AS base_minutes, regr_slope(minutes, distance_km) AS minutes_per_km,
       base_minutes + 1000 * minutes_per_km AS minutes_at_1000_km
FROM ${routed_flights}
WHERE minutes > 0 AND distance_km IS NOT NULL
GROUP BY take_off_airport_id
HAVING max(distance_km) - min(distance_km) >= 100
