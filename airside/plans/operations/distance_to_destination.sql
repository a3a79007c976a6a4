SELECT plane_id, code_flight, landing_airport_id, ${great_circle_km: coordinates, destination} AS distance_km
FROM plane JOIN ${plane_destinations} USING (plane_id)
