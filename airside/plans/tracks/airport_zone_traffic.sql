SELECT airport_id, ${utc_date: event_time} AS report_date, count(*) AS fixes, count(DISTINCT plane_id) AS planes,
       count(*) FILTER (f.altitude > 100) AS airborne_fixes
FROM ${fixes} f JOIN airport a ON ${great_circle_km: f.coordinates, a.coordinates} * 1000 <= radius
GROUP BY ALL
