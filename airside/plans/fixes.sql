-- The distinct updates that name a plane and a point on the globe.
SELECT DISTINCT *
FROM plane_update
WHERE plane_id IS NOT NULL
  AND coordinates.latitude BETWEEN -90 AND 90
  AND coordinates.longitude BETWEEN -180 AND 180
