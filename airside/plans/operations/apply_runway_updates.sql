WITH proposals AS (
    SELECT DISTINCT q.*,
           ifnull(q.status = r.status AND q.coordinates IS NOT NULL
                  AND q.airport_id IN (SELECT airport_id FROM airport), false) AS permitted
    FROM ops_request q JOIN runway r USING (strip_id)
    WHERE kind = 'strip_update'
)
SELECT strip_id, if(permitted, p.airport_id, r.airport_id) AS airport_id,
       if(permitted, p.coordinates.latitude, r.coordinates.latitude) AS latitude,
       if(permitted, p.coordinates.longitude, r.coordinates.longitude) AS longitude, r.status,
       count(*) FILTER (permitted) OVER (PARTITION BY strip_id) AS updates_applied,
       count(*) FILTER (NOT permitted) OVER (PARTITION BY strip_id) AS updates_refused
FROM runway r
LEFT JOIN proposals p USING (strip_id)
QUALIFY row_number() OVER (PARTITION BY strip_id ORDER BY permitted DESC, requested_at DESC, request_id DESC) = 1
