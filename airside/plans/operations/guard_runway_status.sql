SELECT DISTINCT request_id, q.strip_id, q.status AS proposed_status, r.status AS stored_status,
       CASE WHEN r.strip_id IS NULL THEN 'unknown_strip'
            WHEN q.status = r.status THEN 'accepted'
            ELSE 'status_change_forbidden' END AS outcome
FROM ops_request q
LEFT JOIN runway r ON r.strip_id = q.strip_id
WHERE kind = 'strip_update'
