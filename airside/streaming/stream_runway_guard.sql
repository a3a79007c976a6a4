SELECT DISTINCT request_id, requested_at, g.strip_id, proposed_status, outcome
FROM ${guard_runway_status} g JOIN ops_request USING (request_id)
