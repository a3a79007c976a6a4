-- The arrivals and releases that follow from the updates in `delivered` up to the given delivery.
WITH so_far AS (FROM delivered WHERE delivery <= {0}), effects AS ${update_effects: so_far}
SELECT {0} AS delivery, seq, 'arrival' AS decision, plane_id, event_time, NULL::BIGINT AS strip_id
FROM effects WHERE fired
UNION ALL
SELECT {0}, seq, reason, plane_id, event_time, strip_id FROM ${runway_releases: effects}
