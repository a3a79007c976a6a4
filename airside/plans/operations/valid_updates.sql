-- The distinct updates of known planes that have a point and no unknown state.
SELECT DISTINCT *
FROM plane_update
WHERE plane_id IN (SELECT plane_id FROM plane)
  AND coordinates IS NOT NULL
  AND (set_state IS NULL OR set_state IN ${plane_states})
