WITH planes_after AS ${apply_plane_updates},
releases AS ${release_runways},
runways_released AS (
    SELECT * REPLACE (if(strip_id IN (SELECT strip_id FROM releases), 'free', status) AS status) FROM runway
), runways_after AS (
    WITH runway AS (FROM runways_released) FROM ${apply_runway_updates}
), runway_requests AS (
    WITH runway AS (FROM runways_after), plane AS (FROM planes_after) FROM ${assign_runways}
), applied_updates AS (SELECT count(*) FROM ${valid_updates})
SELECT 'backfill_base_airport' AS stage_name, count(*) AS rows_in, count(*) FILTER (changed) AS rows_effective
FROM ${backfill_base_airport}
UNION ALL
SELECT 'apply_plane_updates', count(DISTINCT seq), (FROM applied_updates) FROM plane_update
UNION ALL
SELECT 'release_runways', (FROM applied_updates), count(*) FROM releases
UNION ALL
SELECT 'apply_runway_updates', count(DISTINCT request_id),
       (SELECT ifnull(sum(updates_applied), 0)::BIGINT FROM runways_after)
FROM ops_request WHERE kind = 'strip_update'
UNION ALL
SELECT 'assign_dispatchers', count(*), count(dispatcher_id) FROM ${assign_dispatchers}
UNION ALL
SELECT 'assign_runways', count(*), count(strip_id) FROM runway_requests
