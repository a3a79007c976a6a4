WITH last_checks AS (
    SELECT c.plane_id, check_id, checking_end, status
    FROM mechanical_check c LEFT JOIN status_log USING (note_id)
    QUALIFY row_number() OVER (PARTITION BY c.plane_id ORDER BY checking_end DESC, check_id DESC) = 1
)
SELECT p.plane_id, check_id AS last_check_id, checking_end AS last_check_end, status AS verdict,
       count(flown) AS flights_since, ifnull(sum(flown), 0) / 3600e6 AS hours_since
FROM plane p
LEFT JOIN last_checks USING (plane_id)
LEFT JOIN ${completed_flights} f ON f.plane_id = p.plane_id AND ifnull(actual_take_off_time >= checking_end, true)
GROUP BY ALL
