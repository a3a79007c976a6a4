WITH last_entries AS (
    SELECT * FROM status_log WHERE plane_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY plane_id ORDER BY change_time DESC, note_id DESC) = 1
)
SELECT plane_id,
       CASE WHEN status IS NULL THEN 'never_logged' WHEN plane_state IS NULL THEN 'unknown_plane'
            ELSE 'differs' END AS finding,
       plane_state AS stored_state, status AS logged_state, note_id, change_time
FROM plane FULL JOIN last_entries USING (plane_id)
WHERE plane_state IS DISTINCT FROM status
