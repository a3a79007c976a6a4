WITH faults AS (
    SELECT f.note_id, f.plane_id, f.change_time,
           (SELECT r.note_id FROM status_log r
            WHERE r.plane_id = f.plane_id AND r.status = 'ready for take off'
              AND (r.change_time, r.note_id) > (f.change_time, f.note_id)
            ORDER BY r.change_time, r.note_id LIMIT 1) AS closed_by
    FROM status_log f
    WHERE f.plane_id IS NOT NULL AND f.status = 'malfunctioning'
), episodes AS (
    SELECT first(note_id ORDER BY change_time, note_id) AS note_id, plane_id, min(change_time) AS failed_at,
           closed_by, count(*) AS fault_reports
    FROM faults GROUP BY plane_id, closed_by
)
SELECT e.note_id, e.plane_id, failed_at, r.change_time AS repaired_at, r.employee_id AS repaired_by, fault_reports,
       ${micros: failed_at, r.change_time} / 3600e6 AS repair_hours,
       ${micros: lag(r.change_time) OVER life, failed_at} / 3600e6 AS hours_since_repair
FROM episodes e LEFT JOIN status_log r ON r.note_id = closed_by
WINDOW life AS (PARTITION BY e.plane_id ORDER BY failed_at, e.note_id)
