WITH loads AS (
    SELECT e.employee_id, e.airport_id, count(r.responsibility_id) AS assignments,
           count(DISTINCT r.plane_id) FILTER (r.end_time IS NULL) AS open_planes,
           avg(${micros: r.start_time, r.end_time}) / 3600e6 AS avg_escort_hours,
           max(r.start_time) AS last_assignment
    FROM employee e
    LEFT JOIN dispatcher_responsibility r
           ON r.dispatcher_id = e.employee_id
          AND r.start_time BETWEEN TIMESTAMPTZ '2026-01-01 00:00:00Z' AND TIMESTAMPTZ '2026-12-31 00:00:00Z'
    WHERE e.position_id = 3
    GROUP BY ALL
)
SELECT *, 100 * assignments / nullif(avg(assignments) OVER (PARTITION BY airport_id), 0) AS relative_load
FROM loads
