WITH holds AS (SELECT * FROM strip_log WHERE let_go_time > destination_time)
SELECT h.note_number, h.strip_id, h.plane_id, count(*) AS conflicts
FROM holds h
JOIN holds o
  ON o.strip_id = h.strip_id AND o.plane_id != h.plane_id
 AND o.destination_time < h.let_go_time AND h.destination_time < o.let_go_time
GROUP BY ALL
