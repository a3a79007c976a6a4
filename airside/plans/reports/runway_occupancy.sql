WITH holds AS (
    SELECT strip_id, epoch_us(destination_time) AS began, epoch_us(let_go_time) AS ended
    FROM strip_log
    WHERE let_go_time > destination_time
), spell_starts AS (
    SELECT DISTINCT strip_id, began FROM holds h
    WHERE NOT EXISTS (FROM holds o WHERE o.strip_id = h.strip_id AND o.began < h.began AND o.ended >= h.began)
), spell_ends AS (
    SELECT strip_id, ended FROM holds h
    WHERE NOT EXISTS (FROM holds o WHERE o.strip_id = h.strip_id AND o.began <= h.ended AND o.ended > h.ended)
), spell_lengths AS (
    SELECT strip_id, (min(ended) - began) / 3600e6 AS hours
    FROM spell_starts JOIN spell_ends USING (strip_id)
    WHERE ended > began
    GROUP BY strip_id, began
)
SELECT r.strip_id,
       (SELECT count(*) FROM holds WHERE strip_id = r.strip_id) AS holds,
       (SELECT count(destination_time) FROM strip_log WHERE strip_id = r.strip_id AND let_go_time IS NULL)
           AS open_holds,
       (SELECT avg(ended - began) / 60e6 FROM holds WHERE strip_id = r.strip_id) AS avg_hold_minutes,
       count(hours) AS spells, ifnull(sum(hours), 0) AS busy_hours, ifnull(max(hours), 0) AS longest_spell_hours
FROM runway r
LEFT JOIN spell_lengths USING (strip_id)
GROUP BY r.strip_id
