WITH samples AS (
    SELECT plane_id, epoch_us(event_time) AS t, coordinates.latitude AS lat, coordinates.longitude AS lon,
           speed::DOUBLE AS kmh, direction
    FROM plane_update
    WHERE seq IN (SELECT seq FROM ${load_plane_positions} WHERE outcome = 'loaded')
      AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
    QUALIFY row_number() OVER (PARTITION BY plane_id, t ORDER BY lat, lon) = 1
), pairs AS (
    SELECT *, lead(samples) OVER (PARTITION BY plane_id ORDER BY t) AS later FROM samples
), grid AS (
    SELECT *, (t // 300000000 + step) * 300000000 AS g FROM pairs, range(14) steps(step)
    WHERE g = t OR (g > t AND g < later.t AND later.t - t <= 3600e6)
), placed AS (
    SELECT *, (g - t) / (later.t - t) AS share,
           later.lon - lon - if(abs(later.lon - lon) > 180, 360 * sign(later.lon - lon)::DOUBLE, 0) AS eastward,
           lon + ifnull(eastward * share, 0) AS east
    FROM grid
)
SELECT plane_id, make_timestamp(g) AT TIME ZONE 'UTC' AS grid_time,
       lat + ifnull((later.lat - lat) * share, 0) AS latitude,
       east - if(abs(east) > 180, 360 * sign(east)::DOUBLE, 0) AS longitude,
       kmh + ifnull((later.kmh - kmh) * share, 0) AS speed, direction, g = t AS observed
FROM placed
