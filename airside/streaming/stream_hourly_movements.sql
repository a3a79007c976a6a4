SELECT strip_id, date_trunc('hour', happened AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start, runway.airport_id,
       count(*) FILTER (takeoff) AS takeoffs, count(*) FILTER (NOT takeoff) AS landings,
       max(happened) AS last_event
FROM ${movements} JOIN runway USING (strip_id)
GROUP BY ALL
