SELECT * FROM ${daily_feed_health: plane_update, seq, event_time}
UNION ALL ${daily_feed_health: ops_request, request_id, requested_at}
UNION ALL ${daily_feed_health: booking, line_id, booked_at}
