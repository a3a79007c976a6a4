-- For a feed, its row number and its time: each day's distinct, redelivered and late rows.
SELECT '{0}' AS feed, ${utc_date: happened} AS feed_date, count(DISTINCT number) AS distinct_rows,
       count(*) - distinct_rows AS redeliveries, count(DISTINCT number) FILTER (happened < newest) AS late_rows,
       max(${micros: happened, newest}) / 60e6 AS worst_lateness_minutes
FROM (SELECT {1} AS number, {2} AS happened, max({2}) OVER (ORDER BY {1}) AS newest FROM {0})
GROUP BY feed_date
