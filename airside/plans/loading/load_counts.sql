-- The rows of a table, and how many of them the given keys do and do not cover.
SELECT '{0}' AS table_name, count(*) AS rows_read, (SELECT count(*) FROM {1}) AS rows_loaded,
       count(*) - (SELECT count(*) FROM {1}) AS rows_rejected
FROM {0}
