-- For a table, its key, a column and a constraint name: the column's values that several rows hold.
SELECT '{0}' AS table_name, '{3}' AS constraint_name, min({1}) AS row_key, count(*) AS copies
FROM {0} WHERE {2} IS NOT NULL GROUP BY {2} HAVING count(*) > 1
