-- For a table, its key, a column, a parent table and its key: the column's values that the parent lacks.
SELECT '{0}' AS table_name, '{2}' AS constraint_name, {1} AS row_key, {2} AS missing_key
FROM {0} WHERE {2} IS NOT NULL AND {2} NOT IN (SELECT {4} FROM {3})
