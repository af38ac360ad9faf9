-- with: new_keys, table_shapes
SELECT table_name, count(merge_key) > 0 AS created, count(merge_key) AS row_count,
       count(*) FILTER (list_count(merge_key) < len(merge_key)) AS null_key_rows,
       if(created, columns, 0) AS column_count
FROM table_shapes LEFT JOIN new_keys USING (table_name)
GROUP BY table_name, columns
