-- The eight tables and their numbers of columns.
SELECT * FROM (VALUES ('addresses', 19), ('agents', 5), ('offices', 6), ('mls', 5), ('neighborhoods', 5),
                      ('photos', 6), ('phones', 4), ('properties', 67)) t(table_name, columns)
