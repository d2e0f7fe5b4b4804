-- The stored columns in table order, from 1.
SELECT name AS column_name, cid + 1 AS position FROM pragma_table_info('loan_1')
