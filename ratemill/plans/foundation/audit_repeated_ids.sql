-- uses: loan_cells, loan_column_names
WITH repeated AS (
    SELECT member_id,
           count(*) FILTER (source = 'loan_1') AS rows_1,
           count(*) FILTER (source = 'loan_2') AS rows_2
    FROM foundation_rows WHERE member_id IS NOT NULL GROUP BY member_id HAVING count(*) > 1
), versions AS (
    SELECT member_id, count(*) AS versions
    FROM (SELECT DISTINCT * EXCLUDE (source) FROM foundation_rows) GROUP BY member_id
), differing AS (
    SELECT loan_id AS member_id, string_agg(column_name, ',' ORDER BY position) AS names
    FROM (SELECT loan_id, column_name FROM loan_cells
          GROUP BY ALL HAVING count(DISTINCT [value]) > 1)
    JOIN loan_column_names USING (column_name)
    GROUP BY loan_id
)
SELECT member_id, rows_1, rows_2, versions, coalesce(names, '') AS differing_columns
FROM repeated JOIN versions USING (member_id) LEFT JOIN differing USING (member_id)
