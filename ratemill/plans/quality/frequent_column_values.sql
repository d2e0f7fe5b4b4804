-- uses: loan_cells
SELECT column_name, value, count(*) AS rows_estimate
FROM loan_cells
WHERE column_name IN ('emp_title', 'title', 'zip_code', 'annual_inc', 'loan_amnt')
  AND value IS NOT NULL
GROUP BY column_name, value
HAVING 200 * count(*) >= (SELECT count(*) FROM foundation_rows)
