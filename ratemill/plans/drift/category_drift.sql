-- uses: loan_cells
SELECT column_name, value AS category,
       count(*) FILTER (source = 'loan_1') AS rows_1,
       count(*) FILTER (source = 'loan_2') AS rows_2,
       count(*) FILTER (source = 'loan_1') / nullif((SELECT count(*) FROM loan_1), 0) AS share_1,
       count(*) FILTER (source = 'loan_2') / nullif((SELECT count(*) FROM loan_2), 0) AS share_2,
       CASE WHEN rows_1 = 0 THEN 'new' WHEN rows_2 = 0 THEN 'gone' ELSE 'both' END AS status
FROM loan_cells WHERE column_name IN ('term', 'sub_grade', 'home_ownership', 'purpose')
GROUP BY column_name, value
