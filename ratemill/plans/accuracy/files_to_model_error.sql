-- uses: delivered_loans AS loans, summaries, rated_pairs
SELECT DATE '2024-03-01' AS run_date,
       (SELECT count(*) FROM loans WHERE starts_with(file_path, 'source_1')) AS source_1_rows,
       (SELECT count(*) FROM loans WHERE starts_with(file_path, 'source_2')) AS source_2_rows,
       (SELECT count(*) FROM scored_rows) AS predictions,
       * EXCLUDE (part, loan_rows),
       (SELECT avg(miss * miss) FROM rated_pairs) AS mse
FROM (SELECT '' AS part) LEFT JOIN summaries USING (part)
