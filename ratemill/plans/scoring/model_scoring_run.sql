-- uses: scored_rows
SELECT DATE '2024-03-01' AS run_date, * EXCLUDE (part, x, model_name) FROM scored_rows
