-- uses: edits_by_day AS loans, summaries
SELECT part AS change_date, loan_rows AS changes, * EXCLUDE (part, loan_rows) FROM summaries
