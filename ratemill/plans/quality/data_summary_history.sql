-- uses: snapshot_loans AS loans, summaries
SELECT part AS running_date, * EXCLUDE (part, loan_rows)
FROM (VALUES (DATE '2024-03-01'), (DATE '2024-03-02')) AS runs(part)
LEFT JOIN summaries USING (part)
