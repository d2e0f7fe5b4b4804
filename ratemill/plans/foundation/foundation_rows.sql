-- All loans, with the source of each.
SELECT *, 'loan_1' AS source FROM loan_1
UNION ALL
SELECT *, 'loan_2' FROM loan_2
