-- uses: merge_loan_changes
SELECT *, '' AS part FROM merge_loan_changes
