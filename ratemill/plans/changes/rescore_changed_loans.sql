-- uses: merged_loans AS loans, score_loans
SELECT *, coalesce(uuid IN (SELECT member_id FROM loan_changes), false) AS rescored FROM score_loans
