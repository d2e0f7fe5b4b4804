-- uses: foundation_rows
SELECT member_id, term, annual_inc, loan_amnt, sub_grade, home_ownership, purpose, int_rate, issue_d
FROM foundation_rows
