-- uses: foundation_rows, winning_changes
SELECT member_id, term, annual_inc, loan_amnt, sub_grade, home_ownership, purpose, int_rate,
       change_id
FROM winning_changes WHERE NOT is_deleted
UNION ALL
SELECT member_id, term, annual_inc, loan_amnt, sub_grade, home_ownership, purpose, int_rate, NULL
FROM foundation_rows ANTI JOIN winning_changes USING (member_id)
