-- uses: foundation_rows
SELECT member_id, int_rate, emp_title, loan_desc FROM foundation_rows
