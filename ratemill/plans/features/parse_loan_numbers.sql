-- uses: parsed_loans
SELECT member_id, number[1] AS loan_amnt, number[2] AS term, number[3] AS annual_inc
FROM parsed_loans
