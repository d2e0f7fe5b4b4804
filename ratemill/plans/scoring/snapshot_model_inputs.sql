-- uses: foundation_rows
SELECT unnest(if(source = 'loan_1', ['2024-03-01', '2024-03-02'], ['2024-03-02']))::DATE
           AS run_date,
       member_id, term, annual_inc, loan_amnt, sub_grade, home_ownership, purpose
FROM foundation_rows
