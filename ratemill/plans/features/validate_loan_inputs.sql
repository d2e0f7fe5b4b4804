-- uses: parsed_loans
SELECT source, member_id, loan_amnt, term, annual_inc, sub_grade,
       concat_ws(',',
           if(member_id <> '', NULL, 'member_id'),
           if(number[1] > 0, NULL, 'loan_amnt'),
           if(regexp_full_match(term, '[1-9][0-9] months'), NULL, 'term'),
           if(number[3] > 0, NULL, 'annual_inc'),
           if(regexp_full_match(sub_grade, '[A-G][1-5]'), NULL, 'sub_grade')) AS broken_rules
FROM parsed_loans WHERE broken_rules <> ''
