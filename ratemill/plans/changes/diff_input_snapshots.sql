-- uses: foundation_rows, merge_loan_changes
WITH sets AS (
    SELECT is_new, member_id, count(*) AS row_count,
           list_sort(list(DISTINCT [COLUMNS(['term', 'annual_inc', 'loan_amnt', 'sub_grade',
                                             'home_ownership', 'purpose', 'int_rate'])]))
    FROM (SELECT false AS is_new, * FROM foundation_rows
          UNION ALL BY NAME SELECT true AS is_new, * FROM merge_loan_changes)
    WHERE member_id IS NOT NULL GROUP BY is_new, member_id
)
SELECT member_id,
       CASE WHEN a.row_count IS NULL THEN 'added'
            WHEN b.row_count IS NULL THEN 'removed' ELSE 'changed' END AS status,
       if(status = 'changed', concat_ws(',',
           if(a.term <> b.term, 'term', NULL),
           if(a.annual_inc <> b.annual_inc, 'annual_inc', NULL),
           if(a.loan_amnt <> b.loan_amnt, 'loan_amnt', NULL),
           if(a.sub_grade <> b.sub_grade, 'sub_grade', NULL),
           if(a.home_ownership <> b.home_ownership, 'home_ownership', NULL),
           if(a.purpose <> b.purpose, 'purpose', NULL),
           if(a.int_rate <> b.int_rate, 'int_rate', NULL)), NULL) AS changed_columns,
       coalesce(a.row_count, 0) AS old_rows,
       coalesce(b.row_count, 0) AS new_rows
FROM (FROM sets WHERE NOT is_new) a FULL JOIN (FROM sets WHERE is_new) b USING (member_id)
WHERE changed_columns IS DISTINCT FROM ''
