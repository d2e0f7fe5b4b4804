-- uses: foundation_rows
WITH candidates AS (
    SELECT *, list_count(list_value(UNPACK(COLUMNS(* EXCLUDE (source))::VARCHAR))) AS filled,
           count(*) OVER (PARTITION BY member_id) AS copies
    FROM foundation_rows WHERE member_id IS NOT NULL
)
SELECT DISTINCT ON (member_id)
       member_id, term, annual_inc, loan_amnt, sub_grade, home_ownership, purpose, int_rate,
       loan_status, source, copies
FROM candidates
ORDER BY filled DESC, source DESC, COLUMNS(* EXCLUDE (source, filled, copies)) DESC NULLS LAST
