WITH moments AS (
    SELECT *, if(is_deleted, NULL, row(term, annual_inc, loan_amnt, sub_grade, home_ownership,
                                       purpose, int_rate)) AS state
    FROM loan_changes
    QUALIFY row_number() OVER (PARTITION BY member_id, changed_at ORDER BY change_id DESC) = 1
), effective AS (
    SELECT * FROM moments
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY member_id ORDER BY changed_at)
)
SELECT member_id, term, annual_inc, loan_amnt, sub_grade, home_ownership, purpose, int_rate,
       change_id, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY member_id ORDER BY changed_at) AS valid_to
FROM effective QUALIFY NOT is_deleted
