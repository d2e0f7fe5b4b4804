-- uses: foundation_rows
-- The loans at the end of each day of the feed's week, with that day as their part.
WITH days AS (
    SELECT DATE '2024-03-01' + offset_days::INTEGER AS part FROM range(7) AS days(offset_days)
), winners AS (
    SELECT * FROM days JOIN loan_changes ON (changed_at AT TIME ZONE 'UTC')::DATE <= part
    QUALIFY row_number() OVER (
        PARTITION BY part, member_id ORDER BY changed_at DESC, change_id DESC
    ) = 1
)
SELECT part, member_id, term, annual_inc, loan_amnt, sub_grade, home_ownership, purpose, int_rate
FROM winners WHERE NOT is_deleted
UNION ALL
SELECT part, member_id, term, annual_inc, loan_amnt, sub_grade, home_ownership, purpose, int_rate
FROM (FROM days, foundation_rows) ANTI JOIN winners USING (part, member_id)
