-- uses: loans_by_day, winning_changes
SELECT table_name, part AS run_date, count(*) AS rows_before,
       count(*) FILTER (is_deleted) AS erased_rows,
       count(DISTINCT member_id) FILTER (is_deleted) AS erased_ids,
       rows_before - erased_rows AS rows_after,
       count(DISTINCT member_id) - erased_ids AS kept_ids
FROM (SELECT part, member_id FROM loans_by_day) LEFT JOIN winning_changes USING (member_id),
     (VALUES ('inputs'), ('actuals')) AS names(table_name)
GROUP BY table_name, part
