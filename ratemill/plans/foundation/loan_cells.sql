-- uses: foundation_rows
-- One row per loan and stored column, with the value as text.
SELECT source, loan_id, column_name, value
FROM (SELECT member_id AS loan_id, COLUMNS(*)::VARCHAR FROM foundation_rows)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (source, loan_id))))
