SELECT DISTINCT *, (changed_at AT TIME ZONE 'UTC')::DATE AS part
FROM loan_changes WHERE NOT is_deleted
