-- uses: winning_changes
SELECT *, change_id AS part FROM winning_changes WHERE NOT is_deleted
