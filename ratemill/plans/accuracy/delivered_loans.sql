-- uses: ingested_loans
SELECT *, file_path || '#' || record_no AS member_id, '' AS part
FROM ingested_loans WHERE regexp_matches(file_path, '^source_[12]/')
