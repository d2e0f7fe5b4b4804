-- uses: cleaned_records
-- The winning record of each loan number, without its derived id.
SELECT source_id, file_path, term, annual_inc, loan_amnt, sub_grade, home_ownership, purpose,
       int_rate
FROM cleaned_records WHERE field_count = 145 AND NOT has_bad_rate AND source_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY source_id ORDER BY landed_at DESC, file_path DESC, record_no DESC
) = 1
