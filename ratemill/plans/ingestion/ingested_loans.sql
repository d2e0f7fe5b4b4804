-- uses: cleaned_records
-- The rows of the files that ingestion accepts, without their random ids.
SELECT file_path, record_no, term, annual_inc, loan_amnt, sub_grade, home_ownership, purpose,
       int_rate, url, loan_desc
FROM cleaned_records
WHERE file_path IN (SELECT file_path FROM csv_records WHERE is_header AND len(fields) = 145)
QUALIFY NOT bool_or(has_bad_rate) OVER (PARTITION BY file_path)
