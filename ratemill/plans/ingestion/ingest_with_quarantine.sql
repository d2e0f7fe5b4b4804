-- uses: cleaned_records
SELECT file_path, record_no, field_count,
       CASE WHEN field_count < 145 THEN 'too_few_fields'
            WHEN field_count > 145 THEN 'too_many_fields'
            WHEN has_bad_rate THEN 'bad_int_rate' ELSE 'loaded' END AS outcome
FROM cleaned_records
