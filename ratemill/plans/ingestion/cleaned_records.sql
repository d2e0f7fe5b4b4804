-- uses: csv_records
-- The data records with the values that a load would store.
WITH stripped AS (
    SELECT *, list_transform(
        fields[:21],
        lambda field: nullif(regexp_replace(field, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '')
    ) AS clean
    FROM csv_records WHERE NOT is_header
)
SELECT file_path, record_no, landed_at, len(fields)::INTEGER AS field_count, clean[1] AS source_id,
       clean[6] AS term, clean[14] AS annual_inc, clean[3] AS loan_amnt, clean[10] AS sub_grade,
       clean[13] AS home_ownership, clean[21] AS purpose,
       TRY_CAST(regexp_extract(clean[7], '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
                AS DECIMAL(38, 9)) AS int_rate,
       clean[19] AS url, clean[20] AS loan_desc,
       clean[7] IS NOT NULL AND int_rate IS NULL AS has_bad_rate
FROM stripped
