-- The records of the .csv files that are not empty, split into their `fields`.
SELECT file_path, record_no, landed_at,
       record_no = min(record_no) OVER (PARTITION BY file_path) AS is_header,
       list_transform(
           regexp_extract_all(',' || record_text, ',("(?:[^"]|"")*"|[^,]*)', 1),
           lambda field: if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
       ) AS fields
FROM loan_csv_records WHERE ends_with(file_path, '.csv') AND record_text <> ''
