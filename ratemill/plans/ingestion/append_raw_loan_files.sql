-- uses: csv_records
SELECT *, (sum(rows_added) OVER ())::BIGINT AS table_rows
FROM (
    SELECT file_path, count(*) FILTER (NOT is_header) AS data_records,
           count(*) FILTER (NOT is_header AND len(fields) <> 145) AS bad_records,
           bad_records = 0 AS loaded, if(loaded, 2 * data_records, 0) AS rows_added
    FROM (SELECT DISTINCT file_path FROM loan_csv_records WHERE ends_with(file_path, '.csv'))
    LEFT JOIN csv_records USING (file_path)
    GROUP BY file_path
)
