-- uses: csv_records, loan_column_names
WITH layout AS (
    SELECT ['id'] || list(replace(column_name, 'loan_desc', 'desc') ORDER BY position) AS names
    FROM loan_column_names
), positions AS (
    SELECT file_path, names, data_records,
           unnest(generate_series(1, greatest(len(names), len(fields))))::INTEGER AS position,
           unnest(names) AS expected_name,
           translate(regexp_replace(unnest(fields), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS found_name
    FROM (SELECT *, count(*) OVER (PARTITION BY file_path) - 1 AS data_records FROM csv_records),
         layout
    WHERE is_header
)
SELECT file_path, position, expected_name, found_name,
       CASE WHEN found_name IS NULL THEN 'missing'
            WHEN expected_name IS NULL THEN 'extra'
            WHEN list_contains(names, found_name) THEN 'moved' ELSE 'renamed' END AS problem,
       data_records
FROM positions WHERE expected_name IS DISTINCT FROM found_name
