-- uses: loan_cells
SELECT source, column_name, count(*) AS total_rows,
       count(*) FILTER (value IS NULL) AS null_rows,
       count(*) FILTER (regexp_full_match(value, '[\x09-\x0d\x85\pZ]*')) AS blank_rows,
       (null_rows + blank_rows) / total_rows AS missing_rate,
       count(number) AS number_rows, min(number) AS min_value, max(number) AS max_value,
       avg(number) AS mean_value
FROM (
    SELECT *, TRY_CAST(regexp_extract(
        value, '^[\x00-\x20]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\x00-\x20]*$', 1
    ) AS DECIMAL(38, 9)) AS number
    FROM loan_cells
)
GROUP BY source, column_name
