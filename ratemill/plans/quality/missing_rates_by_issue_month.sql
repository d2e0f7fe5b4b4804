-- uses: issue_months
WITH months AS (
    SELECT issue_month, column_name, count(*) AS loan_rows,
           count(*) FILTER (regexp_full_match(coalesce(value, ''), '[\x09-\x0d\x85\pZ]*'))
               AS missing_rows
    FROM (FROM foundation_rows LEFT JOIN issue_months USING (issue_d))
    UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (term, annual_inc, loan_amnt, sub_grade, home_ownership, purpose)
    )
    GROUP BY ALL
)
SELECT *, coalesce(missing_rate > 2 * baseline_rate, false) AS alert
FROM (
    SELECT *, missing_rows / loan_rows AS missing_rate,
           (SELECT sum(missing_rows) / sum(loan_rows) FROM months earlier
            WHERE earlier.column_name = months.column_name
              AND datediff('month', earlier.issue_month, months.issue_month) BETWEEN 1 AND 12
           ) AS baseline_rate
    FROM months
)
