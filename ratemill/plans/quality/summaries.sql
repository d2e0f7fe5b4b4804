-- uses: parsed_loans
-- The data summary of each part. Averages are rounded in whole billionths.
WITH totals AS (
    SELECT part, count(*) AS loan_rows,
           count(*) FILTER (term IS NULL OR blank) AS term,
           count(*) FILTER (sub_grade IS NULL OR blank) AS sub_grade,
           count(*) FILTER (home_ownership IS NULL OR blank) AS home_ownership,
           count(*) FILTER (purpose IS NULL OR blank) AS purpose,
           list_transform(
               [[sum(nanos[3]), count(nanos[3])], [sum(nanos[1]), count(nanos[1])]],
               lambda t: (sign(t[1]) * ((2 * abs(t[1]) + t[2]) // (2 * t[2])))::DECIMAL(28, 0)
                         * 0.000000001
           ) AS averages
    FROM (SELECT *, regexp_full_match(term, '[\x09-\x0d\x85\pZ]*') AS blank FROM parsed_loans)
    GROUP BY part
)
SELECT part, loan_rows,
       term / loan_rows AS term_missing_rate,
       averages[1]::DECIMAL(38, 9) AS annual_inc_average,
       averages[2]::DECIMAL(38, 9) AS loan_amnt_average,
       sub_grade / loan_rows AS sub_grade_missing_rate,
       home_ownership / loan_rows AS home_ownership_missing_rate,
       purpose / loan_rows AS purpose_missing_rate
FROM totals
