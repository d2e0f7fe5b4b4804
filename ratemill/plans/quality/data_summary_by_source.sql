-- uses: loans_by_source AS loans, summaries
SELECT part AS source, loan_rows, term_missing_rate, annual_inc_average, loan_amnt_average,
       own.sub_grade AS sub_grade_missing_rate,
       own.home_ownership AS home_ownership_missing_rate,
       own.purpose AS purpose_missing_rate
FROM summaries JOIN (
    SELECT part, avg(regexp_full_match(
        coalesce(COLUMNS(['sub_grade', 'home_ownership', 'purpose']), ''), '[\x09-\x0d\x85\pZ]*'
    )::INTEGER)
    FROM loans GROUP BY part
) own USING (part)
