-- uses: examples
-- The feature table of each part, with the 16 features also as the list of floats `x`.
SELECT *, list_value(UNPACK(COLUMNS(* EXCLUDE (part, uuid))::VARCHAR::FLOAT)) AS x
FROM (
    SELECT part, uuid, loan_amnt, term, annual_inc, debt_inc_ratio, cc_rating,
           sum(COLUMNS('^(home|purpose)_'))::BIGINT
    FROM examples GROUP BY ALL
)
