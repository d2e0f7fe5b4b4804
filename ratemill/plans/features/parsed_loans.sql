-- uses: loans
-- `number` lists amount, term and income; `nanos` lists them as whole billionths.
SELECT *,
       list_transform(
           [loan_amnt, substr(term, 1, 2), annual_inc],
           lambda text: TRY_CAST(regexp_extract(
               text,
               '^[\x00-\x20]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\x00-\x20]*$', 1
           ) AS DECIMAL(38, 9))
       ) AS number,
       list_transform(number, lambda value: replace(value::VARCHAR, '.', '')::HUGEINT) AS nanos
FROM loans
