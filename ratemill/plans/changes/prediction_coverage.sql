-- uses: score_loans, merge_loan_changes
WITH ids AS (
    SELECT uuid, count(*) FILTER (is_prediction) AS predictions,
           count(*) FILTER (NOT is_prediction) AS actuals
    FROM (SELECT uuid, true AS is_prediction FROM score_loans
          UNION ALL SELECT member_id, false FROM merge_loan_changes)
    GROUP BY uuid
), errors AS (
    SELECT uuid, count(int_rate) AS pairs, sum(pow(int_rate::DOUBLE - pred_int_rate, 2)) AS squares
    FROM score_loans JOIN merge_loan_changes ON uuid = member_id GROUP BY uuid
)
SELECT CASE WHEN uuid IS NULL THEN 'null_id'
            WHEN actuals = 0 THEN 'no_actual'
            WHEN predictions = 0 THEN 'no_prediction'
            WHEN predictions * actuals = 1 THEN 'one_to_one' ELSE 'multiplied' END AS status,
       count(uuid) AS ids,
       sum(predictions)::BIGINT AS prediction_rows,
       sum(actuals)::BIGINT AS actual_rows,
       coalesce(sum(pairs), 0)::BIGINT AS pairs,
       sum(squares) / sum(pairs) AS mse
FROM ids LEFT JOIN errors USING (uuid) GROUP BY status
