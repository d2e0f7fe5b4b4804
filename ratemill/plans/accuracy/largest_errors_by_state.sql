-- uses: rated_pairs
SELECT addr_state,
       (row_number() OVER (
           PARTITION BY addr_state ORDER BY abs(miss) DESC, member_id, pred_int_rate, int_rate
       ))::INTEGER AS position,
       member_id AS uuid, pred_int_rate, int_rate, abs(miss) AS abs_error
FROM (SELECT DISTINCT addr_state, member_id, pred_int_rate, int_rate, miss FROM rated_pairs)
QUALIFY position <= 10
