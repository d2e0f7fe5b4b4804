-- uses: pairs
SELECT member_id AS uuid, pred_int_rate, int_rate, miss * miss AS squared_error FROM pairs
