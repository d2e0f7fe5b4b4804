-- uses: scored_rows
SELECT loans.*, model_name, x, pred_int_rate, int_rate::VARCHAR::DOUBLE AS actual,
       actual - pred_int_rate AS miss
FROM scored_rows JOIN loans ON uuid = member_id AND scored_rows.part = loans.part
