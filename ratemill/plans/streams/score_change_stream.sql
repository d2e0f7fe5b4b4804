-- uses: current_changes AS loans, scored_rows
SELECT uuid AS member_id, part AS change_id, debt_inc_ratio, cc_rating, pred_int_rate
FROM scored_rows
