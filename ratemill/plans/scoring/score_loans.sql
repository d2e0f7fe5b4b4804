-- uses: scored_rows
SELECT uuid, loan_amnt, term, annual_inc, debt_inc_ratio, cc_rating, pred_int_rate FROM scored_rows
