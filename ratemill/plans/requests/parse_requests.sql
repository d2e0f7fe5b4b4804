-- uses: parsed_requests
SELECT request_id, sent[1] AS loan_amnt, sent[2] AS term, sent[3] AS annual_inc,
       sent[4] AS debt_inc_ratio, sent[5] AS cc_rating, sent[6] AS home_mortgage,
       sent[7] AS home_rent, sent[8] AS home_own, sent[9] AS purpose_debt, sent[10] AS purpose_cc,
       sent[11] AS purpose_home, sent[12] AS purpose_purchase, sent[13] AS purpose_biz,
       sent[14] AS purpose_car, sent[15] AS purpose_vacation, sent[16] AS purpose_moving, error
FROM rate_requests JOIN parsed_requests USING (request_id)
