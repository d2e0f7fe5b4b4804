-- uses: candidate_model AS scored_models, scored_rows
SELECT nullif(uuid, '') AS uuid,
       COLUMNS(['loan_amnt', 'term', 'annual_inc', 'debt_inc_ratio', 'cc_rating'])::VARCHAR::DOUBLE,
       COLUMNS('^(home|purpose)_'), pred_int_rate
FROM scored_rows
