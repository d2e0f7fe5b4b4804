-- uses: rated_pairs
SELECT unnest([DATE '2024-03-02', DATE '2024-03-03']) AS running_date,
       'feature_lib_ml.fl_ml_loan_20240301' AS predict,
       'model_monitoring.loan_actual_int_rate_20240301' AS actural,
       'MSE' AS indicater,
       (SELECT avg(miss * miss) FROM rated_pairs) AS value
