-- uses: rated_pairs
SELECT coalesce(nullif(concat_ws(',',
           if(grouping(grade) = 0, 'grade', NULL),
           if(grouping(addr_state) = 0, 'addr_state', NULL),
           if(grouping(purpose) = 0, 'purpose', NULL)), ''), 'all') AS grouped_by,
       grade, addr_state, purpose, count(*) AS pairs, avg(actual) AS mean_actual,
       avg(pred_int_rate) AS mean_predicted, avg(miss * miss) AS mse, avg(abs(miss)) AS mae
FROM rated_pairs GROUP BY CUBE (grade, addr_state, purpose)
