-- uses: rated_pairs
SELECT ((10 * at_most + total - 1) // total)::INTEGER AS decile, count(*) AS pairs,
       min(pred_int_rate) AS min_predicted, max(pred_int_rate) AS max_predicted,
       avg(pred_int_rate) AS mean_predicted, avg(actual) AS mean_actual, avg(miss * miss) AS mse
FROM (SELECT *, count(*) OVER (ORDER BY pred_int_rate) AS at_most, count(*) OVER () AS total
      FROM rated_pairs)
GROUP BY decile
