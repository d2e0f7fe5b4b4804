-- uses: answered_requests
SELECT (booked_at AT TIME ZONE 'UTC')::DATE AS booked_date, count(*) AS pairs,
       avg(int_rate) AS mean_actual, avg(pred_int_rate) AS mean_predicted,
       avg(pow(int_rate::DOUBLE - pred_int_rate, 2)) AS mse
FROM answered_requests JOIN (SELECT DISTINCT * FROM booked_rates) USING (request_id)
WHERE error IS NULL AND int_rate IS NOT NULL
  AND booked_at BETWEEN received_at AND received_at + INTERVAL 168 HOUR
GROUP BY booked_date
