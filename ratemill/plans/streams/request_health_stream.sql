-- uses: answered_requests
SELECT date_trunc('hour', received_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
       count(*) AS requests,
       count(*) FILTER (error = 'not_object') AS not_object,
       count(*) FILTER (error = 'missing_feature') AS missing_feature,
       count(*) FILTER (error = 'bad_value') AS bad_value,
       count(*) FILTER (logged_at > received_at + INTERVAL 10 MINUTE) AS late_requests,
       avg(pred_int_rate) AS mean_predicted
FROM answered_requests GROUP BY hour_start
