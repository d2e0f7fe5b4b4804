-- uses: answered_requests
WITH gaps AS (
    SELECT *, epoch_us(received_at)
              - lag(epoch_us(received_at)) OVER (PARTITION BY caller_id ORDER BY received_at) AS gap
    FROM answered_requests WHERE caller_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap > 1800000000) OVER (PARTITION BY caller_id ORDER BY received_at)
              AS session_no
    FROM gaps
)
SELECT caller_id, min(received_at) AS first_at, max(received_at) AS last_at, count(*) AS requests,
       count(error) AS errors, min(pred_int_rate) AS min_predicted,
       max(pred_int_rate) AS max_predicted
FROM numbered GROUP BY caller_id, session_no
