-- uses: loan_and_request_inputs AS model_inputs, scored_rows, answered_requests
WITH baseline AS (
    SELECT floor(pred_int_rate) AS band, count(*) / sum(count(*)) OVER () AS b
    FROM scored_rows GROUP BY band
), quoted AS (
    SELECT to_timestamp((floor(epoch(received_at) / 21600) - steps_back) * 21600) AS window_start,
           floor(pred_int_rate) AS band, count(*) AS quotes
    FROM answered_requests, range(4) AS windows(steps_back) WHERE error IS NULL GROUP BY ALL
), totals AS (
    SELECT window_start, sum(quotes)::BIGINT AS requests FROM quoted GROUP BY window_start
), shares AS (
    SELECT window_start, requests, greatest(b, 1e-4) AS b, greatest(quotes / requests, 1e-4) AS c
    FROM (SELECT window_start, band, b FROM totals, baseline)
    FULL JOIN quoted USING (window_start, band) JOIN totals USING (window_start)
)
SELECT window_start, requests, if(EXISTS (FROM baseline), sum((c - b) * ln(c / b)), NULL) AS psi
FROM shares GROUP BY window_start, requests
