-- uses: answered_requests
SELECT request_id, rate_requests.received_at, pred_int_rate, error
FROM rate_requests JOIN answered_requests USING (request_id)
