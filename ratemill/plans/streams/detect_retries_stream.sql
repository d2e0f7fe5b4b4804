WITH gaps AS (
    SELECT *, epoch_us(received_at) - lag(epoch_us(received_at)) OVER (
        PARTITION BY caller_id, body ORDER BY received_at, request_id
    ) AS gap
    FROM (SELECT DISTINCT * FROM rate_requests WHERE caller_id IS NOT NULL AND body IS NOT NULL)
), chains AS (
    SELECT *, count(*) FILTER (gap > 60000000) OVER (
        PARTITION BY caller_id, body ORDER BY received_at, request_id
    ) AS chain_no
    FROM gaps
)
SELECT request_id, caller_id, first_value(request_id) OVER chain AS first_request_id,
       row_number() OVER chain AS attempt
FROM chains
WINDOW chain AS (PARTITION BY caller_id, body, chain_no ORDER BY received_at, request_id)
QUALIFY attempt > 1
