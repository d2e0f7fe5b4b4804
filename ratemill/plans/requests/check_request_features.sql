-- uses: valid_requests
SELECT request_id, caller_id, sent[4] AS debt_inc_ratio,
       sent[1] / nullif(sent[2] / 12, 0) / nullif(sent[3] + 1e-3, 0) AS expected_ratio,
       coalesce(abs(sent[4] - expected_ratio) > 1e-2, false) AS wrong_ratio,
       coalesce(sent[5] <> 100 AND NOT (sent[5] BETWEEN 200 AND 790 AND sent[5] % 10 = 0), false)
           AS wrong_rating,
       len(list_filter(sent[6:8], lambda homes: homes > 0)) > 1 AS several_homes
FROM valid_requests WHERE wrong_ratio OR wrong_rating OR several_homes
