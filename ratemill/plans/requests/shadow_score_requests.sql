-- uses: usable_models AS scored_models, valid_requests AS model_inputs, predicted
SELECT floor(live.pred_int_rate)::INTEGER AS live_band,
       floor(candidate.pred_int_rate)::INTEGER AS candidate_band,
       count(*) AS requests,
       count(DISTINCT caller_id) AS callers,
       avg(abs(live.pred_int_rate::DOUBLE - candidate.pred_int_rate)) AS mean_abs_change,
       max(abs(live.pred_int_rate::DOUBLE - candidate.pred_int_rate)) AS max_abs_change
FROM model_inputs JOIN predicted live USING (x) JOIN predicted candidate USING (x)
WHERE live.model_name = 'live' AND candidate.model_name = 'candidate'
GROUP BY ALL
