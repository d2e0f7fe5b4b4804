-- uses: loans_by_day AS loans, summaries, rated_pairs
SELECT part AS run_date, summaries.* EXCLUDE (part), coalesce(pairs, 0) AS pairs, mse
FROM summaries
LEFT JOIN (SELECT part, count(*) AS pairs, avg(miss * miss) AS mse FROM rated_pairs GROUP BY part)
USING (part)
