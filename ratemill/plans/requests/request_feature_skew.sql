-- uses: valid_requests, feature_values
WITH ranges AS (
    SELECT feature,
           (list(value ORDER BY value))[(count(*) + 99) // 100]::VARCHAR::DOUBLE AS low,
           (list(value ORDER BY value))[(99 * count(*) + 99) // 100]::VARCHAR::DOUBLE AS high
    FROM feature_values WHERE value IS NOT NULL GROUP BY feature
)
SELECT caller_id, feature, count(*) AS requests,
       count(*) FILTER (sent[position] IS NULL) AS missing_values,
       count(*) FILTER (sent[position] < low) AS below_range,
       count(*) FILTER (sent[position] > high) AS above_range,
       avg(sent[position]) AS mean_value
FROM valid_requests, feature_names LEFT JOIN ranges USING (feature)
WHERE position <= 5 GROUP BY ALL
