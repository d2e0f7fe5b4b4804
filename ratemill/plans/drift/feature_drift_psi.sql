-- uses: loans_by_source AS loans, feature_values
WITH edges AS (
    SELECT feature,
           list_distinct([sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)]) AS edges
    FROM (SELECT feature, list(value ORDER BY value) AS sorted FROM feature_values
          WHERE part = 'loan_1' AND value IS NOT NULL GROUP BY feature)
), bins AS (
    SELECT feature,
           if(value IS NULL, -1, coalesce(len(list_filter(edges, lambda edge: edge < value)), 0))
               ::INTEGER AS bin,
           count(*) FILTER (part = 'loan_1') AS baseline_rows,
           count(*) FILTER (part = 'loan_2') AS current_rows
    FROM feature_values LEFT JOIN edges USING (feature)
    WHERE NOT regexp_matches(feature, '^(home|purpose)_') GROUP BY ALL
), shares AS (
    SELECT *,
           greatest(baseline_rows / sum(baseline_rows) OVER (PARTITION BY feature), 1e-4) AS b,
           greatest(current_rows / sum(current_rows) OVER (PARTITION BY feature), 1e-4) AS c
    FROM bins WHERE EXISTS (FROM loan_1) AND EXISTS (FROM loan_2)
)
SELECT feature, bin, baseline_rows, current_rows,
       sum((c - b) * ln(c / b)) OVER (PARTITION BY feature) AS psi
FROM shares
