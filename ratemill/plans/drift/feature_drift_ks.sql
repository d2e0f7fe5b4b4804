-- uses: loans_by_source AS loans, feature_values, feature_names
WITH gaps AS (
    SELECT feature, value,
           count(*) FILTER (part = 'loan_1') OVER whole AS n1,
           count(*) FILTER (part = 'loan_2') OVER whole AS n2,
           abs(count(*) FILTER (part = 'loan_1') OVER so_far * n2
               - count(*) FILTER (part = 'loan_2') OVER so_far * n1) AS gap
    FROM feature_values WHERE value IS NOT NULL
    WINDOW whole AS (PARTITION BY feature), so_far AS (PARTITION BY feature ORDER BY value)
)
SELECT feature, coalesce(n1, 0) AS baseline_values, coalesce(n2, 0) AS current_values,
       gap / nullif(n1 * n2, 0) AS ks, if(n1 * n2 > 0, value, NULL) AS at_value
FROM feature_names LEFT JOIN gaps USING (feature)
QUALIFY row_number() OVER (PARTITION BY feature ORDER BY gap DESC, value) = 1
