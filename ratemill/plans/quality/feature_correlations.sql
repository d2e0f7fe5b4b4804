-- uses: examples, feature_names
WITH variables AS (
    FROM feature_names UNION ALL SELECT 'int_rate', 17
), observations AS (
    SELECT list_value(UNPACK(COLUMNS(* EXCLUDE (part, uuid, int_rate, purpose))::DOUBLE))
           || [int_rate::DOUBLE] AS v
    FROM examples
)
SELECT a.feature AS column_a, b.feature AS column_b,
       count(v[a.position] + v[b.position]) AS observations,
       nullif(corr(v[a.position], v[b.position]), 'NaN'::DOUBLE) AS correlation
FROM variables a JOIN variables b ON a.position < b.position, observations
GROUP BY ALL
