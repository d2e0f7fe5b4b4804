-- uses: feature_names
-- Each distinct request with its `error`, and its features as doubles (`sent`) and floats (`x`).
WITH distinct_requests AS (
    SELECT *,
           CASE WHEN json_valid(body) THEN if(json_type(body) = 'OBJECT', body, NULL) END AS object
    FROM (SELECT DISTINCT * FROM rate_requests)
), members AS (
    SELECT request_id, position, entry.type AS kind, entry.value AS value
    FROM distinct_requests, json_each(object) AS entry JOIN feature_names ON feature = entry.key
    QUALIFY row_number() OVER (PARTITION BY request_id, position ORDER BY entry.id DESC) = 1
), found AS (
    SELECT request_id, count(*) AS features,
           bool_and(kind IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')) AS all_numbers,
           list(TRY_CAST(value::VARCHAR AS DOUBLE) ORDER BY position) AS numbers
    FROM members GROUP BY request_id
)
SELECT request_id, caller_id, received_at, logged_at,
       CASE WHEN object IS NULL THEN 'not_object'
            WHEN features IS DISTINCT FROM 16 THEN 'missing_feature'
            WHEN NOT all_numbers THEN 'bad_value' END AS error,
       if(error IS NULL, numbers, NULL) AS sent,
       sent::FLOAT[] AS x
FROM distinct_requests LEFT JOIN found USING (request_id)
