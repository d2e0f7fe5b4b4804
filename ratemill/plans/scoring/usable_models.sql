-- uses: feature_names
SELECT * FROM rate_models
WHERE json_valid(model_json) AND list_has_all(
    (SELECT list(feature) FROM feature_names),
    regexp_extract_all(model_json, '"split":\s*"([^"]*)"', 1)
)
