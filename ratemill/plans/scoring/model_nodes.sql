-- uses: scored_models, feature_names
WITH RECURSIVE nested AS (
    SELECT model_name, generate_subscripts(trees, 1) - 1 AS tree_no, unnest(trees) AS node,
           true AS is_root
    FROM (SELECT model_name, json_extract(model_json, '$.trees[*]') AS trees FROM scored_models)
    UNION ALL
    SELECT model_name, tree_no, unnest(json_extract(node, '$.children[*]')), false FROM nested
)
SELECT model_name, tree_no::INTEGER AS tree_no, is_root, position,
       (node->>'nodeid')::INTEGER AS nodeid,
       (node->>'split_condition')::DOUBLE::FLOAT AS condition,
       (node->>'yes')::INTEGER AS if_below,
       (node->>'no')::INTEGER AS if_not_below,
       (node->>'missing')::INTEGER AS if_null,
       (node->>'leaf')::DOUBLE AS leaf,
       (node->>'cover')::DOUBLE AS cover
FROM nested LEFT JOIN feature_names ON feature = (node->>'split')
