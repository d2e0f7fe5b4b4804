-- uses: reached_leaves
-- Each model's rate for each distinct feature list, added up as 32-bit floats in tree order.
SELECT model_name, x,
       list_prepend(base_score, leaves) AS terms,
       list_reduce(terms, lambda total, term: total + term) AS pred_int_rate
FROM (
    SELECT model_name, any_value(x) AS x, list(leaf::FLOAT ORDER BY tree_no) AS leaves
    FROM reached_leaves GROUP BY model_name, input_no
)
JOIN (SELECT model_name, (model_json->>'base_score')::FLOAT AS base_score FROM scored_models)
USING (model_name)
