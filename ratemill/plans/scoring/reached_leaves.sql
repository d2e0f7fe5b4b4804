-- uses: model_inputs, model_nodes
WITH RECURSIVE inputs AS MATERIALIZED (
    SELECT row_number() OVER () AS input_no, x FROM (SELECT DISTINCT x FROM model_inputs)
), walk AS (
    SELECT input_no, model_name, tree_no, nodeid, false AS via_missing
    FROM inputs, model_nodes WHERE is_root
    UNION ALL
    SELECT input_no, model_name, tree_no,
           CASE WHEN x[position] IS NULL THEN if_null
                WHEN x[position] < condition THEN if_below
                ELSE if_not_below END,
           via_missing OR x[position] IS NULL
    FROM walk JOIN model_nodes USING (model_name, tree_no, nodeid) JOIN inputs USING (input_no)
    WHERE leaf IS NULL
)
SELECT input_no, x, model_name, tree_no, nodeid, leaf, via_missing
FROM walk JOIN model_nodes USING (model_name, tree_no, nodeid) JOIN inputs USING (input_no)
WHERE leaf IS NOT NULL
