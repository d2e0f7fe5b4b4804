-- uses: reached_leaves
WITH traffic AS (
    SELECT tree_no, nodeid, count(*) AS reached, count(*) FILTER (via_missing) AS via_null
    FROM reached_leaves JOIN feature_rows USING (x) GROUP BY ALL
)
SELECT tree_no, nodeid, coalesce(reached, 0) AS feature_rows, coalesce(via_null, 0) AS via_missing,
       coalesce(reached, 0) / nullif((SELECT count(*) FROM feature_rows), 0) AS loan_share,
       cover / nullif(root_cover, 0) AS training_share
FROM model_nodes
JOIN (SELECT tree_no, cover AS root_cover FROM model_nodes WHERE is_root) USING (tree_no)
LEFT JOIN traffic USING (tree_no, nodeid)
WHERE leaf IS NOT NULL
