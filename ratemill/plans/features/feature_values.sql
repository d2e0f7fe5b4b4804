-- uses: feature_rows
-- One row per feature row and feature.
SELECT part, feature, value
FROM (SELECT part, COLUMNS(* EXCLUDE (part, uuid, x))::DECIMAL(38, 9) FROM feature_rows)
UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (part))))
