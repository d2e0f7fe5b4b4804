-- uses: feature_rows
-- The feature lists that `predicted` scores.
SELECT x FROM feature_rows
