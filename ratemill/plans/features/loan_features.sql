-- uses: feature_rows
SELECT * EXCLUDE (part, x) FROM feature_rows
