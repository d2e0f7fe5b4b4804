-- uses: feature_rows, predicted
SELECT * EXCLUDE (terms) FROM feature_rows JOIN predicted USING (x)
