-- uses: feature_rows, valid_requests
SELECT x FROM feature_rows UNION SELECT x FROM valid_requests
