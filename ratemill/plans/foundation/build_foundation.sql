-- uses: foundation_rows
SELECT * EXCLUDE (source) FROM foundation_rows
