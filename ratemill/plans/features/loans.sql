-- uses: foundation_rows
-- The rows to featurize. Rows of different parts are treated as different tables.
SELECT *, '' AS part FROM foundation_rows
