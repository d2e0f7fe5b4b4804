-- uses: foundation_rows
SELECT *, source AS part FROM foundation_rows
