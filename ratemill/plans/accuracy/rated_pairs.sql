-- uses: pairs
SELECT * FROM pairs WHERE int_rate IS NOT NULL
