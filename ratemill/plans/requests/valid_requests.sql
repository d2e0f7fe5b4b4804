-- uses: parsed_requests
SELECT * FROM parsed_requests WHERE error IS NULL
