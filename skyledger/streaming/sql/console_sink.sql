-- uses: flatten_payload
SELECT * FROM flatten_payload
