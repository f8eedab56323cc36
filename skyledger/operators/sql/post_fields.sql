-- For each post that is a strict JSON object: the text of every wire field, null if it is missing or not text enough.
-- uses: wire_fields
WITH objects AS (
    SELECT post_id, body
    FROM posted_records
    WHERE try(json_type(body)) = 'OBJECT'
      AND NOT regexp_matches(regexp_replace(body, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]')
), sent AS (
    SELECT post_id, field.key AS name, field.type AS kind, field.value ->> '$' AS text
    FROM objects, json_each(try(body::JSON)) AS field
    QUALIFY row_number() OVER (PARTITION BY post_id, field.key ORDER BY field.id DESC) = 1
)
SELECT post_id, position, name, declared, IF(declared <> 'text' OR kind = 'VARCHAR', text, NULL) AS text
FROM (SELECT post_id, unnest(range(1, 22)) AS position FROM objects)
JOIN wire_fields USING (position)
LEFT JOIN sent USING (post_id, name)
